WITH parts AS (
    SELECT store FROM silver_sales
    UNION ALL BY NAME
    SELECT store, sales_dollars::DECIMAL(24, 8) AS takings, profit_dollars::DECIMAL(24, 2) AS earned
    FROM sales_enriched_rows
    WHERE year(sales_date) = 2024 AND profit_dollars IS NOT NULL
    UNION ALL BY NAME SELECT store, inventory_value::DECIMAL(24, 2) AS opened FROM silver_beg_inventory
    UNION ALL BY NAME SELECT store, inventory_value::DECIMAL(24, 2) AS closed FROM silver_end_inventory
)
SELECT store,
    coalesce(sum(takings), 0)::DOUBLE AS revenue,
    coalesce(sum(earned), 0)::DOUBLE AS profit,
    coalesce(sum(opened), 0)::DOUBLE AS beg_value,
    coalesce(sum(closed), 0)::DOUBLE AS end_value,
    CASE WHEN beg_value + end_value > 0 THEN 2 * profit / (beg_value + end_value) END AS return_on_inventory,
    CASE WHEN revenue > profit THEN 366 * end_value / (revenue - profit) END AS days_of_supply
FROM parts
WHERE store IS NOT NULL
GROUP BY store
