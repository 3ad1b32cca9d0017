WITH parts AS (
    SELECT brand, description, cost_per_unit::DECIMAL(24, 9) * sales_quantity AS cost FROM sales_enriched_rows
    UNION ALL BY NAME SELECT brand, description, inventory_value::DECIMAL(24, 2) AS opened FROM silver_beg_inventory
    UNION ALL BY NAME SELECT brand, description, inventory_value::DECIMAL(24, 2) AS closed FROM silver_end_inventory
)
SELECT brand, description,
    round(coalesce(sum(cost), 0), 2)::DOUBLE AS cost_of_goods_sold,
    coalesce(sum(opened), 0)::DOUBLE AS beg_value,
    coalesce(sum(closed), 0)::DOUBLE AS end_value,
    CASE WHEN beg_value + end_value > 0 THEN 2 * cost_of_goods_sold / (beg_value + end_value) END AS turnover
FROM parts
WHERE brand IS NOT NULL AND description IS NOT NULL
GROUP BY brand, description
