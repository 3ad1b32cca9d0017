-- Matches unit by unit.
WITH supply AS (
    SELECT brand, description, NULL::DATE AS day, price AS cost, unnest(range(on_hand))
    FROM silver_beg_inventory
    WHERE on_hand > 0
    UNION ALL
    SELECT brand, description, receiving_date, cost_per_unit, unnest(range(quantity))
    FROM silver_purchases
    WHERE receiving_date IS NOT NULL AND cost_per_unit > 0
), supplied AS (
    SELECT brand, description, cost::DECIMAL(24, 8) AS cost,
        row_number() OVER (PARTITION BY brand, description ORDER BY day NULLS FIRST, cost) AS k
    FROM supply
), demand AS (
    SELECT brand, description, sales_date, unnest(range(sales_quantity))
    FROM silver_sales
    WHERE brand IS NOT NULL AND description IS NOT NULL AND sales_date IS NOT NULL AND sales_quantity > 0
), sold AS (
    SELECT brand, description, sales_date, row_number() OVER (PARTITION BY brand, description ORDER BY sales_date) AS k
    FROM demand
)
SELECT brand, description, date_trunc('month', sales_date)::DATE AS month_start,
    count(*) AS units_sold, count(cost) AS units_costed, round(coalesce(sum(cost), 0), 2)::DOUBLE AS fifo_cost
FROM sold LEFT JOIN supplied USING (brand, description, k)
GROUP BY ALL
