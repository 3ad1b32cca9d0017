WITH mentions AS (
    SELECT brand, description, 1 AS sold FROM silver_sales
    UNION ALL BY NAME SELECT brand, description, 1 AS bought FROM silver_purchases
    UNION ALL BY NAME SELECT brand, description, 1 AS listed FROM silver_purchase_prices
    UNION ALL BY NAME SELECT brand, description, 1 AS opened FROM silver_beg_inventory
    UNION ALL BY NAME SELECT brand, description, 1 AS closed FROM silver_end_inventory
)
SELECT brand, description, count(sold) AS sales_rows, count(bought) AS purchase_rows, count(listed) AS price_rows,
    count(opened) AS beg_rows, count(closed) AS end_rows
FROM mentions
WHERE brand IS NOT NULL AND description IS NOT NULL
GROUP BY ALL
HAVING 0 IN (sales_rows, purchase_rows, price_rows, beg_rows, end_rows)
