WITH movements AS (
    SELECT brand, description, on_hand FROM silver_beg_inventory
    UNION ALL BY NAME SELECT brand, description, quantity, receiving_date AS day FROM silver_purchases
    UNION ALL BY NAME SELECT brand, description, sales_quantity, sales_date AS day FROM silver_sales
)
SELECT brand, description,
    coalesce(sum(on_hand), 0)::BIGINT AS opening_units,
    coalesce(sum(quantity), 0)::BIGINT AS received_units,
    coalesce(sum(sales_quantity), 0)::BIGINT AS sold_units,
    opening_units + received_units - sold_units AS book_units,
    max(day) AS last_movement
FROM movements
WHERE brand IS NOT NULL AND description IS NOT NULL
GROUP BY brand, description
