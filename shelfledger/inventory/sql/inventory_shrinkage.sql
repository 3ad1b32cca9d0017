WITH parts AS (
    SELECT brand, description, on_hand AS opened FROM silver_beg_inventory
    UNION ALL BY NAME SELECT brand, description, quantity FROM silver_purchases
    UNION ALL BY NAME SELECT brand, description, sales_quantity FROM silver_sales
    UNION ALL BY NAME SELECT brand, description, on_hand AS closed FROM silver_end_inventory
), units AS (
    SELECT brand, description,
        coalesce(sum(opened), 0)::BIGINT AS beg_units,
        coalesce(sum(quantity), 0)::BIGINT AS purchased_units,
        coalesce(sum(sales_quantity), 0)::BIGINT AS sold_units,
        coalesce(sum(closed), 0)::BIGINT AS end_units,
        beg_units + purchased_units - sold_units - end_units AS missing_units
    FROM parts
    WHERE brand IS NOT NULL AND description IS NOT NULL
    GROUP BY brand, description
)
SELECT units.*, round(missing_units * median_cost_per_unit::DECIMAL(18, 4), 2)::DOUBLE AS missing_value
FROM units LEFT JOIN cost_lookup USING (brand, description)
