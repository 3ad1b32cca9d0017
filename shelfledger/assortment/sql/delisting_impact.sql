WITH to_drop AS (
    SELECT brand, description, size FROM gold_loss_makers WHERE recommendation LIKE 'DROP%'
), shelf_rows AS (
    SELECT store, brand, description, size, true AS carried, sales_dollars, profit_dollars FROM sales_enriched_rows
    UNION ALL BY NAME
    SELECT store, brand, description, size, on_hand > 0 AS carried, on_hand, inventory_value FROM silver_end_inventory
), marked AS (
    SELECT shelf.*, coalesce(carried AND to_drop.brand IS NOT NULL, false) AS dropped
    FROM shelf_rows AS shelf
    LEFT JOIN to_drop ON shelf.brand = to_drop.brand AND shelf.description = to_drop.description
        AND shelf.size IS NOT DISTINCT FROM to_drop.size
)
SELECT store,
    count(DISTINCT (brand, description, size)) FILTER (dropped) AS dropped_products,
    coalesce(sum(sales_dollars::DECIMAL(24, 8)) FILTER (dropped), 0)::DOUBLE AS revenue_lost,
    coalesce(sum(profit_dollars::DECIMAL(24, 2)), 0)::DOUBLE AS profit_before,
    coalesce(sum(profit_dollars::DECIMAL(24, 2)) FILTER (NOT dropped), 0)::DOUBLE AS profit_after,
    coalesce(sum(on_hand) FILTER (dropped), 0)::BIGINT AS stock_units,
    coalesce(sum(inventory_value::DECIMAL(24, 2)) FILTER (dropped), 0)::DOUBLE AS stock_value
FROM marked
GROUP BY store
