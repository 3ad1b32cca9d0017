WITH recosted AS (
    SELECT brand, description, round(coalesce(price, purchase_price)::DECIMAL(24, 8), 4) AS cost
    FROM silver_purchases LEFT JOIN updated_price_list USING (brand, description)
), medians AS (
    SELECT brand, description, list(cost ORDER BY cost)[(count(*) + 1) // 2] AS median_cost
    FROM recosted
    WHERE cost > 0
    GROUP BY brand, description
), profits AS (
    SELECT brand, profit_dollars::DECIMAL(24, 2) AS was,
        coalesce(median_cost, sales_price::DECIMAL(24, 8) * 0.6) AS cost,
        round(sales_dollars::DECIMAL(24, 8) - cost * sales_quantity, 2) AS becomes
    FROM sales_enriched_rows LEFT JOIN medians USING (brand, description)
), brands AS (
    SELECT brand, coalesce(sum(was), 0) AS total_was, coalesce(sum(becomes), 0) AS total_becomes,
        count(*) FILTER (was IS DISTINCT FROM becomes) AS rows_changed
    FROM profits
    GROUP BY ALL
)
SELECT brand, total_was::DOUBLE AS profit_before, total_becomes::DOUBLE AS profit_after,
    (total_becomes - total_was)::DOUBLE AS profit_change, rows_changed,
    total_becomes < 0 AND total_was >= 0 AS turns_to_loss
FROM brands
