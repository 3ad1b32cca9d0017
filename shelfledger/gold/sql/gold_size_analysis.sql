SELECT size, count(DISTINCT description) AS unique_skus, count(DISTINCT brand) AS unique_brands,
    sum(sales_quantity)::BIGINT AS total_units_sold,
    sum(profit_dollars::DECIMAL(24, 2))::DOUBLE AS total_profit_dollars,
    round(sum(round(margin_pct * 100)) / count(margin_pct)) / 100 AS avg_margin_pct,
    round(sum(sales_price::DECIMAL(24, 8) * 100)::DOUBLE / count(sales_price)) / 100 AS avg_selling_price
FROM sales_enriched_rows
WHERE size IS NOT NULL
GROUP BY ALL
