SELECT classification, count(DISTINCT brand) AS unique_brands, count(DISTINCT description) AS unique_skus,
    sum(sales_quantity)::BIGINT AS total_units_sold,
    round(sum(sales_dollars::DECIMAL(24, 8)), 2)::DOUBLE AS total_revenue,
    sum(profit_dollars::DECIMAL(24, 2))::DOUBLE AS total_profit_dollars,
    round(sum(round(margin_pct * 100)) / count(margin_pct)) / 100 AS overall_margin_pct
FROM sales_enriched_rows
WHERE classification IS NOT NULL
GROUP BY ALL
