WITH brands AS (
    SELECT brand, min(classification) AS classification, count(DISTINCT description) AS sku_count,
        sum(sales_quantity)::BIGINT AS total_units_sold,
        round(sum(sales_dollars::DECIMAL(24, 8)), 2)::DOUBLE AS total_revenue,
        sum(profit_dollars::DECIMAL(24, 2))::DOUBLE AS total_profit_dollars,
        round(sum(round(margin_pct * 100)) / count(margin_pct)) / 100 AS avg_margin_pct
    FROM sales_enriched_rows
    GROUP BY ALL
    HAVING sum(sales_quantity) > 0
)
SELECT *,
    coalesce(total_profit_dollars < 0, false) AS is_loss_maker,
    row_number() OVER (ORDER BY total_profit_dollars DESC NULLS LAST, brand NULLS FIRST)::INTEGER AS rank_by_profit,
    row_number() OVER (ORDER BY avg_margin_pct DESC NULLS LAST, brand NULLS FIRST)::INTEGER AS rank_by_margin
FROM brands
