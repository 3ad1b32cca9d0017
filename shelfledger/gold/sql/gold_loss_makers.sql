WITH bottlings AS (
    SELECT brand, description, size, min(classification) AS classification, count(DISTINCT store) AS stores_stocking,
        sum(sales_quantity)::BIGINT AS total_units_sold,
        round(sum(sales_dollars::DECIMAL(24, 8)), 2)::DOUBLE AS total_revenue,
        sum(profit_dollars::DECIMAL(24, 2))::DOUBLE AS total_profit_dollars,
        round(sum(round(margin_pct * 100)) / count(margin_pct)) / 100 AS avg_margin_pct
    FROM sales_enriched_rows
    GROUP BY ALL
)
SELECT 'PRODUCT' AS level, *,
    -- The three advice texts shown on the dashboard.
    if(avg_margin_pct < -10, 'DROP — Severe loss, consider discontinuing',
        if(avg_margin_pct < 0, 'REVIEW — Renegotiate cost or reprice', 'MONITOR — Minor loss, watch trend')
    ) AS recommendation
FROM bottlings
WHERE total_profit_dollars < 0
