WITH sales AS (
    SELECT date_trunc('month', sales_date)::DATE AS month_start, classification,
        sales_dollars::DECIMAL(24, 8) AS dollars, profit_dollars::DECIMAL(24, 2) AS earned,
        median_cost_per_unit IS NULL AS guessed
    FROM sales_enriched_rows LEFT JOIN cost_lookup USING (brand, description)
)
SELECT month_start, classification,
    count(*) AS row_count,
    coalesce(sum(dollars), 0)::DOUBLE AS revenue,
    coalesce(sum(earned), 0)::DOUBLE AS profit,
    count(*) FILTER (guessed) AS guessed_rows,
    coalesce(sum(dollars) FILTER (guessed), 0)::DOUBLE AS guessed_revenue,
    coalesce(sum(earned) FILTER (guessed), 0)::DOUBLE AS guessed_profit
FROM sales
GROUP BY ALL
