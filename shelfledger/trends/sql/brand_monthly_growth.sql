WITH months AS (
    SELECT brand, date_trunc('month', sales_date)::DATE AS month_start,
        coalesce(sum(sales_dollars::DECIMAL(24, 8)), 0) AS taken
    FROM silver_sales
    WHERE brand IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY month_start ORDER BY taken DESC)::INTEGER AS month_rank FROM months
)
SELECT m.brand, m.month_start, m.taken::DOUBLE AS revenue, m.month_rank,
    p.taken::DOUBLE AS previous_revenue, p.month_rank AS previous_rank,
    CASE WHEN p.taken > 0 THEN 100 * (m.taken - p.taken)::DOUBLE / p.taken::DOUBLE END AS growth_pct
FROM ranked m LEFT JOIN ranked p ON p.brand = m.brand AND p.month_start = m.month_start - INTERVAL 1 MONTH
