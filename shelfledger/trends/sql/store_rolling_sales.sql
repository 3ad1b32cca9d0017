WITH calendar AS (
    SELECT store, first_day + unnest(range(last_day - first_day + 1))::INTEGER AS sales_date
    FROM (
        SELECT store, min(sales_date) AS first_day, max(sales_date) AS last_day
        FROM silver_sales
        WHERE store IS NOT NULL
        GROUP BY store
    )
), days AS (
    SELECT store, sales_date,
        coalesce(sum(sales_dollars::DECIMAL(24, 8)), 0) AS taken,
        coalesce(sum(profit_dollars::DECIMAL(24, 2)), 0) AS earned
    FROM calendar LEFT JOIN sales_enriched_rows USING (store, sales_date)
    GROUP BY ALL
)
SELECT store, sales_date, taken::DOUBLE AS revenue, earned::DOUBLE AS profit,
    sum(taken) OVER (in_time ROWS 6 PRECEDING)::DOUBLE AS revenue_7d,
    sum(taken) OVER (in_time ROWS 27 PRECEDING)::DOUBLE AS revenue_28d,
    sum(earned) OVER (in_time ROWS 27 PRECEDING)::DOUBLE AS profit_28d,
    sum(earned) OVER (PARTITION BY store, year(sales_date) ORDER BY sales_date)::DOUBLE AS profit_ytd
FROM days
WINDOW in_time AS (PARTITION BY store ORDER BY sales_date)
