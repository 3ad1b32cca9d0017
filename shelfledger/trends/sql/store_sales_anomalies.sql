WITH days AS (
    SELECT store, sales_date, coalesce(sum(sales_dollars::DECIMAL(24, 8)), 0) AS taken
    FROM silver_sales
    WHERE store IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY ALL
), centred AS (
    SELECT *, quantile_disc(taken, 0.5) OVER (PARTITION BY store, dayofweek(sales_date)) AS usual FROM days
), scaled AS (
    SELECT *, quantile_disc(abs(taken - usual), 0.5) OVER (PARTITION BY store, dayofweek(sales_date)) AS deviation
    FROM centred
)
SELECT store, sales_date, taken::DOUBLE AS revenue, usual::DOUBLE AS usual_revenue,
    deviation::DOUBLE AS usual_deviation, if(taken > usual, 'high', 'low') AS direction
FROM scaled
WHERE deviation > 0 AND abs(taken - usual) > 5 * deviation
