WITH products AS (
    SELECT brand, description, date_trunc('month', sales_date)::DATE AS month,
        coalesce(sum(sales_quantity), 0) AS units,
        coalesce(sum(sales_dollars::DECIMAL(24, 8)), 0) AS taken,
        coalesce(sum(profit_dollars::DECIMAL(24, 2)), 0) AS earned
    FROM sales_enriched_rows
    WHERE sales_date IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT coalesce(n.month, b.month + INTERVAL 1 MONTH)::DATE AS month_start, n, b,
        coalesce(n.units > 0 AND b.units > 0, false) AS continuing
    FROM products n
    FULL JOIN products b ON n.brand IS NOT DISTINCT FROM b.brand AND n.description IS NOT DISTINCT FROM b.description
        AND n.month = b.month + INTERVAL 1 MONTH
)
SELECT month_start, sum(b.earned)::DOUBLE AS previous_profit,
    sum(if(continuing, (n.units - b.units) * b.earned / b.units, 0)) AS volume_effect,
    sum(if(continuing, n.taken - n.units * b.taken / b.units, 0)) AS price_effect,
    sum(if(continuing, n.units * (b.taken - b.earned) / b.units - (n.taken - n.earned), 0)) AS cost_effect,
    sum(if(continuing, 0, coalesce(n.earned, 0) - coalesce(b.earned, 0)))::DOUBLE AS range_effect,
    sum(n.earned)::DOUBLE AS profit
FROM pairs
GROUP BY month_start
HAVING count(n.earned) > 0 AND count(b.earned) > 0
