WITH RECURSIVE receipts AS (
    SELECT brand, description, DATE '-infinity' AS day, sum(on_hand) AS units, sum(price * on_hand) AS worth
    FROM silver_beg_inventory
    WHERE on_hand > 0
    GROUP BY ALL
    UNION ALL
    SELECT brand, description, receiving_date, sum(quantity), sum(cost_per_unit * quantity)
    FROM silver_purchases
    WHERE receiving_date IS NOT NULL AND cost_per_unit > 0
    GROUP BY ALL
), movements AS (
    SELECT * FROM receipts
    UNION ALL
    SELECT brand, description, sales_date, -sales_quantity::BIGINT, NULL FROM silver_sales WHERE sales_date IS NOT NULL
), steps AS (
    SELECT *, count(worth) OVER so_far AS step, sum(units) OVER so_far - units AS stock_before
    FROM movements
    WHERE description IS NOT NULL
    WINDOW so_far AS (PARTITION BY brand, description ORDER BY day, worth NULLS LAST ROWS UNBOUNDED PRECEDING)
    QUALIFY worth IS NOT NULL
), averages AS (
    SELECT *, worth / units AS average_cost FROM steps WHERE step = 1
    UNION ALL
    SELECT s.*, (greatest(s.stock_before, 0) * a.average_cost + s.worth) / (greatest(s.stock_before, 0) + s.units)
    FROM averages a JOIN steps s ON s.brand = a.brand AND s.description = a.description AND s.step = a.step + 1
)
SELECT brand, description, day AS receiving_date, stock_before::BIGINT AS stock_before,
    units::BIGINT AS received_units, average_cost
FROM averages
WHERE isfinite(day)
