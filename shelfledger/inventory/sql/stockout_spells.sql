WITH movements AS (
    SELECT brand, description, DATE '2024-01-01' AS day, on_hand::BIGINT AS units FROM silver_beg_inventory
    UNION ALL SELECT brand, description, receiving_date, quantity FROM silver_purchases
    UNION ALL SELECT brand, description, sales_date, -sales_quantity::BIGINT FROM silver_sales
), calendar AS (
    SELECT brand, description, DATE '2024-01-01' + unnest(range(366))::INTEGER AS day
    FROM (SELECT DISTINCT brand, description FROM movements WHERE brand IS NOT NULL AND description IS NOT NULL)
), balances AS (
    SELECT brand, description, day,
        sum(coalesce(sum(units), 0)) OVER (PARTITION BY brand, description ORDER BY day) AS balance
    FROM calendar LEFT JOIN movements USING (brand, description, day)
    GROUP BY brand, description, day
), empty_days AS (
    SELECT *, day - row_number() OVER (PARTITION BY brand, description ORDER BY day)::INTEGER AS spell
    FROM balances
    WHERE balance <= 0
)
SELECT brand, description, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS spell_days,
    min(balance)::BIGINT AS lowest_balance
FROM empty_days
GROUP BY brand, description, spell
