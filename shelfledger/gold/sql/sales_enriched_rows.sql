WITH costed AS (
    SELECT s.* EXCLUDE (loaded_at),
        coalesce(median_cost_per_unit::DECIMAL(24, 8), sales_price::DECIMAL(24, 8) * 0.6) AS cost,
        sales_dollars::DECIMAL(24, 8) - cost * sales_quantity AS profit,
        (profit * 1000000000)::HUGEINT AS p,
        nullif((sales_dollars::DECIMAL(24, 8) * 1000000000)::HUGEINT, 0) AS d
    FROM silver_sales s LEFT JOIN cost_lookup USING (brand, description)
)
SELECT * EXCLUDE (cost, profit, p, d),
    cost::DOUBLE AS cost_per_unit,
    round(profit, 2)::DOUBLE AS profit_dollars,
    sign(p) * sign(d) * ((20000 * abs(p) + abs(d)) // (2 * abs(d))) / 100 AS margin_pct
FROM costed
