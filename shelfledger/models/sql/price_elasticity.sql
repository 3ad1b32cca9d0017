WITH months AS (
    SELECT brand, description, sum(sales_quantity) AS units,
        sum(sales_price::DECIMAL(24, 8) * sales_quantity)::DOUBLE / units AS price
    FROM silver_sales
    WHERE brand IS NOT NULL AND description IS NOT NULL
        AND year(sales_date) = 2024 AND sales_quantity > 0 AND sales_price > 0
    GROUP BY brand, description, month(sales_date)
)
SELECT brand, description, count(*)::INTEGER AS month_count,
    regr_slope(ln(units), ln(price)) AS elasticity, regr_intercept(ln(units), ln(price)) AS intercept
FROM months
GROUP BY ALL
HAVING count(*) >= 6 AND round(max(price) / min(price), 12) > 1.01
