WITH RECURSIVE labels AS (
    SELECT brand, description FROM silver_sales WHERE brand IS NOT NULL
    UNION SELECT brand, description FROM silver_purchases
    UNION SELECT brand, description FROM silver_purchase_prices
), links AS (
    SELECT DISTINCT a.brand, b.brand AS other
    FROM labels a JOIN labels b USING (description)
    WHERE trim(description, ' ') != ''
), reachable AS (
    SELECT brand, brand AS other FROM labels
    UNION
    SELECT r.brand, l.other FROM reachable r JOIN links l ON l.brand = r.other
), members AS (
    SELECT brand, min(other) AS family_id, count(*) AS family_brands FROM reachable GROUP BY ALL
), revenues AS (
    SELECT family_id, sum(sales_dollars::DECIMAL(24, 8)) AS taken
    FROM silver_sales JOIN members USING (brand)
    GROUP BY ALL
)
SELECT members.*, coalesce(taken, 0)::DOUBLE AS family_revenue FROM members LEFT JOIN revenues USING (family_id)
