WITH daily AS (
    SELECT brand, description, effective_date AS valid_from, price
    FROM price_changes
    QUALIFY row_number() OVER (PARTITION BY brand, description, effective_date ORDER BY update_id DESC) = 1
), turns AS (
    SELECT *
    FROM daily
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY brand, description ORDER BY valid_from NULLS FIRST)
)
SELECT brand, description, valid_from,
    lead(valid_from) OVER (PARTITION BY brand, description ORDER BY valid_from NULLS FIRST) AS valid_to,
    price, valid_to IS NULL AS is_current
FROM turns
QUALIFY price IS NOT NULL
