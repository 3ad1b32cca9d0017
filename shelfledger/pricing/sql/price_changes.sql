-- The starting prices and all valid updates. A deletion has no price.
WITH parsed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(price, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(price AS DOUBLE)) THEN try_cast(price AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(effective_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(effective_date AS DATE) END AS effective_date
    )
    FROM raw_price_updates
)
SELECT brand, description, if(change_type = 'set', price, NULL) AS price, effective_date, update_id
FROM parsed
WHERE brand IS NOT NULL AND description IS NOT NULL AND effective_date IS NOT NULL
    AND (change_type = 'delete' OR change_type = 'set' AND price > 0)
UNION ALL BY NAME
SELECT * FROM silver_purchase_prices
