WITH parsed AS (
    SELECT brand, description,
        CASE WHEN regexp_full_match(price, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(price AS DOUBLE)) THEN try_cast(price AS DOUBLE) END AS price
    FROM raw_prices
)
SELECT brand, description, min(price) AS price
FROM parsed
WHERE brand IS NOT NULL AND description IS NOT NULL AND price > 0
GROUP BY brand, description
