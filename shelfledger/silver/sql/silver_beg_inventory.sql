WITH parsed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(on_hand, ' *[+-]?[0-9]+ *') THEN try_cast(on_hand AS INTEGER) END AS on_hand,
        CASE WHEN regexp_full_match(price, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(price AS DOUBLE)) THEN try_cast(price AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(start_date AS DATE) END AS start_date
    )
    FROM raw_begin_inventory
)
SELECT *, round(price::DECIMAL(24, 8) * on_hand, 2)::DOUBLE AS total_cost, total_cost AS inventory_value
FROM parsed
WHERE inventory_id IS NOT NULL AND brand IS NOT NULL AND price > 0
QUALIFY row_number() OVER (
    PARTITION BY inventory_id
    ORDER BY store NULLS FIRST, brand, description NULLS FIRST, size NULLS FIRST, on_hand NULLS FIRST, price,
        start_date NULLS FIRST
) = 1
