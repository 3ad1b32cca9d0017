WITH declared AS (
    SELECT feed, column_name, count(*) AS file_count
    FROM csv_delivery_validation JOIN csv_header_normalize USING (file_id)
    WHERE status = 'ok'
    GROUP BY ALL
), seen AS (
    SELECT feed, column_name, count(text) AS filled, count(*) AS fields,
        count_if(regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS INTEGER) IS NOT NULL) AS ints,
        count_if(regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL) AS bigints,
        count_if(
            regexp_full_match(text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(text AS DOUBLE))
        ) AS doubles,
        count_if(regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(text AS DATE) IS NOT NULL) AS dates
    FROM csv_good_values
    GROUP BY ALL
)
SELECT feed, column_name,
    CASE nullif(filled, 0)
        WHEN ints THEN 'int' WHEN bigints THEN 'bigint' WHEN doubles THEN 'double' WHEN dates THEN 'date' ELSE 'string'
    END AS inferred_type,
    file_count, coalesce(filled, 0) AS value_count, coalesce(fields - filled, 0) AS null_count
FROM declared LEFT JOIN seen USING (feed, column_name)
