WITH tallies AS (
    SELECT * FROM raw_value_counts
    WHERE is_text AND column_name NOT IN ('description', 'size', 'vendor_name', 'inventory_id')
), judged AS (
    SELECT *,
        regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(text AS DATE) IS NOT NULL AS year_first,
        regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            AND try_strptime(text, '%m/%d/%Y') IS NOT NULL AS month_first,
        CASE
            WHEN text IS NULL THEN NULL
            WHEN column_name = 'sales_date' THEN year_first OR month_first
            WHEN column_name IN ('start_date', 'end_date') THEN year_first
            WHEN column_name LIKE '%date' THEN month_first AND length(text) = 10
            WHEN column_name IN ('quantity', 'on_hand')
                THEN regexp_full_match(text, ' *[+-]?[0-9]+ *') AND try_cast(text AS INTEGER) IS NOT NULL
            ELSE regexp_full_match(text, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)
        END AS parses
    FROM tallies
)
SELECT table_name, column_name,
    sum(if(text IS NULL, n, 0))::BIGINT AS null_count,
    sum(if(parses, n, 0))::BIGINT AS parsed_count,
    sum(if(NOT parses, n, 0))::BIGINT AS bad_count,
    first(text ORDER BY n DESC, text) FILTER (NOT parses) AS top_bad_value
FROM judged
GROUP BY ALL
