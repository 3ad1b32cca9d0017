WITH texts AS (
    SELECT file_id, line_no,
        max(text) FILTER (column_name = 'store') AS store,
        max(text) FILTER (column_name = 'brand') AS brand,
        max(text) FILTER (column_name = 'description') AS description,
        max(text) FILTER (column_name = 'size') AS size,
        max(text) FILTER (column_name = 'classification') AS classification,
        max(text) FILTER (column_name = 'sales_quantity') AS sales_quantity,
        max(text) FILTER (column_name = 'sales_dollars') AS sales_dollars,
        max(text) FILTER (column_name = 'sales_price') AS sales_price,
        max(text) FILTER (column_name = 'sales_date') AS sales_date
    FROM csv_good_values
    WHERE feed = 'sales'
    GROUP BY ALL
)
SELECT * REPLACE (
    CASE WHEN regexp_full_match(store, ' *[+-]?[0-9]+ *') THEN try_cast(store AS BIGINT) END AS store,
    CASE WHEN regexp_full_match(brand, ' *[+-]?[0-9]+ *') THEN try_cast(brand AS BIGINT) END AS brand,
    CASE WHEN regexp_full_match(classification, ' *[+-]?[0-9]+ *')
        THEN try_cast(classification AS INTEGER) END AS classification,
    CASE WHEN regexp_full_match(sales_quantity, ' *[+-]?[0-9]+ *')
        THEN try_cast(sales_quantity AS INTEGER) END AS sales_quantity,
    CASE WHEN regexp_full_match(sales_dollars, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(sales_dollars AS DOUBLE)) THEN try_cast(sales_dollars AS DOUBLE) END AS sales_dollars,
    CASE WHEN regexp_full_match(sales_price, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(sales_price AS DOUBLE)) THEN try_cast(sales_price AS DOUBLE) END AS sales_price,
    CASE
        WHEN regexp_full_match(sales_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(sales_date AS DATE)
        WHEN regexp_full_match(sales_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(sales_date, '%m/%d/%Y')::DATE
    END AS sales_date
)
FROM texts
