SELECT * REPLACE (
    CASE WHEN isfinite(sales_dollars) THEN sales_dollars END AS sales_dollars,
    CASE WHEN isfinite(sales_price) THEN sales_price END AS sales_price,
    CASE
        WHEN regexp_full_match(sales_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(sales_date AS DATE)
        WHEN regexp_full_match(sales_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(sales_date, '%m/%d/%Y')::DATE
    END AS sales_date
)
FROM raw_sales
