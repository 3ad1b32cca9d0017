WITH parsed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+ *') THEN try_cast(quantity AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(purchase_price, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(purchase_price AS DOUBLE))
        THEN try_cast(purchase_price AS DOUBLE) END AS purchase_price,
        CASE WHEN regexp_full_match(dollars, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(dollars AS DOUBLE)) THEN try_cast(dollars AS DOUBLE) END AS dollars,
        CASE WHEN regexp_full_match(po_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN try_strptime(po_date, '%m/%d/%Y')::DATE END AS po_date,
        CASE WHEN regexp_full_match(receiving_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN try_strptime(receiving_date, '%m/%d/%Y')::DATE END AS receiving_date,
        CASE WHEN regexp_full_match(invoice_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN try_strptime(invoice_date, '%m/%d/%Y')::DATE END AS invoice_date
    )
    FROM raw_purchases
)
SELECT * FROM parsed WHERE brand IS NOT NULL AND quantity > 0
