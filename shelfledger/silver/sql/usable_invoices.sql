SELECT * REPLACE (
    CASE WHEN regexp_full_match(invoice_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
        THEN try_strptime(invoice_date, '%m/%d/%Y')::DATE END AS invoice_date,
    CASE WHEN regexp_full_match(pay_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
        THEN try_strptime(pay_date, '%m/%d/%Y')::DATE END AS pay_date,
    CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+ *') THEN try_cast(quantity AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(dollars, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(dollars AS DOUBLE)) THEN try_cast(dollars AS DOUBLE) END AS dollars,
    CASE WHEN regexp_full_match(freight, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(freight AS DOUBLE)) THEN try_cast(freight AS DOUBLE) END AS freight
)
FROM raw_invoices
WHERE po_number IS NOT NULL
