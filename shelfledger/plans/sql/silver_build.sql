WITH priced AS (
    SELECT 'beg_inventory' AS table_name, inventory_id AS name, brand, price FROM raw_begin_inventory
    UNION ALL SELECT 'end_inventory', inventory_id, brand, price FROM raw_end_inventory
    UNION ALL SELECT 'purchase_prices', description, brand, price FROM raw_prices
), usable AS (
    SELECT table_name
    FROM priced
    WHERE name IS NOT NULL AND brand IS NOT NULL
        AND regexp_full_match(price, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND try_cast(price AS DOUBLE) > 0 AND isfinite(try_cast(price AS DOUBLE))
    UNION ALL SELECT 'sales' FROM raw_sales
    UNION ALL SELECT 'purchases' FROM usable_purchase_lines
    UNION ALL SELECT 'invoice_purchases' FROM usable_invoices
), sizes (table_name, rows_in, rows_out, column_count) AS (
    VALUES
        ('sales', (SELECT count(*) FROM raw_sales), (SELECT count(*) FROM silver_sales), 10),
        ('purchases', (SELECT count(*) FROM raw_purchases), (SELECT count(*) FROM silver_purchases), 14),
        ('purchase_prices', (SELECT count(*) FROM raw_prices), (SELECT count(*) FROM silver_purchase_prices), 3),
        ('invoice_purchases', (SELECT count(*) FROM raw_invoices), (SELECT count(*) FROM silver_invoice_purchases), 8),
        ('beg_inventory', (SELECT count(*) FROM raw_begin_inventory), (SELECT count(*) FROM silver_beg_inventory), 10),
        ('end_inventory', (SELECT count(*) FROM raw_end_inventory), (SELECT count(*) FROM silver_end_inventory), 10)
), accepted AS (
    SELECT table_name, count(*) AS usable_rows FROM usable GROUP BY ALL
)
SELECT table_name, rows_in, rows_in - coalesce(usable_rows, 0) AS rows_rejected,
    coalesce(usable_rows, 0) - rows_out AS rows_repeated, rows_out, column_count
FROM sizes LEFT JOIN accepted USING (table_name)
