WITH feeds (feed, required) AS (
    VALUES
        ('sales', 'store brand description size classification sales_quantity sales_dollars sales_price sales_date'),
        ('purchases', 'vendor_number vendor_name po_number brand description quantity purchase_price dollars '
            || 'po_date receiving_date invoice_date'),
        ('prices', 'brand description price'),
        ('invoices', 'vendor_number po_number invoice_date pay_date quantity dollars freight'),
        ('begin_inventory', 'inventory_id store brand description size on_hand price start_date'),
        ('end_inventory', 'inventory_id store brand description size on_hand price end_date')
), headers AS (
    SELECT file_id, list(column_name) AS names, bool_or(collides) AS collides FROM csv_header_normalize GROUP BY ALL
), bodies AS (
    SELECT file_id, count(*) AS lines, count(*) FILTER (len(fields) = len(names)) AS good
    FROM csv_lines JOIN headers USING (file_id)
    WHERE line_no > 1
    GROUP BY ALL
), checked AS (
    SELECT *, required IS NOT NULL AND names IS NOT NULL AS readable,
        list_sort(list_filter(string_split(required, ' '), lambda name: NOT list_contains(names, name))) AS missing
    FROM raw_csv_files LEFT JOIN feeds USING (feed) LEFT JOIN headers USING (file_id) LEFT JOIN bodies USING (file_id)
)
SELECT file_id, feed,
    CASE
        WHEN required IS NULL THEN 'unknown_feed'
        WHEN names IS NULL THEN 'no_header'
        WHEN collides THEN 'name_collision'
        WHEN len(missing) > 0 THEN 'missing_columns'
        ELSE 'ok'
    END AS status,
    CASE WHEN readable AND len(missing) > 0 THEN array_to_string(missing, ',') END AS missing_names,
    CASE WHEN readable THEN coalesce(good, 0) END AS good_lines,
    CASE WHEN readable THEN coalesce(lines - good, 0) END AS bad_lines
FROM checked
