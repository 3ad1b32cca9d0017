SELECT vendor_number, po_number, brand, description, receiving_date,
    count(*) AS row_count,
    count(DISTINCT (vendor_name, quantity, purchase_price, dollars, po_date, invoice_date)) AS version_count,
    min(quantity) AS min_quantity, max(quantity) AS max_quantity,
    min(purchase_price) AS min_price, max(purchase_price) AS max_price
FROM usable_purchase_lines
GROUP BY ALL
HAVING version_count > 1
