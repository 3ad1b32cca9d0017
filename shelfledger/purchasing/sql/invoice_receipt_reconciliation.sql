WITH documents AS (
    SELECT vendor_number, po_number, quantity, dollars::DECIMAL(24, 8) AS dollars, false AS billed
    FROM silver_purchases
    UNION ALL
    SELECT vendor_number, po_number, quantity, dollars::DECIMAL(24, 8), true FROM silver_invoice_purchases
)
SELECT vendor_number, po_number,
    count(*) FILTER (NOT billed) AS line_count,
    count(*) FILTER (billed) AS invoice_count,
    sum(quantity) FILTER (NOT billed)::BIGINT AS received_units,
    sum(quantity) FILTER (billed)::BIGINT AS invoiced_units,
    sum(dollars) FILTER (NOT billed)::DOUBLE AS received_dollars,
    sum(dollars) FILTER (billed)::DOUBLE AS invoiced_dollars,
    CASE
        WHEN invoice_count = 0 THEN 'not_invoiced'
        WHEN line_count = 0 THEN 'not_received'
        WHEN least(count(quantity), count(dollars)) < count(*) THEN 'incomplete'
        WHEN received_units != invoiced_units THEN 'units_differ'
        WHEN abs(sum(if(billed, dollars, -dollars))) > 0.01 THEN 'dollars_differ'
        ELSE 'matched'
    END AS status
FROM documents
WHERE vendor_number IS NOT NULL AND po_number IS NOT NULL
GROUP BY vendor_number, po_number
