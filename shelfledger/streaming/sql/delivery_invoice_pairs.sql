SELECT DISTINCT d.vendor_number, d.po_number, d.receiving_date, i.invoice_date,
    (i.invoice_date - d.receiving_date)::INTEGER AS days_to_invoice
FROM usable_purchase_lines d
LEFT JOIN usable_invoices i ON i.vendor_number = d.vendor_number AND i.po_number = d.po_number
    AND i.invoice_date - d.receiving_date BETWEEN -5 AND 30
WHERE d.vendor_number IS NOT NULL AND d.po_number IS NOT NULL AND d.receiving_date IS NOT NULL
