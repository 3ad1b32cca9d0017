SELECT *, count(*) OVER (PARTITION BY vendor_number, po_number, invoice_date) AS copies
FROM usable_invoices
QUALIFY row_number() OVER (
    PARTITION BY vendor_number, po_number, invoice_date
    ORDER BY loaded_at, pay_date NULLS FIRST, quantity NULLS FIRST, dollars NULLS FIRST, freight NULLS FIRST
) = 1
