SELECT *
FROM usable_invoices
QUALIFY row_number() OVER (
    PARTITION BY vendor_number, po_number, invoice_date
    ORDER BY pay_date NULLS FIRST, quantity NULLS FIRST, dollars NULLS FIRST, freight NULLS FIRST, loaded_at
) = 1
