WITH billing AS (
    SELECT vendor_number, count(*) AS order_count,
        100 * avg((status = 'matched')::INTEGER) FILTER (status IN ('matched', 'units_differ', 'dollars_differ'))
            AS matched_order_pct
    FROM invoice_receipt_reconciliation
    GROUP BY vendor_number
), delivery AS (
    SELECT vendor_number, avg(receiving_date - po_date) AS mean_lead_days,
        stddev_pop(receiving_date - po_date) AS sd_lead_days
    FROM silver_purchases
    WHERE po_number IS NOT NULL AND receiving_date >= po_date
    GROUP BY vendor_number
), terms AS (
    SELECT vendor_number,
        100 * sum(freight) FILTER (dollars > 0 AND freight >= 0) / sum(dollars) FILTER (dollars > 0 AND freight >= 0)
            AS freight_pct,
        avg(pay_date - invoice_date) FILTER (pay_date >= invoice_date) AS mean_days_to_pay
    FROM silver_invoice_purchases
    GROUP BY vendor_number
)
SELECT * FROM billing LEFT JOIN delivery USING (vendor_number) LEFT JOIN terms USING (vendor_number)
