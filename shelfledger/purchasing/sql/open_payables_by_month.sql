WITH months AS (
    SELECT last_day(make_date(2024, month, 1)) AS month_end FROM range(1, 13) t (month)
), unpaid AS (
    SELECT vendor_number, month_end, month_end - invoice_date AS days, dollars::DECIMAL(24, 8) AS owed
    FROM silver_invoice_purchases
    JOIN months ON invoice_date <= month_end AND (pay_date > month_end OR pay_date IS NULL)
)
SELECT vendor_number, month_end, count(*) AS open_invoices, max(days)::INTEGER AS oldest_days,
    coalesce(sum(owed), 0)::DOUBLE AS open_dollars,
    coalesce(sum(owed) FILTER (days <= 30), 0)::DOUBLE AS dollars_0_30,
    coalesce(sum(owed) FILTER (days BETWEEN 31 AND 60), 0)::DOUBLE AS dollars_31_60,
    coalesce(sum(owed) FILTER (days > 60), 0)::DOUBLE AS dollars_over_60
FROM unpaid
GROUP BY ALL
