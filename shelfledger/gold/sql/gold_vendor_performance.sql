SELECT vendor_name, count(DISTINCT brand) AS brands_supplied, count(DISTINCT description) AS skus_supplied,
    round(sum(cost_per_unit::DECIMAL(24, 4) * quantity), 2)::DOUBLE AS total_purchase_spend,
    round(sum(round(cost_per_unit * 10000)) / (100 * count(cost_per_unit))) / 100 AS avg_cost_per_unit,
    round(10 * sum(receiving_date - po_date) / count(receiving_date - po_date)) / 10 AS avg_lead_time_days,
    count(*) AS total_po_count
FROM silver_purchases
WHERE vendor_name IS NOT NULL
GROUP BY ALL
