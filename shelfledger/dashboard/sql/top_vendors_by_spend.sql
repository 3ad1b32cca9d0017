SELECT row_number() OVER (ORDER BY total_purchase_spend DESC NULLS LAST, vendor_name)::INTEGER AS rank_by_spend,
    vendor_name, total_purchase_spend, avg_lead_time_days, total_po_count
FROM gold_vendor_performance
QUALIFY rank_by_spend <= 10
