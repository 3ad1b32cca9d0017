SELECT * FROM gold_publish WHERE table_name NOT IN ('inventory_delta', 'vendor_performance')
