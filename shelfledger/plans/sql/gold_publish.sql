WITH totals (table_name, row_count, column_count, total) AS (
    SELECT 'sales_enriched', count(*), 9, sum(profit_dollars) FROM gold_sales_enriched
    UNION ALL SELECT 'product_profitability', count(*), 11, sum(total_profit_dollars) FROM gold_product_profitability
    UNION ALL SELECT 'brand_profitability', count(*), 10, sum(total_profit_dollars) FROM gold_brand_profitability
    UNION ALL SELECT 'loss_makers', count(*), 11, sum(total_profit_dollars) FROM gold_loss_makers
    UNION ALL SELECT 'sales_by_store', count(*), 8, sum(total_profit_dollars) FROM gold_sales_by_store
    UNION ALL SELECT 'sales_time_series', count(*), 10, sum(monthly_profit) FROM gold_sales_time_series
    UNION ALL SELECT 'inventory_delta', count(*), 9, sum(inventory_value_change) FROM gold_inventory_delta
    UNION ALL SELECT 'vendor_performance', count(*), 7, sum(total_purchase_spend) FROM gold_vendor_performance
    UNION ALL SELECT 'size_analysis', count(*), 7, sum(total_profit_dollars) FROM gold_size_analysis
    UNION ALL
    SELECT 'classification_performance', count(*), 7, sum(total_profit_dollars) FROM gold_classification_performance
)
SELECT * EXCLUDE (total), round(coalesce(total, 0), 2) AS control_total FROM totals
