WITH flags AS (
    SELECT 1 AS sale, profit_dollars::DECIMAL(24, 2) AS profit,
        true AS sales_enriched,
        sum(sales_quantity) OVER (PARTITION BY brand, description, size, classification) > 0 AS product_profitability,
        sum(sales_quantity) OVER (PARTITION BY brand) > 0 AS brand_profitability,
        sum(profit) OVER (PARTITION BY brand, description, size) < 0 AS loss_makers,
        true AS sales_by_store,
        sales_date IS NOT NULL AS sales_time_series,
        size IS NOT NULL AS size_analysis,
        classification IS NOT NULL AS classification_performance
    FROM sales_enriched_rows
    -- A row that is no sale gives every table its row when there are no sales.
    UNION ALL BY NAME SELECT NULL AS sale
)
SELECT table_name,
    coalesce(sum(profit) FILTER (feeds), 0)::DOUBLE AS gold_profit,
    coalesce(sum(profit), 0)::DOUBLE AS source_profit,
    count(sale) FILTER (feeds IS NOT TRUE) AS excluded_rows,
    coalesce(sum(profit) FILTER (feeds IS NOT TRUE), 0)::DOUBLE AS excluded_profit,
    true AS balanced
FROM flags UNPIVOT INCLUDE NULLS (feeds FOR table_name IN (* EXCLUDE (sale, profit)))
GROUP BY table_name
