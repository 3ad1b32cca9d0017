SELECT grouping(store) = 0 AS by_store, grouping(size) = 0 AS by_size,
    grouping(classification) = 0 AS by_classification, store, size, classification,
    sum(sales_dollars::DECIMAL(24, 2))::DOUBLE AS total_revenue,
    sum(profit_dollars::DECIMAL(24, 2))::DOUBLE AS total_profit,
    sum(sales_quantity)::BIGINT AS total_units_sold,
    sum(volume::DECIMAL(24, 2))::DOUBLE AS total_volume,
    count(DISTINCT brand) AS unique_brands
FROM gold_sales_enriched
GROUP BY CUBE (store, size, classification)
