SELECT
    sum(sales_dollars::DECIMAL(24, 2))::DOUBLE AS total_revenue,
    sum(profit_dollars::DECIMAL(24, 2))::DOUBLE AS total_profit,
    sum(sales_quantity)::BIGINT AS total_units_sold,
    sum(volume::DECIMAL(24, 2))::DOUBLE AS total_volume
FROM gold_sales_enriched
