SELECT store, sales_date, count(*) AS transaction_count, sum(sales_quantity)::BIGINT AS total_units_sold,
    sum(sales_dollars::DECIMAL(24, 8))::DOUBLE AS total_revenue,
    sum(profit_dollars::DECIMAL(24, 2))::DOUBLE AS total_profit_dollars
FROM sales_enriched_rows
WHERE sales_date IS NOT NULL
GROUP BY ALL
