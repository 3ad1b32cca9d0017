SELECT loaded_at::DATE AS load_date, count(*) AS row_count,
    count(*) FILTER (sales_date IS NULL) AS undated_rows,
    count(*) FILTER (loaded_at::DATE - sales_date > 1) AS late_rows,
    max(loaded_at::DATE - sales_date)::INTEGER AS max_delay_days,
    coalesce(sum(sales_dollars::DECIMAL(24, 8)), 0)::DOUBLE AS revenue
FROM silver_sales
GROUP BY 1
