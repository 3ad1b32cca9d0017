WITH in_force AS (
    SELECT file_name, file_id, count(*) OVER (PARTITION BY file_name) AS deliveries
    FROM raw_csv_files JOIN csv_delivery_validation USING (file_id, feed)
    WHERE feed = 'sales'
    QUALIFY status = 'ok'
        AND row_number() OVER (PARTITION BY file_name, status ORDER BY loaded_at DESC, file_id DESC) = 1
)
SELECT file_name, file_id, deliveries, count(line_no) AS row_count,
    coalesce(sum(sales_dollars::DECIMAL(24, 8)), 0)::DOUBLE AS total_revenue
FROM in_force LEFT JOIN csv_sales_load USING (file_id)
GROUP BY ALL
