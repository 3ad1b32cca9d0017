WITH increment AS (
    SELECT year(sales_date) AS sale_year, month(sales_date) AS sale_month,
        count(*) FILTER (loaded_at >= TIMESTAMP '2024-10-01') AS added_rows
    FROM silver_sales
    GROUP BY ALL
)
SELECT g.*, added_rows,
    CASE added_rows WHEN 0 THEN 'kept' WHEN transaction_count THEN 'inserted' ELSE 'replaced' END AS refresh_action
FROM gold_sales_time_series g JOIN increment USING (sale_year, sale_month)
