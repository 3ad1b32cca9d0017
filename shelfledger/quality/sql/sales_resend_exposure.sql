WITH marked AS (
    SELECT *, loaded_at::DATE > min(loaded_at::DATE) OVER (
        PARTITION BY store, brand, description, size, classification, sales_quantity, sales_dollars, sales_price,
            sales_date
    ) AS suspect
    FROM silver_sales
)
SELECT store, date_trunc('month', sales_date)::DATE AS month_start,
    count(*) AS row_count,
    count(*) FILTER (suspect) AS suspect_rows,
    coalesce(sum(sales_quantity) FILTER (suspect), 0)::BIGINT AS suspect_units,
    coalesce(sum(sales_dollars::DECIMAL(24, 8)) FILTER (suspect), 0)::DOUBLE AS suspect_revenue
FROM marked
GROUP BY ALL
