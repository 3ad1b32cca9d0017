WITH last_sales AS (
    SELECT store, brand, description, max(sales_date) AS last_sale_date
    FROM silver_sales
    WHERE sales_quantity > 0 AND sales_date <= DATE '2024-12-31'
    GROUP BY ALL
)
SELECT inventory_id, store, brand, description, on_hand, inventory_value, last_sale_date,
    (DATE '2024-12-31' - last_sale_date)::INTEGER AS idle_days
FROM silver_end_inventory LEFT JOIN last_sales USING (store, brand, description)
WHERE on_hand > 0 AND store IS NOT NULL AND description IS NOT NULL AND (idle_days IS NULL OR idle_days >= 90)
