WITH main_vendors AS (
    SELECT brand, description, vendor_name AS main_vendor
    FROM silver_purchases
    WHERE vendor_name IS NOT NULL
    GROUP BY brand, description, vendor_name
    QUALIFY row_number() OVER (PARTITION BY brand, description ORDER BY sum(quantity) DESC, vendor_name) = 1
)
SELECT coalesce(main_vendor, 'Unknown') AS vendor_name,
    count(*) AS transaction_count,
    count(DISTINCT (brand, description)) FILTER (brand IS NOT NULL AND description IS NOT NULL) AS products_sold,
    coalesce(sum(sales_quantity), 0)::BIGINT AS total_units_sold,
    coalesce(sum(sales_dollars::DECIMAL(24, 8)), 0)::DOUBLE AS total_revenue,
    coalesce(sum(profit_dollars::DECIMAL(24, 2)), 0)::DOUBLE AS total_profit_dollars
FROM sales_enriched_rows LEFT JOIN main_vendors USING (brand, description)
GROUP BY ALL
