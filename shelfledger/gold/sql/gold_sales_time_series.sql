SELECT year(sales_date)::INTEGER AS sale_year, month(sales_date)::INTEGER AS sale_month,
    monthname(sales_date) AS sale_month_name,
    round(sum(sales_dollars::DECIMAL(24, 8)), 2)::DOUBLE AS monthly_revenue,
    sum(profit_dollars::DECIMAL(24, 2))::DOUBLE AS monthly_profit,
    round(sum(round(margin_pct * 100)) / count(margin_pct)) / 100 AS avg_margin_pct,
    sum(sales_quantity)::BIGINT AS total_units_sold,
    count(DISTINCT brand) AS active_brands, count(DISTINCT store) AS active_stores, count(*) AS transaction_count
FROM sales_enriched_rows
WHERE sales_date IS NOT NULL
GROUP BY ALL
