SELECT vendor_number, date_trunc('month', receiving_date)::DATE AS month_start,
    count(*) AS line_count,
    count(*) FILTER (purchase_price > price) AS lines_above_list,
    round(sum(purchase_price::DECIMAL(24, 8) * quantity), 2)::DOUBLE AS charged_dollars,
    round(sum(price::DECIMAL(24, 8) * quantity), 2)::DOUBLE AS list_dollars,
    round(charged_dollars - list_dollars, 2) AS variance_dollars
FROM silver_purchases JOIN silver_purchase_prices USING (brand, description)
WHERE purchase_price > 0
GROUP BY vendor_number, month_start
