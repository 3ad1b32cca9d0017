WITH calendar AS (
    SELECT brand, description, DATE '2024-01-01' + unnest(range(366))::INTEGER AS sales_date
    FROM (SELECT DISTINCT brand, description FROM silver_sales WHERE year(sales_date) = 2024)
), daily AS (
    SELECT brand, description, sales_date, coalesce(sum(sales_quantity), 0) AS units
    FROM calendar LEFT JOIN silver_sales USING (brand, description, sales_date)
    GROUP BY ALL
), demand AS (
    SELECT brand, description, avg(units) AS mean_daily_units, stddev_pop(units) AS sd_daily_units
    FROM daily
    GROUP BY ALL
), lead_times AS (
    SELECT brand, description, avg(receiving_date - po_date) AS lead_days
    FROM silver_purchases
    WHERE receiving_date >= po_date
    GROUP BY ALL
), stock AS (
    SELECT brand, description, sum(on_hand) AS units FROM silver_end_inventory GROUP BY ALL
)
SELECT demand.*, lead_days,
    mean_daily_units * lead_days + 1.65 * sd_daily_units * sqrt(lead_days) AS reorder_point,
    coalesce(stock.units, 0)::BIGINT AS end_units
FROM demand JOIN lead_times USING (brand, description) LEFT JOIN stock USING (brand, description)
