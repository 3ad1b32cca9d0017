SELECT brand, description, list(cost_per_unit ORDER BY cost_per_unit)[(count(*) + 1) // 2] AS median_cost_per_unit
FROM silver_purchases
WHERE cost_per_unit > 0
GROUP BY brand, description
