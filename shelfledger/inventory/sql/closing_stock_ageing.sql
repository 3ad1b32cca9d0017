WITH held AS (
    SELECT brand, description, sum(on_hand)::BIGINT AS end_units,
        sum(inventory_value::DECIMAL(24, 2))::DOUBLE AS end_value
    FROM silver_end_inventory
    WHERE on_hand > 0 AND description IS NOT NULL
    GROUP BY brand, description
), deliveries AS (
    SELECT brand, description, quantity, DATE '2024-12-31' - receiving_date AS age,
        sum(quantity) OVER (PARTITION BY brand, description ORDER BY age ROWS UNBOUNDED PRECEDING) - quantity AS newer
    FROM silver_purchases
    WHERE receiving_date <= DATE '2024-12-31'
), remains AS (
    SELECT *, greatest(0, least(quantity, end_units - newer)) AS units
    FROM held LEFT JOIN deliveries USING (brand, description)
)
SELECT brand, description, end_units, end_value,
    coalesce(sum(units) FILTER (age <= 30), 0)::BIGINT AS units_0_30,
    coalesce(sum(units) FILTER (age BETWEEN 31 AND 90), 0)::BIGINT AS units_31_90,
    coalesce(sum(units) FILTER (age BETWEEN 91 AND 180), 0)::BIGINT AS units_91_180,
    end_units - units_0_30 - units_31_90 - units_91_180 AS units_over_180,
    end_value * units_over_180 / end_units AS value_over_180
FROM remains
GROUP BY brand, description, end_units, end_value
