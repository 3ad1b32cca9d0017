WITH priced AS (
    SELECT vendor_number, po_number, p.brand, p.description, receiving_date, quantity, h.price AS list_price,
        round(coalesce(h.price, purchase_price)::DECIMAL(24, 8), 4) AS cost
    FROM silver_purchases p
    LEFT JOIN price_list_history h ON p.brand = h.brand AND p.description = h.description
        AND receiving_date >= coalesce(valid_from, DATE '-infinity')
        AND receiving_date < coalesce(valid_to, DATE 'infinity')
)
SELECT * EXCLUDE (cost), cost::DOUBLE AS cost_per_unit, round(cost * quantity, 2)::DOUBLE AS total_cost
FROM priced
