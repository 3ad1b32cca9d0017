WITH orders AS (
    SELECT vendor_number, po_number, sum(freight::DECIMAL(24, 8))::DOUBLE AS freight
    FROM silver_invoice_purchases
    GROUP BY ALL
)
SELECT vendor_number, po_number, brand, description, receiving_date, quantity, cost_per_unit,
    coalesce(freight, 0) * quantity / sum(quantity) OVER (PARTITION BY vendor_number, po_number) AS freight_share,
    cost_per_unit + freight_share / quantity AS landed_cost_per_unit
FROM silver_purchases LEFT JOIN orders USING (vendor_number, po_number)
