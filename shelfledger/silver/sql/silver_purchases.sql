WITH kept AS (
    SELECT *
    FROM usable_purchase_lines
    QUALIFY row_number() OVER (
        PARTITION BY vendor_number, po_number, brand, description, receiving_date
        ORDER BY vendor_name NULLS FIRST, quantity, purchase_price NULLS FIRST, dollars NULLS FIRST,
            po_date NULLS FIRST, invoice_date NULLS FIRST, loaded_at
    ) = 1
), costed AS (
    SELECT kept.*, round(coalesce(price, purchase_price)::DECIMAL(24, 8), 4) AS cost
    FROM kept LEFT JOIN silver_purchase_prices USING (brand, description)
)
SELECT * EXCLUDE (cost), cost::DOUBLE AS cost_per_unit, round(cost * quantity, 2)::DOUBLE AS total_cost
FROM costed
