WITH counts AS (
    SELECT false AS closing, brand, description, size, on_hand, price FROM silver_beg_inventory
    UNION ALL
    SELECT true, brand, description, size, on_hand, price FROM silver_end_inventory
), holdings AS (
    -- Units, prices in hundred-millionths of a dollar and numbers of counts, at opening (0) and closing (1).
    SELECT brand, description, size,
        sum(if(closing, 0, on_hand)) AS u0, sum(if(closing, on_hand, 0)) AS u1,
        sum(if(closing, 0, round(price * 1e8))::HUGEINT) AS p0, sum(if(closing, round(price * 1e8), 0)::HUGEINT) AS p1,
        greatest(count_if(NOT closing), 1) AS n0, greatest(count_if(closing), 1) AS n1
    FROM counts
    WHERE on_hand IS NOT NULL
    GROUP BY brand, description, size, closing AND (description IS NULL OR size IS NULL)
), changes AS (
    SELECT *, u1 * p1 * n0 - u0 * p0 * n1 AS change, n0 * n1 * 1000000 AS cent FROM holdings
)
SELECT brand, description, size,
    (
        SELECT coalesce(min(vendor_name), 'Unknown')
        FROM silver_purchases p
        WHERE p.brand = changes.brand AND p.description = changes.description
    ) AS vendor_name,
    u0::BIGINT AS beg_on_hand, u1::BIGINT AS end_on_hand, (u1 - u0)::BIGINT AS inventory_change,
    sign(change) * ((2 * abs(change) + cent) // (2 * cent)) / 100 AS inventory_value_change,
    if(u1 = 0, 'DEPLETED', if(5 * u1 > 6 * u0, 'OVERSTOCKED', 'STABLE')) AS stock_status
FROM changes
WHERE u0 > 0 OR u1 > 0
