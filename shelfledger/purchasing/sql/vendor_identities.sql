WITH RECURSIVE lines AS (
    SELECT vendor_number, nullif(trim(upper(vendor_name), ' '), '') AS name,
        sum(cost_per_unit::DECIMAL(24, 4) * quantity) AS spend
    FROM silver_purchases
    WHERE vendor_number IS NOT NULL
    GROUP BY ALL
), links AS (
    SELECT DISTINCT a.vendor_number, b.vendor_number AS other FROM lines a JOIN lines b USING (name)
), reachable AS (
    SELECT vendor_number, vendor_number AS other FROM lines
    UNION
    SELECT r.vendor_number, l.other FROM reachable r JOIN links l ON l.vendor_number = r.other
), members AS (
    SELECT vendor_number, min(other) AS vendor_id FROM reachable GROUP BY ALL
), companies AS (
    SELECT vendor_id, count(DISTINCT vendor_number) AS number_count, count(DISTINCT name) AS name_count,
        round(coalesce(sum(spend), 0), 2)::DOUBLE AS total_purchase_spend
    FROM lines JOIN members USING (vendor_number)
    GROUP BY ALL
)
SELECT * FROM members JOIN companies USING (vendor_id)
