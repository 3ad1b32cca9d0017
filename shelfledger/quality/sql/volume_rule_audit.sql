WITH sizes AS (
    SELECT size, coalesce(sum(sales_quantity), 0)::BIGINT AS units_sold,
        regexp_extract(
            upper(trim(size, ' ')),
            '^([0-9]{1,5}(?:[.][0-9]{1,4})?)? *(ML|LITER|LITRE|LTR|L|OZ)(?: +([0-9]{1,3}) *PK)?$',
            ['amount', 'unit', 'pack']
        ) AS label
    FROM silver_sales
    GROUP BY size
), litres AS (
    SELECT size, units_sold,
        0.001 * CASE
            WHEN regexp_matches(upper(size), '1[.]75L|1750') THEN 1750
            WHEN regexp_matches(upper(size), '1L|1000') THEN 1000
            ELSE coalesce(list_filter([750, 500, 375, 200, 100], lambda ml: contains(size, ml::VARCHAR))[1], 750)
        END AS by_rule,
        coalesce(try_cast(label.amount AS DECIMAL(20, 4)), 1) * coalesce(try_cast(label.pack AS INTEGER), 1)
            * CASE WHEN label.unit = 'ML' THEN 0.001 WHEN label.unit = 'OZ' THEN 0.0295735 WHEN label.unit != '' THEN 1
            END AS labelled
    FROM sizes
)
SELECT size, units_sold, by_rule::DOUBLE AS rule_litres_per_unit, labelled::DOUBLE AS label_litres_per_unit,
    round(by_rule * units_sold, 2)::DOUBLE AS rule_volume,
    round((by_rule - labelled) * units_sold, 2)::DOUBLE AS overstated_volume
FROM litres
