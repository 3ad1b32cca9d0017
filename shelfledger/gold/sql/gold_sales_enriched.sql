SELECT brand, description, size, classification, store,
    sum(r.sales_quantity)::BIGINT AS sales_quantity,
    round(sum(r.sales_dollars::DECIMAL(24, 8)), 2)::DOUBLE AS sales_dollars,
    sum(r.profit_dollars::DECIMAL(24, 2))::DOUBLE AS profit_dollars,
    round(sum(r.sales_quantity)::BIGINT * CASE
        WHEN regexp_matches(upper(size), '1[.]75L|1750') THEN 1750
        WHEN regexp_matches(upper(size), '1L|1000') THEN 1000
        ELSE coalesce(list_filter([750, 500, 375, 200, 100], lambda ml: contains(size, ml::VARCHAR))[1], 750)
    END * 0.001, 2)::DOUBLE AS volume
FROM sales_enriched_rows r
GROUP BY brand, description, size, classification, store
