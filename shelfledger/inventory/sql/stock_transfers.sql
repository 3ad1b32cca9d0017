-- Matches unit by unit.
WITH stock AS (
    SELECT store, brand, description, sum(on_hand)::BIGINT AS held
    FROM silver_end_inventory
    WHERE on_hand > 0 AND store IS NOT NULL
    GROUP BY ALL
), demand AS (
    SELECT store, brand, description, ceil(sum(sales_quantity) / 3)::BIGINT AS wanted
    FROM silver_sales
    WHERE sales_quantity > 0 AND store IS NOT NULL AND DATE '2024-12-31' - sales_date BETWEEN 0 AND 89
    GROUP BY ALL
), given AS (
    SELECT brand, description, store AS from_store,
        row_number() OVER (PARTITION BY brand, description ORDER BY held DESC, store) AS k
    FROM (SELECT *, unnest(range(held)) FROM stock ANTI JOIN demand USING (store, brand, description))
), taken AS (
    SELECT brand, description, store AS to_store,
        row_number() OVER (PARTITION BY brand, description ORDER BY lacking DESC, store) AS k
    FROM (
        SELECT *, wanted - coalesce(held, 0) AS lacking, unnest(range(lacking))
        FROM demand LEFT JOIN stock USING (store, brand, description)
    )
)
SELECT brand, description, from_store, to_store, count(*) AS units
FROM given JOIN taken USING (brand, description, k)
GROUP BY ALL
