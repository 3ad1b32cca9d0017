SELECT store,
    row_number() OVER (
        PARTITION BY store
        ORDER BY profit_dollars DESC NULLS LAST,
            brand NULLS FIRST, description NULLS FIRST, size NULLS FIRST, classification NULLS FIRST
    )::INTEGER AS rank_in_store,
    * EXCLUDE (store, volume)
FROM gold_sales_enriched
WHERE store IS NOT NULL AND sales_quantity > 0
QUALIFY rank_in_store <= 10
