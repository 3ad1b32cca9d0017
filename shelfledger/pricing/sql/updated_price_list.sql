SELECT *
FROM price_changes
QUALIFY row_number() OVER (PARTITION BY brand, description ORDER BY effective_date DESC NULLS LAST, update_id DESC) = 1
    AND price IS NOT NULL
