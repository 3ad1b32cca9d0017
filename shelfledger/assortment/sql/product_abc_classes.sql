WITH ranked AS (
    SELECT brand, description, size, classification, total_revenue,
        row_number() OVER best_first AS rank_by_revenue,
        total_revenue::DECIMAL(18, 2) AS own,
        sum(own) OVER best_first AS covered,
        sum(own) OVER () AS overall
    FROM gold_product_profitability
    WHERE total_revenue > 0
    WINDOW best_first AS (
        ORDER BY total_revenue DESC,
            brand NULLS FIRST, description NULLS FIRST, size NULLS FIRST, classification NULLS FIRST
    )
)
SELECT * EXCLUDE (own, covered, overall), covered::DOUBLE / overall::DOUBLE AS cumulative_share,
    if(covered - own < 0.8 * overall, 'A', if(covered - own < 0.95 * overall, 'B', 'C')) AS abc_class
FROM ranked
