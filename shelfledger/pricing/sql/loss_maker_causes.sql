WITH kinds AS (
    SELECT brand, description, size,
        CASE WHEN sales_quantity < 0 THEN 'return'
            WHEN sales_dollars = 0 THEN 'giveaway'
            WHEN sales_dollars::DECIMAL(24, 8) < round(sales_price::DECIMAL(24, 8) * sales_quantity, 2) THEN 'discount'
            ELSE 'full_price' END AS kind,
        sum(profit_dollars::DECIMAL(24, 2)) AS profit,
        sum(sales_dollars::DECIMAL(24, 8)) AS revenue
    FROM sales_enriched_rows
    GROUP BY ALL
)
SELECT brand, description, size,
    sum(profit)::DOUBLE AS total_profit_dollars,
    coalesce(sum(profit) FILTER (kind = 'full_price'), 0)::DOUBLE AS full_price_profit,
    coalesce(sum(profit) FILTER (kind = 'discount'), 0)::DOUBLE AS discount_profit,
    coalesce(sum(profit) FILTER (kind = 'giveaway'), 0)::DOUBLE AS giveaway_profit,
    coalesce(sum(profit) FILTER (kind = 'return'), 0)::DOUBLE AS return_profit,
    first(kind ORDER BY profit NULLS LAST, kind) AS main_cause,
    CASE WHEN sum(revenue) > 0 THEN -100 * total_profit_dollars / sum(revenue)::DOUBLE END AS break_even_rise_pct
FROM kinds
GROUP BY brand, description, size
HAVING sum(profit) < 0
