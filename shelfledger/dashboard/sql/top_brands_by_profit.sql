SELECT rank_by_profit, * EXCLUDE (classification, is_loss_maker, rank_by_profit, rank_by_margin)
FROM gold_brand_profitability
WHERE rank_by_profit <= 10
