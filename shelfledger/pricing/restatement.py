"""Profit restatement under a different price list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from shelfledger.functions.money import from_hundredths, or_zero, sum_integral_doubles
from shelfledger.gold.costing import median_costs, profit_cents, unit_cost
from shelfledger.operators.joins import lookup_join
from shelfledger.silver.rules import PRODUCT_KEY
from shelfledger.silver.tables import cost_purchases
from shelfledger.sources.scratch import materialize


def restate_profit(
    sales: DataFrame,
    purchase_lines: DataFrame,
    old_prices: DataFrame,
    new_prices: DataFrame,
) -> DataFrame:
    """Compare each brand's profit with purchases costed from the old and new price lists.

    Both median costs share one lookup table, so sales are scanned and joined only once.
    """
    purchase_lines = materialize(
        purchase_lines.select(*PRODUCT_KEY, "quantity", "purchase_price")
    )
    old_costs, new_costs = (
        median_costs(cost_purchases(purchase_lines, prices)).withColumnRenamed(
            "median_cost_per_unit", cost_col
        )
        for cost_col, prices in (("old_cost", old_prices), ("new_cost", new_prices))
    )
    joined = lookup_join(
        sales, old_costs.join(new_costs, list(PRODUCT_KEY), "full"), PRODUCT_KEY
    )
    costed = joined.withColumns(
        {cost_col: unit_cost(cost_col) for cost_col in ("old_cost", "new_cost")}
    )
    profits = costed.withColumns(
        {"old": profit_cents("old_cost"), "new": profit_cents("new_cost")}
    )
    old_profit = or_zero(sum_integral_doubles("old"))
    new_profit = or_zero(sum_integral_doubles("new"))
    return profits.groupBy("brand").agg(
        from_hundredths(old_profit).alias("profit_before"),
        from_hundredths(new_profit).alias("profit_after"),
        from_hundredths(new_profit - old_profit).alias("profit_change"),
        count_if(~col("old").eqNullSafe(col("new"))).alias("rows_changed"),
        ((new_profit < 0) & (old_profit >= 0)).alias("turns_to_loss"),
    )
