"""Profit bridge: variance analysis of month-over-month profit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from shelfledger.functions.money import from_hundredths, or_zero, reported
from shelfledger.gold.subtotals import exact_revenue, roll_up, to_line_subtotals
from shelfledger.silver.rules import PRODUCT_KEY


def profit_bridge(costed_sales: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in profit into four additive effects.

    Products with positive net units in both months contribute the volume effect (at the previous month's unit
    profit) and the price and cost effects (on the current month's units). All other products, such as new and
    discontinued ones, contribute the range effect. A month is included if it and the previous month had sales.
    """
    is_continuing = expr("coalesce(now_units > 0 AND base_units > 0, false)")

    def per_unit(period: str, metric: str) -> Column:
        return col(f"{period}_{metric}") / when(is_continuing, col(f"{period}_units"))

    price_effect = (per_unit("now", "revenue") - per_unit("base", "revenue")) * col(
        "now_units"
    )
    unit_profit_effect = (per_unit("now", "profit") - per_unit("base", "profit")) * col(
        "now_units"
    )
    effects = {
        "volume_effect": (col("now_units") - col("base_units"))
        * per_unit("base", "profit"),
        "price_effect": price_effect,
        "cost_effect": unit_profit_effect - price_effect,
        "range_effect": when(
            ~is_continuing, or_zero("now_profit") - or_zero("base_profit")
        ),
    }
    by_month = _align_with_previous_month(costed_sales).groupBy("month_start")
    bridge = by_month.agg(
        from_hundredths(F.sum("base_profit")).alias("previous_profit"),
        *(
            from_hundredths(or_zero(F.sum(cents))).alias(name)
            for name, cents in effects.items()
        ),
        from_hundredths(F.sum("now_profit")).alias("profit"),
    )
    return bridge.dropna(subset=["month_start", "previous_profit", "profit"])


def _align_with_previous_month(costed_sales: DataFrame) -> DataFrame:
    """Return current (``now_``) and previous (``base_``) metrics per product and month, with amounts in cents."""
    metrics = {
        "units": or_zero("units"),
        "revenue": reported(exact_revenue() * 100),
        "profit": or_zero("profit_cents"),
    }
    metrics_struct = struct(*(value.alias(name) for name, value in metrics.items()))
    monthly = roll_up(
        to_line_subtotals(costed_sales), [*PRODUCT_KEY, "month_start"]
    ).withColumn("figures", metrics_struct)
    # Emit each row for its own month and as the next month's baseline, so discontinued products are included.
    stack_expr = "stack(2, month_start, figures, NULL, add_months(month_start, 1), NULL, figures)"
    stacked = monthly.selectExpr(
        *PRODUCT_KEY, f"{stack_expr} AS (month_start, now, base)"
    )
    sums = [
        F.sum(f"{period}.{name}").alias(f"{period}_{name}")
        for period in ("now", "base")
        for name in metrics
    ]
    return stacked.groupBy(*PRODUCT_KEY, "month_start").agg(*sums)
