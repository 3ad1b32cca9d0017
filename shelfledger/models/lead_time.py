"""Lead time forecasting: days from order placement to first delivery."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, dayofweek, greatest, lit, median

from shelfledger.functions.money import or_zero
from shelfledger.operators.joins import lookup_join
from shelfledger.operators.medians import median_by
from shelfledger.silver.rules import ORDER_KEY
from shelfledger.sources.scratch import materialize

# The order in which effects are fitted. The vendor effect is refitted to control for the order weekday.
_FITTING_ORDER = ("vendor_number", "weekday", "vendor_number")


def forecast_lead_times(purchase_lines_df: DataFrame, cutoff: date) -> DataFrame:
    """Return predicted, actual and baseline (mean) lead times for orders placed on or after the cutoff.

    A prediction is the median lead time plus a vendor effect and an order weekday effect, all fitted
    on orders first delivered before the cutoff. The effects are medians of the residuals (Tukey's
    median polish), which makes them robust to outliers. Vendors not seen in training get an effect
    of zero.
    """
    by_order = (
        purchase_lines_df.dropna(subset=ORDER_KEY)
        .filter("receiving_date >= po_date")
        .groupBy(*ORDER_KEY, "po_date")
    )
    first_receipt_date = F.min("receiving_date")
    orders_df = materialize(
        by_order.agg(
            datediff(first_receipt_date, "po_date").alias("actual_days"),
            dayofweek("po_date").alias("weekday"),
            (first_receipt_date < cutoff).alias("is_training"),
        )
    )
    train_df = orders_df.filter("is_training")
    mean_days, median_days = train_df.agg(
        or_zero(avg("actual_days")), or_zero(median("actual_days"))
    ).first()

    effects: dict[str, DataFrame] = {}
    for factor in _FITTING_ORDER:
        effects.pop(factor, None)
        fitted_df = _predict(train_df, median_days, effects)
        residuals_df = fitted_df.selectExpr(
            factor, "actual_days - predicted_days AS residual"
        )
        effects[factor] = materialize(
            median_by(residuals_df, [factor], "residual", "effect")
        )

    return _predict(
        orders_df.filter(col("po_date") >= cutoff), median_days, effects
    ).select(
        *ORDER_KEY,
        "po_date",
        "actual_days",
        lit(mean_days).alias("baseline_days"),
        greatest("predicted_days", lit(0.0)).alias("predicted_days"),
    )


def _predict(
    orders_df: DataFrame, median_days: float, effects: dict[str, DataFrame]
) -> DataFrame:
    scored_df = orders_df.withColumn("predicted_days", lit(median_days))
    for factor, effect_df in effects.items():
        adjusted = col("predicted_days") + or_zero("effect")
        scored_df = (
            lookup_join(scored_df, effect_df, [factor])
            .withColumn("predicted_days", adjusted)
            .drop("effect")
        )
    return scored_df
