"""Weekly demand forecasting with exponential smoothing."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    floor,
    get,
    lit,
    posexplode,
    when,
)

from shelfledger.functions.money import or_zero
from shelfledger.silver.rules import PRODUCT_KEY, drop_null_product_keys
from shelfledger.sources.scratch import materialize

# Candidate decay factors: the weight of a week relative to the following week.
DECAYS = (0.3, 0.5, 0.7, 0.8, 0.9)


def forecast_demand(sales_df: DataFrame, cutoff: date, horizon: int = 4) -> DataFrame:
    """Return forecast and actual units per product for the ``horizon`` weeks starting at the cutoff.

    The forecast is an exponentially weighted mean of weekly units since the product's first sale.
    The decay factor is selected by backtesting on the last ``horizon`` weeks before the cutoff.
    Sales on or after the cutoff are used only for evaluation.
    """
    valid_df = drop_null_product_keys(sales_df).filter("sales_quantity > 0")
    by_week = valid_df.groupBy(
        *PRODUCT_KEY,
        floor(datediff("sales_date", lit(cutoff)) / 7).cast("int").alias("week")
    )
    weekly_df = materialize(by_week.agg(F.sum("sales_quantity").alias("units")))
    products_df = weekly_df.groupBy(*PRODUCT_KEY).agg(
        _smoothed_level(_select_best_decay(weekly_df, horizon), origin=0).alias(
            "forecast_units"
        ),
        _units_in(-1).alias("last_week_units"),
        array(*map(_units_in, range(horizon))).alias("actuals"),
    )
    with_history_df = products_df.filter("forecast_units IS NOT NULL")
    forecast_df = with_history_df.select(
        "*", posexplode("actuals").alias("week", "actual_units")
    )
    week_start = date_add(lit(cutoff), 7 * col("week")).alias("week_start")
    return forecast_df.select(
        *PRODUCT_KEY, week_start, "actual_units", "last_week_units", "forecast_units"
    )


def _units_in(week: int) -> Column:
    return or_zero(F.sum(when(col("week") == week, col("units"))))


def _smoothed_level(decay: float, origin: int) -> Column:
    """Return an aggregate expression for smoothed weekly units before week ``origin``; null if there are no sales.

    Weeks without sales have no row, but still count as zero because the denominator includes their weights.
    """
    age = when(col("week") < origin, origin - 1 - col("week"))
    total_weight = (1 - F.pow(decay, F.max(age) + 1)) / (1 - decay)
    return F.sum(col("units") * F.pow(decay, age)) / total_weight


def _select_best_decay(weekly_df: DataFrame, horizon: int) -> float:
    holdout_units = [_units_in(week) for week in range(-horizon, 0)]
    levels = [_smoothed_level(decay, origin=-horizon) for decay in DECAYS]
    abs_errors = [
        sum(F.abs(level - actual) for actual in holdout_units) for level in levels
    ]
    errors_df = (
        weekly_df.filter("week < 0")
        .groupBy(*PRODUCT_KEY)
        .agg(array(*abs_errors).alias("misses"))
    )
    total_errors = errors_df.agg(
        *(or_zero(F.sum(get("misses", index))) for index in range(len(DECAYS)))
    ).first()
    return min(zip(total_errors, DECAYS))[1]
