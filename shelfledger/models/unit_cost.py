"""Unit cost prediction from shelf price and classification."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    ln,
    percentile,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfledger.functions.money import or_zero
from shelfledger.gold.costing import FALLBACK_COST_RATIO
from shelfledger.operators.joins import lookup_join, prepare_lookup
from shelfledger.silver.rules import PRODUCT_KEY, drop_null_product_keys
from shelfledger.sources.scratch import materialize

NUM_FOLDS = 10

# Ridge (L2) penalty. Shrinks the slope toward zero when a group has few samples or little variance in log price.
_SLOPE_PENALTY = 2.0

# Training log ratios are clipped to this many IQRs beyond the quartiles of their group and fold (Tukey's fences).
# This limits the impact of data entry errors, such as a per-case price, regardless of the typical ratio.
_IQR_MULTIPLIER = 3


def predict_unit_costs(
    sales_df: DataFrame, costs_df: DataFrame, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Return the predicted and known unit cost of every product sold at a positive price.

    The log cost-to-price ratio is regressed on log price per classification. Classifications with no
    known costs fall back to the global fit, and then to ``FALLBACK_COST_RATIO``. Products are assigned
    to folds by hashing the product key and predicted out of fold, so the error on known costs is a
    cross-validated estimate of the error on unknown costs.
    """
    known_df = costs_df.select(
        *PRODUCT_KEY, col("median_cost_per_unit").alias("known_cost")
    )
    fold = pmod(xxhash64(*PRODUCT_KEY), lit(num_folds))
    products_df = materialize(
        _build_product_features(sales_df)
        .join(known_df, list(PRODUCT_KEY), "left")
        .withColumn("fold", fold)
    )
    train_df = _with_log_ratio(products_df)
    class_fit_df = lookup_join(
        products_df,
        _fit_out_of_fold(train_df, ["class"], "class_fit"),
        ["class", "fold"],
    )
    fitted_df = lookup_join(
        class_fit_df, _fit_out_of_fold(train_df, [], "overall_fit"), ["fold"]
    )

    fit = coalesce("class_fit", "overall_fit")
    cost_ratio = exp(fit["intercept"] + fit["slope"] * ln("mean_price"))
    predicted_cost = when(fit.isNull(), float(FALLBACK_COST_RATIO)).otherwise(
        cost_ratio
    ) * col("mean_price")
    return fitted_df.select(
        *PRODUCT_KEY, "mean_price", "known_cost", predicted_cost.alias("predicted_cost")
    )


def _with_log_ratio(products_df: DataFrame) -> DataFrame:
    """Add the clipped ``log_ratio`` of known cost to price. Bounds are computed within each fold to avoid leakage."""
    log_ratio = ln("known_cost") - ln("mean_price")
    # Round to limit the number of distinct values the exact percentile has to track.
    q1, q3 = (percentile(F.round(log_ratio, 2), quantile) for quantile in (0.25, 0.75))
    offset = _IQR_MULTIPLIER * (q3 - q1 + 0.01)
    bounds_df = products_df.groupBy("class", "fold").agg(
        (q1 - offset).alias("lowest"), (q3 + offset).alias("highest")
    )
    clipped = when(
        log_ratio.isNotNull(), least(greatest(log_ratio, "lowest"), "highest")
    )
    return lookup_join(
        products_df, prepare_lookup(bounds_df), ["class", "fold"]
    ).withColumn("log_ratio", clipped)


def _build_product_features(sales_df: DataFrame) -> DataFrame:
    """Return each product's mean price and its most frequent non-null classification as ``class``."""
    by_class = (
        drop_null_product_keys(sales_df)
        .filter("sales_price > 0")
        .groupBy(*PRODUCT_KEY, "classification")
    )
    subtotals_df = by_class.agg(
        count("*").alias("rows"), F.sum("sales_price").alias("price_sum")
    )
    modal_class = F.max(
        struct(col("classification").isNotNull(), "rows", "classification")
    )["classification"]
    return subtotals_df.groupBy(*PRODUCT_KEY).agg(
        (F.sum("price_sum") / F.sum("rows")).alias("mean_price"),
        coalesce(modal_class.cast("string"), lit("unknown")).alias("class"),
    )


def _fit_out_of_fold(
    products_df: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Fit a ridge regression per group and fold on the group's other folds; null if they have no known costs."""
    y = col("log_ratio")
    x = when(y.isNotNull(), ln("mean_price"))
    aggregates = {
        "n": count(y),
        "x": F.sum(x),
        "y": F.sum(y),
        "xx": F.sum(x * x),
        "xy": F.sum(x * y),
    }
    fold_stats_df = products_df.groupBy(*keys, "fold").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )

    fold_window = Window.partitionBy(*keys).orderBy("fold")
    preceding = fold_window.rowsBetween(Window.unboundedPreceding, -1)
    following = fold_window.rowsBetween(1, Window.unboundedFollowing)
    out_of_fold_df = fold_stats_df.withColumns(
        {
            name: or_zero(F.sum(name).over(preceding))
            + or_zero(F.sum(name).over(following))
            for name in aggregates
        }
    )
    slope = F.expr(f"(xy - x * y / n) / (xx - x * x / n + {_SLOPE_PENALTY})")
    fit = struct(
        slope.alias("slope"),
        ((col("y") - slope * col("x")) / col("n")).alias("intercept"),
    )
    return out_of_fold_df.select(
        *keys, "fold", when(col("n") > 0, fit).alias(output_col)
    )
