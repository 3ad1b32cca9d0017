"""Approximate medians, quantiles, distinct counts and frequent items using Spark's mergeable sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from shelfledger.functions.money import or_zero
from shelfledger.functions.periods import month_start
from shelfledger.operators.columns import union_by_name
from shelfledger.silver.rules import PRODUCT_KEY

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14

_MARGIN_QUANTILES = {"margin_p05": 0.05, "margin_p50": 0.5, "margin_p95": 0.95}


def _sketch_accuracy(rank_error: float) -> int:
    """Return the ``percentile_approx`` accuracy for a rank error, with headroom for sketch merge error."""
    return math.ceil(4 / rank_error)


def approximate_median_costs(
    purchases_df: DataFrame, rank_error: float = 0.0001
) -> DataFrame:
    """Estimate each product's median unit cost in a single shuffle.

    The result is an observed cost whose rank is within ``rank_error * line_count`` of the median's.
    """
    median = percentile_approx("cost_per_unit", 0.5, _sketch_accuracy(rank_error))
    by_product = purchases_df.filter("cost_per_unit > 0").groupBy(*PRODUCT_KEY)
    return by_product.agg(
        count("*").alias("line_count"), median.alias("median_cost_per_unit")
    )


def approximate_margin_percentiles(
    costed_sales_df: DataFrame, rank_error: float = 0.01
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of sales margin per classification and size."""
    percentiles = percentile_approx(
        "margin_points", list(_MARGIN_QUANTILES.values()), _sketch_accuracy(rank_error)
    )
    grouped = costed_sales_df.groupBy("classification", "size")
    agg_df = grouped.agg(
        count("margin_points").alias("margin_count"), percentiles.alias("points")
    )
    quantile_cols = [
        (get("points", index) / 100).alias(name)
        for index, name in enumerate(_MARGIN_QUANTILES)
    ]
    return agg_df.filter("margin_count > 0").select(
        "classification", "size", "margin_count", *quantile_cols
    )


def frequent_brands(
    sales_df: DataFrame, min_share: float = 0.02, error: float = 0.0025
) -> DataFrame:
    """Find the brands that account for at least ``min_share`` of each store's transactions.

    Counts are off by at most ``error`` times the store's row count. There are no false negatives,
    and any false positive is within ``2 * error`` of ``min_share``.
    """
    cutoff = min_share - error
    # The sketch's count error is less than 3.5 * row count / number of tracked items.
    top_k = call_function(
        "approx_top_k",
        col("brand"),
        lit(math.ceil(2 / cutoff)),
        lit(math.ceil(3.5 / error)),
    )
    by_store = sales_df.dropna(subset=["store", "brand"]).groupBy("store")
    agg_df = by_store.agg(count("*").alias("store_rows"), top_k.alias("top"))
    brands_df = agg_df.select(
        "store", "store_rows", inline("top").alias("brand", "approx_rows")
    )
    frequent_df = brands_df.filter(col("approx_rows") >= cutoff * col("store_rows"))
    return frequent_df.select("store", "brand", "store_rows", "approx_rows")


def build_assortment_sketches(sales_df: DataFrame) -> DataFrame:
    """Compute the transaction count and HLL sketches of brands and descriptions per store and month."""

    def build_sketch(col_name: str) -> Column:
        # Hash first so that empty strings, which the sketch ignores, are counted.
        return hll_sketch_agg(
            when(col(col_name).isNotNull(), xxhash64(col_name)), DISTINCT_PRECISION
        )

    dated_df = sales_df.withColumn("month_start", month_start("sales_date")).dropna(
        subset=["store", "month_start"]
    )
    return dated_df.groupBy("store", "month_start").agg(
        count("*").alias("transaction_count"),
        build_sketch("brand").alias("brands"),
        build_sketch("description").alias("skus"),
    )


def estimate_assortment_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct brands and descriptions per store and month, per store, per month and overall."""
    aggs = [
        or_zero(F.sum("transaction_count")).alias("transaction_count"),
        hll_sketch_estimate(hll_union_agg("brands")).alias("approx_brands"),
        hll_sketch_estimate(hll_union_agg("skus")).alias("approx_skus"),
    ]
    grains = {
        "store_month": ["store", "month_start"],
        "store": ["store"],
        "month": ["month_start"],
        "all": [],
    }
    return union_by_name(
        sketches_df.groupBy(*keys).agg(*aggs).select(lit(grain).alias("grain"), "*")
        for grain, keys in grains.items()
    )
