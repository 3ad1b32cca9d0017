"""Build the eight sales dashboard tables.

Each function accepts sales subtotals at any grain that includes the columns it groups by and counts.
Null keys form their own group unless a docstring says otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_format,
    desc_nulls_last,
    lit,
    month,
    when,
    xxhash64,
    year,
)

from shelfledger.functions.money import line_total
from shelfledger.functions.volume import litres_per_unit
from shelfledger.gold.subtotals import figure, headline_figures, roll_up
from shelfledger.operators.columns import filter_without_pushdown, union_by_name
from shelfledger.operators.joins import lookup_join
from shelfledger.operators.ranking import Order, with_row_number
from shelfledger.silver.rules import PRODUCT_KEY

PRODUCT_SIZE = (*PRODUCT_KEY, "size")
ITEM = (*PRODUCT_SIZE, "classification")
ITEM_STORE = (*ITEM, "store")
STORE_MONTH = ("month_start", "store")
BRAND_MONTH = ("month_start", "brand")

# Recommendations for loss-making products by average margin: drop below -10%, review below 0%, otherwise monitor.
SEVERE_MARGIN_PCT = -10
ADVICE_DROP = "DROP — Severe loss, consider discontinuing"
ADVICE_REVIEW = "REVIEW — Renegotiate cost or reprice"
ADVICE_MONITOR = "MONITOR — Minor loss, watch trend"


def sales_enriched(subtotals: DataFrame) -> DataFrame:
    """Aggregate units, revenue, profit and litres per item and store, the basis for all dashboard totals."""
    return enriched_items(roll_up(subtotals, ITEM_STORE))


def enriched_items(item_store_df: DataFrame) -> DataFrame:
    """Build :func:`sales_enriched` without a shuffle from subtotals that are already at item and store grain."""
    return item_store_df.select(
        *ITEM_STORE,
        figure("total_units_sold", "sales_quantity"),
        figure("total_revenue", "sales_dollars"),
        figure("total_profit_dollars", "profit_dollars"),
        line_total(litres_per_unit("size"), "units").alias("volume"),
    )


def product_totals(subtotals: DataFrame) -> DataFrame:
    """Compute summary metrics for each item with positive units sold, net of returns."""
    return (
        roll_up(subtotals, ITEM).filter("units > 0").select(*ITEM, *headline_figures())
    )


def brand_totals(subtotals: DataFrame) -> DataFrame:
    """Compute summary metrics for each brand with positive units sold, net of returns.

    If a brand has multiple classifications, the minimum is used.
    """
    brands_df = roll_up(
        subtotals,
        ["brand"],
        classification=F.min("classification"),
        sku_count=count_distinct("description"),
    )
    return brands_df.filter("units > 0").select(
        "brand", "classification", "sku_count", *headline_figures()
    )


def ranking_order(metric: str, keys: Sequence[str]) -> Order:
    """Return the sort order for all rankings: ``metric`` descending, nulls last, with ``keys`` as tiebreakers."""
    return [desc_nulls_last(metric), *keys]


def _with_ranks(totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    ranked_df = totals_df.withColumn(
        "is_loss_maker", coalesce(col("total_profit_dollars") < 0, lit(False))
    )
    for rank, metric in (
        ("rank_by_profit", "total_profit_dollars"),
        ("rank_by_margin", "avg_margin_pct"),
    ):
        ranked_df = with_row_number(
            ranked_df, ranking_order(metric, keys), rank
        ).withColumn(rank, col(rank).cast("int"))
    return ranked_df


def product_profitability(subtotals: DataFrame) -> DataFrame:
    """Return :func:`product_totals` with a loss flag and each item's rank by profit and by margin."""
    return _with_ranks(product_totals(subtotals), ITEM)


def brand_profitability(subtotals: DataFrame) -> DataFrame:
    """Return :func:`brand_totals` with a loss flag and each brand's rank by profit and by margin."""
    return _with_ranks(brand_totals(subtotals), ["brand"])


def with_recommendation(losses_df: DataFrame) -> DataFrame:
    """Add a ``recommendation`` column based on each loss-making product's rounded average margin."""
    margin = col("avg_margin_pct")
    recommendation = (
        when(margin < SEVERE_MARGIN_PCT, ADVICE_DROP)
        .when(margin < 0, ADVICE_REVIEW)
        .otherwise(ADVICE_MONITOR)
    )
    return losses_df.withColumn("recommendation", recommendation)


def loss_makers(subtotals: DataFrame) -> DataFrame:
    """Return the product and size combinations with negative profit, each with a recommendation."""
    product_sizes_df = roll_up(
        subtotals,
        PRODUCT_SIZE,
        classification=F.min("classification"),
        stores_stocking=count_distinct("store"),
    )
    losses_df = product_sizes_df.filter("profit_cents < 0").select(
        lit("PRODUCT").alias("level"), *ITEM, "stores_stocking", *headline_figures()
    )
    return with_recommendation(losses_df)


def loss_maker_candidates(
    subtotals: DataFrame, item_subtotals_df: DataFrame
) -> DataFrame:
    """Prefilter subtotals for :func:`loss_makers`. A product can have negative profit only if one of its items does."""
    product_size_hash = xxhash64(*PRODUCT_SIZE).alias("_bottling")
    loss_keys_df = (
        item_subtotals_df.filter("profit_cents < 0")
        .select(product_size_hash)
        .distinct()
    )
    return lookup_join(
        subtotals.select("*", product_size_hash), loss_keys_df, ["_bottling"], "inner"
    ).drop("_bottling")


def _assortment_totals_by(
    subtotals: DataFrame, key: str, condensed: bool = False
) -> DataFrame:
    """Aggregate the measures by ``key``, with distinct counts of brands and descriptions."""
    # Two distinct counts expand the input to three times as many rows, so pre-aggregate by product first.
    products_df = subtotals if condensed else roll_up(subtotals, [key, *PRODUCT_KEY])
    return roll_up(
        products_df,
        [key],
        unique_brands=count_distinct("brand"),
        unique_skus=count_distinct("description"),
    )


def sales_by_store(subtotals: DataFrame, condensed: bool = False) -> DataFrame:
    """Compute transaction, brand and SKU counts and summary metrics per store.

    Set ``condensed`` if the subtotals already have one row per item and store.
    """
    stores_df = _assortment_totals_by(subtotals, "store", condensed)
    return stores_df.select(
        "store",
        figure("transaction_count"),
        "unique_brands",
        "unique_skus",
        *headline_figures(),
    )


def size_analysis(subtotals: DataFrame) -> DataFrame:
    """Compute brand and SKU counts, profit, margin and average selling price per non-null bottle size."""
    sizes_df = _assortment_totals_by(subtotals.filter("size IS NOT NULL"), "size")
    metrics = map(
        figure,
        (
            "total_units_sold",
            "total_profit_dollars",
            "avg_margin_pct",
            "avg_selling_price",
        ),
    )
    return sizes_df.select("size", "unique_skus", "unique_brands", *metrics)


def classification_performance(subtotals: DataFrame) -> DataFrame:
    """Compute brand and SKU counts and summary metrics per non-null classification. Margin is averaged over sales."""
    classifications_df = _assortment_totals_by(
        subtotals.filter("classification IS NOT NULL"), "classification"
    )
    metrics_df = classifications_df.select(
        "classification", "unique_brands", "unique_skus", *headline_figures()
    )
    return metrics_df.withColumnRenamed("avg_margin_pct", "overall_margin_pct")


def time_series_subtotals(
    store_months_df: DataFrame, brand_months_df: DataFrame
) -> DataFrame:
    """Build the minimal input for :func:`sales_time_series`: monthly store measures and monthly active brands.

    Grouping by month, store and brand together would produce nearly as many rows as the sales table.
    """
    return union_by_name([store_months_df, brand_months_df.select(*BRAND_MONTH)])


def sales_time_series(subtotals: DataFrame) -> DataFrame:
    """Compute monthly revenue, profit, margin and activity metrics, excluding sales with a null date."""
    monthly_df = roll_up(
        subtotals,
        ["month_start"],
        active_brands=count_distinct("brand"),
        active_stores=count_distinct("store"),
    )
    return filter_without_pushdown(monthly_df, "month_start IS NOT NULL").select(
        year("month_start").alias("sale_year"),
        month("month_start").alias("sale_month"),
        date_format("month_start", "MMMM").alias("sale_month_name"),
        figure("total_revenue", "monthly_revenue"),
        figure("total_profit_dollars", "monthly_profit"),
        figure("avg_margin_pct"),
        figure("total_units_sold"),
        "active_brands",
        "active_stores",
        figure("transaction_count"),
    )
