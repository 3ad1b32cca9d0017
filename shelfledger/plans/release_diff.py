"""Diff a new release of the gold tables against the current one before publishing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import NumericType, StructField

from shelfledger.functions.money import to_exact, from_hundredths, to_hundredths
from shelfledger.gold.sales_tables import PRODUCT_SIZE, ITEM, ITEM_STORE
from shelfledger.operators.columns import union_by_name
from shelfledger.parallel import parallel_map
from shelfledger.sources.stores import TableSource, TableStore, write_and_reload_table

# Unique key columns per table. inventory_delta has no unique key, so its rows cannot be matched.
TABLE_KEYS = {
    "sales_enriched": ITEM_STORE,
    "product_profitability": ITEM,
    "brand_profitability": ("brand",),
    "loss_makers": PRODUCT_SIZE,
    "sales_by_store": ("store",),
    "sales_time_series": ("sale_year", "sale_month"),
    "size_analysis": ("size",),
    "classification_performance": ("classification",),
    "vendor_performance": ("vendor_name",),
}

# These tables pick one classification from each row's underlying sales; a different pick is not a meaningful change.
_EXCLUDED_COLUMNS = {
    "brand_profitability": ["classification"],
    "loss_makers": ["classification"],
}

# Doubles retain cent precision below this amount.
_CENT_SAFE_AMOUNT = 1e12


def diff_rows(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return added, removed and changed keys with ``change``, ``old`` and ``new`` columns. Comparison is null-safe."""
    values = struct(*(name for name in old_df.columns if name not in keys))
    key = struct(*keys).alias("key")
    joined_df = old_df.select(key, values.alias("old")).join(
        new_df.select(key, values.alias("new")), "key", "full"
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return joined_df.filter("NOT old <=> new").select(
        "key.*", change_type.alias("change"), "old", "new"
    )


def _abs_difference(old: Column, new: Column) -> Column:
    """Return the exact absolute difference. Most values are whole cents and skip decimal arithmetic."""
    doubles = [value.cast("double") for value in (old, new)]
    old_cent_safe, new_cent_safe = (
        (from_hundredths(to_hundredths(x)) == x) & (F.abs(x) < _CENT_SAFE_AMOUNT)
        for x in doubles
    )
    fast_path_diff = from_hundredths(
        F.abs(to_hundredths(doubles[1]) - to_hundredths(doubles[0]))
    )
    return when(old_cent_safe & new_cent_safe, fast_path_diff).otherwise(
        abs(to_exact(new) - to_exact(old)).to_double()
    )


def summarize_column_changes(diff_df: DataFrame, old_row_count: int) -> DataFrame:
    """Summarize :func:`diff_rows` output as one row per column, with change counts and the maximum difference."""
    change_type = col("change")

    def build_column_stats(field: StructField) -> Column:
        old = col("old")[field.name]
        new = col("new")[field.name]
        is_changed = (change_type == "changed") & ~old.eqNullSafe(new)
        abs_diff = (
            _abs_difference(old, new)
            if isinstance(field.dataType, NumericType)
            else lit(None)
        )
        return struct(
            lit(field.name).alias("column_name"),
            count_if(change_type == "added").alias("rows_added"),
            count_if(change_type == "removed").alias("rows_removed"),
            (old_row_count - count_if(change_type == "removed")).alias("rows_matched"),
            count_if(is_changed).alias("rows_changed"),
            F.max(abs_diff.cast("double")).alias("max_change"),
            count(old).alias("old_values"),
        )

    return diff_df.agg(
        array(*map(build_column_stats, diff_df.schema["old"].dataType)).alias("all")
    ).select(inline("all"))


def compare_releases(
    old: TableSource, new: TableSource, diff_store: TableStore
) -> DataFrame:
    """Write the :func:`diff_rows` output for the nine keyed tables to ``diff_store`` and return a per-column summary.

    ``max_change`` covers rows with a non-null numeric value in both releases. Neither release is modified.
    """

    def compare_table(name: str) -> DataFrame:
        old_df, new_df = (
            release.read(name).drop(*_EXCLUDED_COLUMNS.get(name, ()))
            for release in (old, new)
        )
        diff_df = write_and_reload_table(
            diff_store, name, diff_rows(old_df, new_df, TABLE_KEYS[name])
        )
        numeric_cols = [
            field.name
            for field in old_df.schema
            if isinstance(field.dataType, NumericType)
        ]
        old_row_count, *non_null_counts = old_df.agg(
            count("*"), *map(count, numeric_cols)
        ).first()
        # An old non-null value whose row is not in the diff is the same in both releases, so its difference is 0.
        old_non_null_count = try_element_at(
            map_from_arrays(lit(numeric_cols), lit(non_null_counts)), "column_name"
        )
        max_change = coalesce(
            "max_change", when(old_non_null_count > col("old_values"), 0.0)
        )
        summary_df = (
            summarize_column_changes(diff_df, old_row_count)
            .withColumn("max_change", max_change)
            .drop("old_values")
        )
        return summary_df.select(lit(name).alias("table_name"), "*")

    return union_by_name(parallel_map(old.spark, compare_table, TABLE_KEYS))
