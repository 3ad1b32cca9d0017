"""Exact medians. The median of n values is the one at position ceil(n / 2) in ascending order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, cume_dist, when


def median_by(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return one row per key with the median of its non-null values.

    Values are pre-aggregated into counts before the shuffle, so a key with a billion rows and a thousand
    distinct prices reduces to a thousand rows, whose sort can spill to disk.
    """
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
    )
    window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_count = F.sum("_rows").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_count = F.sum("_rows").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    cumulative_df = counts_df.withColumns(
        {"_through": cumulative_count, "_all": total_count}
    )
    median_df = cumulative_df.filter(
        "2 * _through >= _all AND 2 * (_through - _rows) < _all"
    )
    return median_df.select(*keys, col(value_col).alias(output_col))


def with_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the group median to every row. ``value_col`` must not contain nulls.

    Each group is sorted in a single task, so use this only for groups of bounded size, such as a store's daily rows.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    upper_half_df = df.withColumn(
        output_col, when(cume_dist().over(window) >= 0.5, col(value_col))
    )
    return upper_half_df.withColumn(
        output_col, F.min(output_col).over(unbounded_window)
    )
