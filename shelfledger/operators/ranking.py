"""Ranks and running totals for data too large for a single task.

A window without a partition key moves the whole table into one task. Instead, the table is
range-partitioned by the sort order and each partition is processed independently, sharing only one
subtotal per partition. The partitions are materialized because their bounds come from sampling
and must be identical in both passes.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    histogram_numeric,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from shelfledger.functions.money import or_zero
from shelfledger.operators.sizes import get_shuffle_partitions
from shelfledger.sources.scratch import MaterializedStep, materialize

Order = Sequence[Column | str]

# monotonically_increasing_id() holds a row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def with_row_number(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Add a global 1-based bigint row number. The result is deterministic only if ``order`` has no ties."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    # With more bins than partitions, the histogram gives an exact row count per partition.
    histogram = histogram_numeric(
        "_slice", lit(get_shuffle_partitions(df.sparkSession) + 1)
    )
    step = MaterializedStep(
        sorted_df.withColumns({"_slice": spark_partition_id(), output_col: position}),
        sizes=histogram,
    )
    row_counts = {
        int(index): int(count) for index, count in step.figures["sizes"] or ()
    }
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    return step.frame.withColumn(
        output_col, lit(list(offsets))[col("_slice")] + col(output_col)
    ).drop("_slice")


def with_running_totals(
    df: DataFrame, order: Order, within: Sequence[str] = (), **values: Column
) -> DataFrame:
    """Add a running total of each value per group, including the current row and treating nulls as zero.

    Without ``within`` the whole table is one group. ``order`` must have no ties within a group.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partitioned_df = partitioned_df.withColumn(
        "_piece", struct(*within, "_slice")
    ).drop("_slice")

    subtotals_df = partitioned_df.groupBy("_piece").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    subtotal_window = Window.partitionBy(
        *(f"_piece.{name}" for name in within)
    ).orderBy("_piece._slice")
    preceding_window = subtotal_window.rowsBetween(Window.unboundedPreceding, -1)
    # At most one group spans each partition boundary, so this has fewer rows than there are partitions.
    offsets_df = (
        subtotals_df.withColumn(
            "_carried",
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in values)
            ),
        )
        .withColumn("_continues", row_number().over(subtotal_window) > 1)
        .filter("_continues")
        .select("_piece", "_carried")
    )

    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: or_zero(f"_carried.{name}") + or_zero(F.sum(value).over(running_window))
        for name, value in values.items()
    }
    return (
        partitioned_df.join(broadcast(offsets_df), "_piece", "left")
        .withColumns(totals)
        .drop("_piece", "_carried")
    )


def top_n(df: DataFrame, order: Order, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order)))
    )


def top_n_per_group(
    df: DataFrame, within: Sequence[str], order: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit
    before the shuffle, so each task emits at most ``n`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)
