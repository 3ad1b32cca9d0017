"""Many-to-one joins that handle key skew."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    last,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfledger.functions.names import quoted
from shelfledger.operators.columns import union_by_name
from shelfledger.operators.sizes import row_bytes, get_shuffle_partitions
from shelfledger.sources.scratch import MaterializedStep

BROADCAST_BYTES_CONF = "spark.shelfledger.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024

# Unless configured explicitly, the broadcast threshold is capped at the driver heap size divided by this value.
_BROADCASTS_PER_HEAP = 16

# A key is hot if it has at least 1 / MAX_HOT_KEYS of the rows, which also bounds the number of hot keys.
MAX_HOT_KEYS = 2000

# Hot keys are detected from a sample and must reach a minimum row count in it.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20

# Hot-key rows get as many tasks as all other rows combined, subject to this minimum.
_MIN_HOT_TASKS = 16


@dataclass(frozen=True)
class Lookup:
    """A prepared lookup table, with its broadcast eligibility and any known hot key hashes."""

    frame: DataFrame
    fits_broadcast: bool
    hot_hashes: list[int] | None = None

    def for_rows_like(self, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Detect hot keys once for later joins with similarly skewed data. Streams cannot be sampled directly."""
        return (
            self
            if self.fits_broadcast
            else replace(self, hot_hashes=_find_hot_key_hashes(rows, keys))
        )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size of a broadcast lookup in bytes, or -1 if broadcasting is disabled."""
    if spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold() < 0:
        return -1
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return int(
        spark.conf.get(
            BROADCAST_BYTES_CONF,
            str(min(DEFAULT_BROADCAST_BYTES, heap_bytes // _BROADCASTS_PER_HEAP)),
        )
    )


def materialize_lookup(df: DataFrame) -> tuple[Lookup, MaterializedStep]:
    """Like :func:`prepare_lookup`, but also return the materialized step so the caller can discard it."""
    threshold = _get_broadcast_threshold(df.sparkSession)
    step = MaterializedStep(df, size=F.sum(row_bytes(df)))
    return (
        Lookup(step.frame, fits_broadcast=(step.figures["size"] or 0) <= threshold),
        step,
    )


def prepare_lookup(df: DataFrame) -> Lookup:
    """Materialize a snapshot of a lookup table and determine whether it can be broadcast.

    Spark overestimates join and aggregation output by orders of magnitude, and underestimates highly
    compressed files just as much. The size is therefore measured during the write and compared with
    ``spark.shelfledger.broadcastBytes``. Disabling Spark's automatic broadcast joins disables these too.
    """
    return materialize_lookup(df)[0]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | Lookup,
    keys: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join to a lookup table with one or a few rows per key. Null keys never match.

    The lookup is broadcast if its measured size allows, which avoids shuffling ``rows``. Otherwise
    hot-key rows are salted with their partition ID, which distributes even identical rows, and only
    the lookup rows for those keys are replicated for each salt. Hot key detection affects only
    partitioning, never the join result.

    Args:
        skewed_like: a DataFrame with the same hot keys that is cheaper to sample than ``rows``.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup join is 'left' or 'inner', not {how!r}")
    if not isinstance(lookup, Lookup):
        lookup = prepare_lookup(lookup)
    if lookup.hot_hashes is None and not (skewed_like or rows).isStreaming:
        lookup = lookup.for_rows_like(skewed_like or rows, keys)
    keys, lookup_df = list(keys), lookup.frame
    if lookup.fits_broadcast:
        joined_df = rows.join(broadcast(lookup_df), keys, how)
    elif lookup.hot_hashes:
        joined_df = _salted_join(rows, lookup_df, keys, how, lookup.hot_hashes)
    else:
        joined_df = rows.join(lookup_df.hint("merge"), keys, how)
    value_cols = [name for name in lookup_df.columns if name not in keys]
    return joined_df.select(*map(quoted, [*rows.columns, *value_cols]))


def _salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    hot_hashes: list[int],
) -> DataFrame:
    """Run a salted sort-merge join, using the salt as the target partition ID."""
    # Equal keys produce the same hash only if they have the same type on both sides.
    key_hash = xxhash64(
        *(col(key).try_cast(rows.schema.toNullable()[key].dataType) for key in keys)
    )
    cold_partitions = get_shuffle_partitions(rows.sparkSession)
    hot_partitions = max(cold_partitions, _MIN_HOT_TASKS)
    is_hot = key_hash.isin(hot_hashes)
    cold_salt = (hot_partitions + pmod(key_hash, lit(cold_partitions))).cast("int")
    row_salt = when(is_hot, spark_partition_id() % hot_partitions).otherwise(cold_salt)
    lookup_salt = explode(
        when(is_hot, sequence(lit(0), lit(hot_partitions - 1))).otherwise(
            array(cold_salt)
        )
    )

    def repartition_by_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.withColumn("_salt", salt).repartitionById(
            hot_partitions + cold_partitions, "_salt"
        )

    return repartition_by_salt(rows, row_salt).join(
        repartition_by_salt(lookup_df, lookup_salt).hint("merge"), [*keys, "_salt"], how
    )


def _find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    sample_df = (
        rows.select(*keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .select(xxhash64(*keys).alias("key_hash"))
    )
    # The rollup adds a grand total row with a null hash, which gives the sample size.
    counts_df = (
        sample_df.rollup("key_hash").count().filter(col("count") >= _MIN_SAMPLED_ROWS)
    )
    top_counts = dict(counts_df.orderBy(desc("count")).take(MAX_HOT_KEYS + 1))
    sample_size = top_counts.pop(None, 0)
    return [
        key_hash
        for key_hash, count in top_counts.items()
        if count * MAX_HOT_KEYS >= sample_size
    ]


def as_of_join(
    rows: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    day: str,
    effective_day: str,
) -> DataFrame:
    """Join each row to the latest change for its key effective on or before the row's date.

    ``changes_df`` has one row per key and effective date; a null effective date precedes all others. Rows
    with a null key or date get nulls. Only a key's distinct dates are sorted with its changes, so the
    window partition size is bounded by the date range, regardless of how many rows the key has.
    """
    value_cols = [
        name for name in changes_df.columns if name not in (*keys, effective_day)
    ]
    probes_df = rows.select(*keys, day).dropna().distinct()
    versions_df = changes_df.select(
        *keys, col(effective_day).alias(day), struct(*value_cols).alias("_change")
    )
    is_probe = col("_change").isNull()
    window = (
        Window.partitionBy(*keys)
        .orderBy(day, is_probe)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline_df = union_by_name([probes_df, versions_df]).withColumn(
        "_in_force", last("_change", ignorenulls=True).over(window)
    )
    return lookup_join(
        rows,
        timeline_df.filter(is_probe).select(*keys, day, "_in_force.*"),
        [*keys, day],
    )
