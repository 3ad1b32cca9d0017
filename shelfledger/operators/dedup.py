"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, every, struct, when, xxhash64

from shelfledger.functions.names import quoted
from shelfledger.operators.joins import prepare_lookup


def keep_least(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str] = (), **totals: Column
) -> DataFrame:
    """Keep the first row per key, sorted ascending by ``order`` and then all other columns, nulls first.

    Null keys compare equal. Unlike ``dropDuplicates``, the result does not depend on input order.
    Partial aggregation shuffles at most one row per key from each task, regardless of the number of
    duplicates. ``totals`` are additional aggregates computed over all rows of each key.
    """
    columns = [name for name in frame.columns if name not in totals]
    sort_cols = [
        *order,
        *(name for name in columns if name not in keys and name not in order),
    ]
    extra_aggs = [agg_expr.alias(name) for name, agg_expr in totals.items()]
    if len(sort_cols) == 1:
        # A single column needs no struct, which would force a sort aggregate instead of a hash aggregate.
        value = col(quoted(sort_cols[0]))
        min_value = when(every(value.isNotNull()), F.min(value)).alias(sort_cols[0])
        return (
            frame.groupBy(*keys)
            .agg(min_value, *extra_aggs)
            .select(*map(quoted, columns), *totals)
        )
    # Group by a hash first so the sort aggregate rarely has to compare the full keys.
    grouped = frame.groupBy(F.hash(*keys).alias("_hash"), *keys)
    deduped_df = grouped.agg(
        F.min(struct(*map(quoted, sort_cols))).alias("_least"), *extra_aggs
    )
    return deduped_df.select(
        *(name if name in keys else f"_least.{quoted(name)}" for name in columns),
        *totals,
    )


def keep_least_sifted(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate like :func:`keep_least`, optimized for wide rows with few duplicate keys.

    Scans the input three times, the first time eagerly to count key hashes. Rows with a unique hash skip the
    shuffle. If the duplicate hashes are too large to broadcast, all rows are shuffled.
    """
    key_hash = xxhash64(*keys)
    duplicate_hashes = prepare_lookup(
        frame.groupBy(key_hash.alias("_repeated"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    if not duplicate_hashes.fits_broadcast:
        return keep_least(frame, keys, order)
    hashes_df = broadcast(duplicate_hashes.frame)
    unique_df, duplicates_df = (
        frame.join(hashes_df, key_hash == hashes_df["_repeated"], how)
        for how in ("anti", "semi")
    )
    return unique_df.union(keep_least(duplicates_df, keys, order))
