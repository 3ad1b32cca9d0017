"""An exact edit-distance join that uses blocking to avoid all-pairs comparison in large groups.

Strings are compared within blocks, starting with one block per join key. Small blocks are compared
directly. Hot blocks are split using the pigeonhole principle: if an entry is divided into four
segments, two edits leave at least two of them unchanged. Each choice of unchanged segments defines a
sub-block keyed by their content, leaving only the other half of the string to compare. Blocks that
are still hot, e.g. when entries differ only in a suffix, are split again on that remainder.
Blocking produces no false negatives, and every candidate pair is verified on the full strings.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    floor,
    from_json,
    levenshtein,
    lit,
    substring,
    xxhash64,
)

from shelfledger.operators.columns import union_by_name
from shelfledger.operators.joins import lookup_join, prepare_lookup
from shelfledger.sources.scratch import materialize

MAX_EDITS = 2
HOT_BLOCK_THRESHOLD = 64

_NUM_PARTS = 4


def fuzzy_join(
    probes_df: DataFrame,
    entries_df: DataFrame,
    key: str,
    hot_block_threshold: int = HOT_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return all ``probe`` and ``entry`` pairs with the same key and an edit ``distance`` of at most two.

    Args:
        probes_df: distinct rows with the join key and a string column ``probe``.
        entries_df: distinct rows with the join key and a string column ``entry``.
        hot_block_threshold: the entry count above which a block is split. Affects performance only.
    """
    probes_df = probes_df.select(
        key, "probe", xxhash64(key).alias("block"), col("probe").alias("rest")
    )
    entries_df = entries_df.select(
        key, "entry", xxhash64(key).alias("block"), col("entry").alias("rest")
    )
    candidate_dfs = []
    while True:
        # Remainders of up to two characters all match each other, so splitting them further cannot help.
        is_hot = (count("*") > hot_block_threshold) & (
            F.max(F.length("rest")) > MAX_EDITS
        )
        hot_blocks = prepare_lookup(
            entries_df.groupBy("block").agg(is_hot.alias("crowded")).filter("crowded")
        )
        if hot_blocks.frame.isEmpty():
            candidate_dfs.append(_join_on_block(probes_df, entries_df, key))
            break
        flagged_df = lookup_join(entries_df, hot_blocks, ["block"])
        candidate_dfs.append(
            _join_on_block(probes_df, flagged_df.filter("crowded IS NULL"), key)
        )
        entries_df = _split_into_sub_blocks(
            _materialize_distinct(flagged_df.filter("crowded")), length_changes=[(0, 0)]
        )
        probes_df = _materialize_distinct(
            lookup_join(probes_df, hot_blocks, ["block"], "inner")
        )
        probes_df = _split_into_sub_blocks(
            probes_df, length_changes=list(product((-1, 0, 1), repeat=2))
        )
    distance = levenshtein("probe", "entry", MAX_EDITS)
    return (
        union_by_name(candidate_dfs)
        .withColumn("distance", distance)
        .filter("distance >= 0")
        .distinct()
    )


def _join_on_block(probes_df: DataFrame, entries_df: DataFrame, key: str) -> DataFrame:
    """Return candidate pairs that share a block. Blocks with probe skew are salted and their few entries replicated."""
    join_keys = [key, "block"]
    return lookup_join(
        probes_df, entries_df.select(*join_keys, "entry"), join_keys, "inner"
    ).select(key, "probe", "entry")


def _materialize_distinct(df: DataFrame) -> DataFrame:
    return materialize(df.drop("crowded").distinct())


def _split_into_sub_blocks(
    df: DataFrame, length_changes: list[tuple[int, int]]
) -> DataFrame:
    """Explode each string into its sub-blocks.

    A split specifies the two segments that may contain edits and the length change of each.
    Entries are split with no length change; probes are split for every possible alignment with an entry.
    """
    splits = [
        [*edited, *deltas]
        for edited in combinations(range(_NUM_PARTS), 2)
        for deltas in length_changes
    ]
    exploded_df = df.withColumn(
        "cut", explode(from_json(lit(str(splits)), "array<array<int>>"))
    )
    first_index, second_index, first_delta, second_delta = (
        col("cut")[index] for index in range(4)
    )
    length = F.length("rest")
    entry_length = length - first_delta - second_delta

    def get_segment_start(segment_index: Column) -> Column:
        return floor(segment_index * entry_length / _NUM_PARTS).cast("int")

    # The bounds define five substrings: unchanged, edited, unchanged, edited, unchanged.
    bounds = [
        lit(0),
        get_segment_start(first_index),
        get_segment_start(first_index + 1) + first_delta,
        get_segment_start(second_index) + first_delta,
        get_segment_start(second_index + 1) + first_delta + second_delta,
        length,
    ]
    substrings = [
        substring("rest", start + 1, end - start)
        for start, end in zip(bounds, bounds[1:])
    ]
    is_valid_split = (
        (entry_length >= 0) & (bounds[1] <= bounds[2]) & (bounds[3] <= bounds[4])
    )
    sub_block_cols = {
        "block": xxhash64(
            "block", entry_length, first_index, second_index, *substrings[0::2]
        ),
        "rest": concat(*substrings[1::2]),
    }
    return exploded_df.filter(is_valid_split).withColumns(sub_block_cols).drop("cut")
