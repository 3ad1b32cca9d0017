"""Close fingerprints by the pigeonhole principle, in SQL functions only.

Cut into B blocks, two fingerprints that differ in at most k bits agree in at least B - k blocks. Each
choice of B - k blocks is a mask, and the fingerprints that agree under a mask share a bucket. More blocks
mean more masks but far smaller buckets, so B follows the number of fingerprints. The close pairs are the
same for every B. See Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007).
"""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    from_json,
    lit,
    pmod,
    xxhash64,
)

from shelfledger.operators.joins import lookup_join, prepare_lookup

# Fingerprints leave the sign bit of a bigint free.
BITS = 63

# Unrelated texts share their commonest words, so a bit tells them apart less well than a coin would.
_INFORMATION_PER_BIT = 0.85

# Shuffling and sorting one more row costs as much as so many comparisons within a bucket.
_COMPARISONS_PER_ROW = 100

# A bucket is crowded if so many of its fingerprints are among one in _SAMPLING of all.
_SAMPLING_FACTOR = 64
_HOT_BUCKET_SAMPLE_THRESHOLD = 6


def block_masks(fingerprints: int, max_distance: int) -> list[int]:
    """The masks for the number of blocks that is cheapest for so many fingerprints."""

    def cost(blocks: int) -> float:
        key_bits = BITS * (blocks - max_distance) / blocks
        strangers = fingerprints / 2 ** (key_bits * _INFORMATION_PER_BIT)
        return math.comb(blocks, max_distance) * (_COMPARISONS_PER_ROW + strangers)

    count = min(range(max_distance + 1, BITS + 1), key=cost)
    blocks = [
        (1 << (BITS * (block + 1) // count)) - (1 << (BITS * block // count))
        for block in range(count)
    ]
    return [sum(chosen) for chosen in combinations(blocks, count - max_distance)]


def explode_masks(prints: DataFrame, masks: Sequence[int]) -> DataFrame:
    """Each row once for every ``mask``."""
    return prints.withColumn(
        "mask", explode(from_json(lit(str(list(masks))), "array<bigint>"))
    )


def bucket_key(side: str = "") -> Column:
    """The bucket of a row with a ``mask`` and a ``fingerprint``. It is worked out anew, which keeps shuffles small."""
    prefix = f"{side}." if side else ""
    return xxhash64(
        f"{prefix}mask", col(f"{prefix}fingerprint").bitwiseAND(col(f"{prefix}mask"))
    )


def distance(one: Column | str, other: Column | str) -> Column:
    """The number of bits in which two fingerprints differ."""
    one, other = (col(side) if isinstance(side, str) else side for side in (one, other))
    return bit_count(one.bitwiseXOR(other))


def find_candidate_fingerprints(
    prints: DataFrame, masks: Sequence[int], max_distance: int
) -> DataFrame:
    """The values of ``fingerprint`` that have a different one within the distance, and all in crowded buckets.

    Most fingerprints have no neighbour, and this rules them out on the narrowest possible rows. No pairs are
    formed. The members of crowded buckets pass without being compared, so no hot key reaches the join; the
    sample that finds those buckets can only let more fingerprints through. Values may repeat.
    """
    prints = prints.select("fingerprint").filter("fingerprint IS NOT NULL")
    sample = explode_masks(
        prints.filter(pmod(xxhash64("fingerprint"), lit(_SAMPLING_FACTOR)) == 0), masks
    )
    sampled = sample.groupBy(bucket_key().alias("bucket")).agg(
        F.count("*").alias("sampled")
    )
    crowded = prepare_lookup(
        sampled.filter(col("sampled") >= _HOT_BUCKET_SAMPLE_THRESHOLD)
    )
    members = lookup_join(
        explode_masks(prints, masks).withColumn("bucket", bucket_key()),
        crowded,
        ["bucket"],
    )

    sparse = members.filter("sampled IS NULL").select("fingerprint", "mask")
    is_close = distance("one.fingerprint", "other.fingerprint").between(1, max_distance)
    same_bucket = bucket_key("one") == bucket_key("other")
    close = sparse.alias("one").join(
        sparse.alias("other").hint("merge"), same_bucket & is_close, "semi"
    )
    return close.select("fingerprint").union(
        members.filter("sampled IS NOT NULL").select("fingerprint")
    )
