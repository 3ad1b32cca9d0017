"""Find near-duplicate 64-bit fingerprints with meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance 2r if and only if some variant is within r bits of both. Each
fingerprint therefore emits all variants within half the distance, a shuffle groups equal variants, and
fingerprints that share a variant are linked.

For r = 2 a fingerprint has 2,081 variants, about ten times the size of its document, so variants are
shuffled in packed form. They are partitioned into cells by their leading bits, and all variants of a
fingerprint with the same prefix are sent as one row and expanded after the shuffle. A skewed cell that is
too large for one task, e.g. due to many near duplicates, is exploded to one row per variant and split by
variant hash. No variant can be a hot key: its distinct fingerprints are bounded by the Hamming ball size.
"""

import math
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    explode,
    from_json,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from shelfledger.llm.arrays import component_roots
from shelfledger.llm.workers import Columns, map_groups
from shelfledger.operators.joins import lookup_join, prepare_lookup
from shelfledger.sources.scratch import MaterializedStep

VARIANTS_PER_CELL = 1 << 17

# A cell is split when it exceeds the target variant count by this factor.
_SKEW_FACTOR = 16

_MAX_CELL_BITS = 40


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    variants_per_cell: int = VARIANTS_PER_CELL,
) -> DataFrame:
    """Return edges (``one``, ``other``) between values of the bigint column ``fingerprint``.

    The connected components match those of the graph of all pairs within ``max_distance`` bits. Only a
    spanning forest of each cell is emitted, so dense clusters do not produce every pair. The cell size
    affects the query plan, but never the components.
    """
    radius = (max_distance + 1) // 2
    distinct = MaterializedStep(
        fingerprints.select("fingerprint").dropna().distinct(), rows=F.count("*")
    )
    n_cells = (
        distinct.figures["rows"] * _hamming_ball_size(64, radius) // variants_per_cell
    )
    tail_bits = 64 - min(max(n_cells.bit_length(), 1), _MAX_CELL_BITS)

    variant = col("fingerprint").bitwiseXOR(col("flips"))
    packed = _with_prefix_flips(distinct.frame, tail_bits, radius).withColumn(
        "cell", _prefix(variant, tail_bits)
    )
    skewed_cells = prepare_lookup(
        _find_skewed_cells(distinct.frame, tail_bits, radius, variants_per_cell)
    )
    if not skewed_cells.frame.isEmpty():
        packed = _split_skewed_cells(
            lookup_join(packed, skewed_cells, ["cell"]), tail_bits, radius
        )

    link = partial(
        _link_cell, tail_bits=tail_bits, radius=radius, max_distance=max_distance
    )
    return map_groups(
        packed.select("cell", "fingerprint", "flips"),
        ["cell"],
        link,
        "one long, other long",
    )


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, n_flips) for n_flips in range(radius + 1))


@cache
def _flip_masks(bits: range, radius: int) -> np.ndarray:
    """Return all signed bitmasks that flip at most ``radius`` of the given bits."""
    subsets = (
        subset for count in range(radius + 1) for subset in combinations(bits, count)
    )
    return np.array(
        [sum(1 << bit for bit in subset) for subset in subsets], np.uint64
    ).view(np.int64)


def _masks_literal(masks: np.ndarray) -> Column:
    return from_json(lit(str(masks.tolist())), "array<bigint>")


def _prefix(variant: Column, tail_bits: int) -> Column:
    return shiftrightunsigned(variant, tail_bits)


def _with_prefix_flips(
    fingerprints: DataFrame, tail_bits: int, radius: int
) -> DataFrame:
    return fingerprints.withColumn(
        "flips", explode(_masks_literal(_flip_masks(range(tail_bits, 64), radius)))
    )


def _find_skewed_cells(
    fingerprints: DataFrame, tail_bits: int, radius: int, variants_per_cell: int
) -> DataFrame:
    """Find the cells to split and their number of ``parts``, using fingerprint counts per prefix."""
    prefix_counts = fingerprints.groupBy(
        _prefix(col("fingerprint"), tail_bits).alias("head")
    ).count()
    cell = col("head").bitwiseXOR(_prefix(col("flips"), tail_bits))
    variants_per_row = lit(
        [_hamming_ball_size(tail_bits, radius - used) for used in range(radius + 1)]
    )[bit_count("flips")]
    parts = ceil(F.sum(col("count") * variants_per_row) / variants_per_cell).alias(
        "parts"
    )
    cell_loads = (
        _with_prefix_flips(prefix_counts, tail_bits, radius)
        .groupBy(cell.alias("cell"))
        .agg(parts)
    )
    return cell_loads.filter(col("parts") > _SKEW_FACTOR)


def _split_skewed_cells(packed: DataFrame, tail_bits: int, radius: int) -> DataFrame:
    """Explode skewed cells to one row per variant and hash-partition them into subcells with negative ids."""
    is_skewed = col("parts").isNotNull()
    masks_by_flips_used = array(
        *(
            _masks_literal(_flip_masks(range(tail_bits), radius - used))
            for used in range(radius + 1)
        )
    )
    tail_masks = masks_by_flips_used[
        when(is_skewed, bit_count("flips")).otherwise(radius)
    ]
    exploded = packed.withColumn("tail", explode(tail_masks)).withColumn(
        "flips", col("flips").bitwiseOR(col("tail"))
    )
    subcell = pmod(xxhash64(col("fingerprint").bitwiseXOR(col("flips"))), col("parts"))
    subcell_id = -1 - shiftrightunsigned(xxhash64("cell", subcell), 1)
    return exploded.withColumn(
        "cell", when(is_skewed, subcell_id).otherwise(col("cell"))
    )


def _link_cell(
    rows: pa.RecordBatch, tail_bits: int, radius: int, max_distance: int
) -> Columns:
    flips = rows["flips"].to_numpy()
    fingerprints, inverse = np.unique(
        rows["fingerprint"].to_numpy(), return_inverse=True
    )
    is_packed = rows["cell"][0].as_py() >= 0
    remaining_flips = (radius - np.bitwise_count(flips.view(np.uint64))) * is_packed

    variants, fingerprint_ids = [], []
    for n_flips in range(radius + 1):
        selected = remaining_flips == n_flips
        tail_masks = _flip_masks(range(tail_bits), n_flips)
        variants.append(
            (
                (fingerprints[inverse[selected]] ^ flips[selected])[:, None]
                ^ tail_masks
            ).ravel()
        )
        fingerprint_ids.append(np.repeat(inverse[selected], len(tail_masks)))
    variants = np.concatenate(variants)
    fingerprint_ids = np.concatenate(fingerprint_ids)
    order = np.argsort(variants)
    src, dst = _colliding_pairs(fingerprints, variants[order], fingerprint_ids[order])

    is_match = (
        np.bitwise_count((fingerprints[src] ^ fingerprints[dst]).view(np.uint64))
        <= max_distance
    )
    roots = fingerprints[
        component_roots(len(fingerprints), src[is_match], dst[is_match])
    ]
    return {
        "one": fingerprints[roots != fingerprints],
        "other": roots[roots != fingerprints],
    }


def _colliding_pairs(
    fingerprints: np.ndarray, variants: np.ndarray, fingerprint_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct index pairs linking fingerprints that share a variant to the one nearest that variant.

    ``variants`` must be sorted. With an even distance threshold, all fingerprints sharing a variant match. With an
    odd one, two matches share a variant less than the radius from one of them, and hence from the nearest
    fingerprint, which then matches all the others. Either way, the components are the same as with all pairs.
    """
    duplicates = np.flatnonzero(variants[1:] == variants[:-1])
    collisions = np.union1d(duplicates, duplicates + 1)
    variants = variants[collisions]
    fingerprint_ids = fingerprint_ids[collisions]
    fingerprint_ids = fingerprint_ids[
        np.lexsort(
            (
                np.bitwise_count(
                    (fingerprints[fingerprint_ids] ^ variants).view(np.uint64)
                ),
                variants,
            )
        )
    ]
    nearest = fingerprint_ids[np.searchsorted(variants, variants)]
    return np.divmod(
        np.unique(nearest * len(fingerprints) + fingerprint_ids), len(fingerprints)
    )
