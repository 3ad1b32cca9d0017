"""Detect near-duplicate vectors with spherical-cap filters.

Each distinct vector is list-decoded to all filters that it passes, and vectors are compared only within a
filter. Since a vector passes dozens of filters, the first pass shuffles only 32-byte sketches. Only vectors
with a candidate match are then shuffled in full and verified in double precision.

A pair is counted only in the first filter that both vectors pass, so pairs are never materialized. Skewed
filters are split into tiles of bounded size and ordered first, so a large cluster of near duplicates is
compared in the filter that contains most of it and skipped in the others. The cluster's core, where all
pairs are guaranteed to match, is ordered before every filter and counted without comparisons.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from shelfledger.llm.arrays import component_roots
from shelfledger.llm.product_code import (
    SKETCH_BITS,
    CapFilters,
    max_sketch_distance,
    normalize_rows,
)
from shelfledger.llm.tight_groups import SAMPLE_ROWS, find_core_members, find_centroids
from shelfledger.llm.workers import Columns, map_batches, map_groups
from shelfledger.operators.columns import union_by_name
from shelfledger.operators.components import connected_components
from shelfledger.operators.joins import lookup_join, prepare_lookup
from shelfledger.sources.scratch import MaterializedStep, materialize

MIN_COSINE = 0.9
RECALL = 0.999

# A filter with more vectors than this is skewed. Its tiles pair blocks of one to four times this size.
BLOCK_ROWS = 256

# Target number of unrelated vectors per filter.
_FILTER_LOAD = 48

# Number of most-skewed filters to order first. This saves work without affecting the results.
_PROMOTED_FILTERS = 10_000

# Cores share the filter id space, starting at this offset.
_FIRST_CORE_ID = -(1 << 62)

_DECODE_BATCH_SIZE = 2048

_SKETCH_COLUMNS = [f"sketch_{i}" for i in range(SKETCH_BITS // 64)]


@dataclass(frozen=True)
class _FilterIndex:
    """Filters for each vector dimension, with consecutive ids across dimensions. Promoted filters get negative ids."""

    by_length: Mapping[int, CapFilters]
    min_cosine: float
    promoted: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    centres: Mapping[int, np.ndarray] = field(default_factory=dict)

    def decoded(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield chunks of same-dimension vectors, with parallel arrays of row indices and the filters they pass."""
        id_offsets = dict(
            zip(
                self.by_length,
                accumulate((caps.size for caps in self.by_length.values()), initial=0),
            )
        )
        for dim, batch in _split_by_dimension(batches):
            for start in range(0, batch.num_rows, _DECODE_BATCH_SIZE):
                chunk = batch.slice(start, _DECODE_BATCH_SIZE)
                rows, filters = self.by_length[dim].passed(
                    normalize_rows(_to_scaled_matrix(chunk))
                )
                yield chunk, rows, self._renumbered(filters + id_offsets[dim])

    def _renumbered(self, filters: np.ndarray) -> np.ndarray:
        is_promoted = np.isin(filters, self.promoted)
        sort_order = np.argsort(self.promoted)
        ranks = sort_order[
            np.searchsorted(self.promoted, filters[is_promoted], sorter=sort_order)
        ]
        filters[is_promoted] = ranks - len(self.promoted)
        return filters

    def sketch_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk, rows, filters in self.decoded(batches):
            vectors = _to_scaled_matrix(chunk)
            sketches = self.by_length[vectors.shape[1]].sketches(vectors)[rows]
            yield {
                "filter": filters,
                "node": chunk["node"].to_numpy()[rows],
                **dict(zip(_SKETCH_COLUMNS, sketches.T)),
            }

    def vector_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk, rows, filters in self.decoded(batches):
            unit_vectors = normalize_rows(_to_scaled_matrix(chunk))
            if (dim := unit_vectors.shape[1]) in self.centres:
                core_rows, cores = find_core_members(
                    unit_vectors, self.centres[dim], self.min_cosine
                )
                rows = np.append(rows, core_rows)
                filters = np.append(filters, _FIRST_CORE_ID + dim * SAMPLE_ROWS + cores)
            offsets = pa.array(
                np.append(0, np.cumsum(np.bincount(rows, minlength=chunk.num_rows))),
                pa.int32(),
            )
            sorted_filters = pa.ListArray.from_arrays(
                offsets, filters[np.lexsort((filters, rows))]
            )
            yield {
                "node": chunk["node"],
                "copies": chunk["copies"],
                "vector": chunk["vector"],
                "filters": sorted_filters,
            }


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``min_cosine`` and group them into connected components.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id``
    (the component's minimum id) and ``kept`` (whether that is the row's id). Pairs below the threshold are never
    linked. Pairs at the threshold are found with probability ``recall`` at any input size, more similar pairs with
    higher probability, and exact duplicates (including repeated rows) always. Vectors that are null, empty or zero,
    contain a null or non-finite value, or differ in dimension are not linked. The minimum id ignores nulls.
    """
    rows = vectors.select(
        "vec_id", when(_is_usable(col("embedding")), col("embedding")).alias("vector")
    )
    by_vector = rows.dropna(subset="vector").groupBy("vector")
    vector_counts = by_vector.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct = materialize(
        vector_counts.select(
            "*", _digest(), monotonically_increasing_id().alias("node")
        )
    )

    # Allocate a tenth of the false-negative budget to sketches and the rest to filters.
    sketch_miss_rate = (1 - recall) / 10
    design_filters = partial(
        CapFilters.design,
        min_cosine=min_cosine,
        recall=recall + sketch_miss_rate,
        load=_FILTER_LOAD,
        seed=seed,
    )
    dim_counts = sorted(
        distinct.groupBy(size("vector")).count().filter("count > 1").collect()
    )
    index = _FilterIndex(
        {dim: design_filters(dim, count) for dim, count in dim_counts}, min_cosine
    )
    comparable = distinct.filter(size("vector").isin(list(index.by_length))).select(
        "node", "copies", "vector"
    )

    candidates = _find_candidates(
        comparable, index, max_sketch_distance(min_cosine, sketch_miss_rate), block_rows
    )
    verify = partial(_verify_tile, min_cosine=min_cosine)
    tiles = _assign_tiles(candidates, block_rows)
    verified = map_groups(
        tiles, ["filter", "low", "high"], verify, "node long, links long, root long"
    )
    matches = materialize(verified.union(_links_within_cores(candidates)))
    results = lookup_join(
        rows.select("vec_id", _digest()),
        _summarize_links(distinct, matches),
        ["digest"],
    )
    component = coalesce("component_id", "vec_id")
    return results.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_usable(vector: Column) -> Column:
    # Spark orders NaN above infinity.
    max_abs = greatest(array_max(vector), -array_min(vector))
    return (
        (max_abs > 0)
        & (max_abs < float("inf"))
        & (size(array_compact(vector)) == size(vector))
    )


def _digest() -> Column:
    """Hash the vector to a 128-bit join key, so results can be joined back without shuffling full vectors."""
    return struct(
        xxhash64("vector").alias("low"), xxhash64(lit(1), "vector").alias("high")
    ).alias("digest")


def _split_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        yield from (
            (dim, batch.filter(dims == dim)) for dim in np.unique(dims).tolist()
        )


def _to_scaled_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Stack same-dimension vectors as doubles, each scaled by a power of two so squares don't overflow or underflow."""
    vectors = (
        batch["vector"]
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(batch.num_rows, -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _find_candidates(
    vectors: DataFrame, index: _FilterIndex, max_distance: int, block_rows: int
) -> DataFrame:
    """Return vectors that share a filter with a similar sketch or pass a skewed filter, with sorted ``filters``."""
    schema = ", ".join(f"{name} long" for name in ("filter", "node", *_SKETCH_COLUMNS))
    sketches = MaterializedStep(map_batches(vectors, index.sketch_rows, schema))
    skewed_filters = prepare_lookup(
        sketches.frame.groupBy("filter").count().filter(col("count") > block_rows)
    )
    members = lookup_join(sketches.frame, skewed_filters, ["filter"])
    compare = partial(_filter_by_sketch, max_distance=max_distance)
    sketch_matches = map_groups(
        members.filter("count IS NULL").drop("count"), ["filter"], compare, "node long"
    )
    candidate_nodes = union_by_name(
        [sketch_matches, members.filter("count IS NOT NULL").select("node", "count")]
    )
    node_lookup = prepare_lookup(
        candidate_nodes.groupBy("node").agg((F.count("count") > 0).alias("in_crowd"))
    )
    sketches.discard()
    candidates = lookup_join(vectors, node_lookup, ["node"], "inner")

    if most_skewed := skewed_filters.frame.orderBy(desc("count"), "filter").take(
        _PROMOTED_FILTERS
    ):
        sample = (
            candidates.filter("in_crowd")
            .select("vector")
            .orderBy(xxhash64("vector"))
            .limit(SAMPLE_ROWS)
        )
        sample_batches = _split_by_dimension(
            sample.toArrow().combine_chunks().to_batches()
        )
        centroids = {
            dim: find_centroids(
                normalize_rows(_to_scaled_matrix(batch)), index.min_cosine
            )
            for dim, batch in sample_batches
        }
        index = replace(
            index,
            promoted=np.array([row["filter"] for row in most_skewed]),
            centres=centroids,
        )
    schema = f"node long, copies long, vector {vectors.schema['vector'].dataType.simpleString()}, filters array<long>"
    return materialize(map_batches(candidates, index.vector_rows, schema))


def _links_within_cores(candidates: DataFrame) -> DataFrame:
    """Return each core member with the other members' total row count and the core's minimum node id."""
    members = candidates.withColumn("core", get("filters", 0)).filter(
        col("core") < -_PROMOTED_FILTERS
    )
    cores = members.groupBy("core").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("root")
    )
    return lookup_join(members, cores, ["core"], "inner").select(
        "node", col("rows") - col("copies"), "root"
    )


def _filter_by_sketch(members: pa.RecordBatch, max_distance: int) -> Columns:
    parts = (members[name].to_numpy().view(np.uint64) for name in _SKETCH_COLUMNS)
    is_similar = (
        sum(np.bitwise_count(part[:, None] ^ part).astype(np.uint16) for part in parts)
        <= max_distance
    )
    np.fill_diagonal(is_similar, False)
    return {"node": members["node"].to_numpy()[is_similar.any(axis=1)]}


def _assign_tiles(candidates: DataFrame, block_rows: int) -> DataFrame:
    """Hash each filter's members into blocks and replicate each ``block`` to its tiles (``low``, ``high``).

    Members with the same core or first filter (``home``) are already compared there. The largest such group in a
    skewed filter (``settled``) gets separate blocks, paired only with the other members' blocks (``open_blocks``).
    """
    exploded = candidates.select(
        "*", explode("filters").alias("filter"), get("filters", 0).alias("home")
    )
    members = exploded.filter(col("filter") >= -_PROMOTED_FILTERS)
    group_counts = members.groupBy("filter", "home").count()
    largest_group = F.max(when(col("home") != col("filter"), struct("count", "home")))
    filter_sizes = group_counts.groupBy("filter").agg(
        F.sum("count").alias("size"), largest_group.alias("settled")
    )
    skewed_filters = filter_sizes.filter(col("size") > block_rows)
    block_size = least(greatest(col("size") / 8, lit(block_rows)), lit(4 * block_rows))
    n_compared = coalesce("settled.count", lit(0))
    layout = skewed_filters.select(
        "filter",
        col("settled.home").alias("settled_home"),
        ceil((col("size") - n_compared) / block_size).alias("open_blocks"),
        ceil(n_compared / block_size).alias("settled_blocks"),
    )

    pending_blocks = coalesce("open_blocks", lit(1))
    compared_blocks = coalesce("settled_blocks", lit(0))
    is_compared = col("home").eqNullSafe(col("settled_home"))
    node_hash = xxhash64("node")
    block = when(
        is_compared, pending_blocks + pmod(node_hash, compared_blocks)
    ).otherwise(pmod(node_hash, pending_blocks))
    paired_blocks = sequence(
        lit(0),
        when(is_compared, pending_blocks).otherwise(pending_blocks + compared_blocks)
        - 1,
    )
    with_layout = lookup_join(members, layout, ["filter"]).filter(pending_blocks > 0)
    replicated = with_layout.select(
        *candidates.columns,
        "filter",
        block.alias("block"),
        explode(paired_blocks).alias("partner"),
    )
    tile_cols = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return replicated.withColumns(tile_cols).drop("partner")


def _verify_tile(members: pa.RecordBatch, min_cosine: float) -> Columns:
    """Return the linked row count and local component root of each member with matches counted in this tile."""
    nodes, copies, blocks = (
        members[name].to_numpy() for name in ("node", "copies", "block")
    )
    left, right = (
        np.flatnonzero(blocks == members[side][0].as_py()) for side in ("low", "high")
    )
    vectors = _to_scaled_matrix(members)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= min_cosine
    )
    if members["low"][0] == members["high"][0]:
        adjacency = np.triu(adjacency, 1)
    if adjacency.any():
        adjacency &= ~_shares_earlier_filter(members, left, right)

    n_links = np.zeros(len(nodes), np.int64)
    n_links[left] += adjacency @ copies[right]
    n_links[right] += copies[left] @ adjacency
    src, dst = np.nonzero(adjacency)
    roots = nodes[component_roots(len(nodes), left[src], right[dst])]
    return {
        "node": nodes[n_links > 0],
        "links": n_links[n_links > 0],
        "root": roots[n_links > 0],
    }


def _shares_earlier_filter(
    members: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the (left, right) pairs that share a filter ordered before the current one."""
    filters = members["filters"].flatten().to_numpy()
    row_indices = np.repeat(
        np.arange(members.num_rows), members["filters"].value_lengths().to_numpy()
    )
    is_earlier = filters < members["filter"][0].as_py()
    _, inverse, counts = np.unique(
        filters[is_earlier], return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    membership = np.zeros((members.num_rows, is_shared.sum()), np.float32)
    membership[
        row_indices[is_earlier][is_shared[inverse]],
        (np.cumsum(is_shared) - 1)[inverse[is_shared[inverse]]],
    ] = 1
    return membership[left] @ membership[right].T > 0


def _summarize_links(distinct: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` per ``digest`` for vectors with an exact or near duplicate."""
    link_counts = prepare_lookup(
        matches.groupBy("node").agg(F.sum("links").alias("links"))
    )
    roots = prepare_lookup(
        connected_components(matches.select("node", "root"), "node", "root")
    )
    linked = lookup_join(distinct.drop("vector"), link_counts, ["node"]).filter(
        "copies > 1 OR links > 0"
    )
    with_roots = lookup_join(linked, roots, ["node"]).withColumn(
        "root", coalesce("root", "node")
    )
    component_ids = prepare_lookup(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    return lookup_join(with_roots, component_ids, ["root"]).select(
        "digest", n_links.alias("n_links"), "component_id"
    )
