"""Store segmentation using k-means clustering on bottle size mix.

Bottle size is free text with unbounded cardinality, so profiles and centroids are kept in long format
(one row per size) and Lloyd's algorithm runs as joins and aggregations. Initialization is deterministic,
which makes the result reproducible, and iterating can only improve on the initial assignment.
"""

from collections import Counter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    element_at,
    expr,
    lit,
    sqrt,
    struct,
    when,
)

from shelfledger.functions.money import or_zero
from shelfledger.operators.joins import lookup_join, prepare_lookup
from shelfledger.operators.ranking import with_row_number
from shelfledger.sources.scratch import materialize, only_the_result

NUM_SEGMENTS = 4

# Convergence threshold: stop once at most this fraction of stores would be reassigned.
TOLERANCE = 0.02

# Round squared distances to this many decimals so that identical profiles always get the same assignment.
_DISTANCE_DECIMALS = 13


def segment_stores(
    sales_df: DataFrame, num_segments: int = NUM_SEGMENTS, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each store's segment and the distance from its profile to the segment centroid.

    A profile is the share of a store's units in each bottle size. Segments are numbered in order of their lowest
    store id. Fewer than ``num_segments`` are returned only if there are fewer distinct profiles.
    """
    valid_df = sales_df.filter(
        "store IS NOT NULL AND size IS NOT NULL AND sales_quantity > 0"
    )
    units_df = materialize(
        valid_df.groupBy("store", "size").agg(F.sum("sales_quantity").alias("units"))
    )
    totals_df = units_df.groupBy("store").agg(F.sum("units").alias("total_units"))
    profiles = materialize(
        lookup_join(units_df, totals_df, ["store"]).withColumn(
            "share", expr("units / total_units")
        )
    )
    members, sizes = _run_kmeans(
        profiles, _initialize_segments(profiles, num_segments), num_segments, tolerance
    )
    return _build_segment_report(profiles, members, sizes)


def _initialize_segments(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Bucket stores into near-equal, zero-indexed segments by their share of the best-selling bottle size."""
    size_totals_df = profiles.groupBy("size").agg(F.sum("units").alias("units"))
    top_size = size_totals_df.agg(F.min(struct(-col("units"), "size"))["size"]).first()[
        0
    ]
    stores_df = profiles.groupBy("store").agg(
        F.max(when(col("size") == top_size, col("share"))).alias("share")
    )
    ranked_df = with_row_number(stores_df, ["share", "store"], "place")
    bucket_size, remainder = divmod(ranked_df.count(), num_segments)
    boundaries = [
        index * bucket_size + min(index, remainder) for index in range(1, num_segments)
    ]
    segment = sum(
        ((col("place") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    return ranked_df.select("store", segment.alias("segment"))


def _run_kmeans(
    profiles: DataFrame, members: DataFrame, num_segments: int, tolerance: float
) -> tuple[DataFrame, Counter]:
    """Run Lloyd's algorithm to convergence and return the assignments and the store count per segment."""
    sizes = Counter(dict(members.groupBy("segment").count().collect()))
    # The tolerance applies only after stores have been assigned by distance, which groups identical profiles together.
    move_threshold, previous_step = 0.0, None
    while sizes:
        step = only_the_result(
            profiles.sparkSession, _assign_nearest_segments, profiles, members, sizes
        )
        summaries = _summarize_assignments(step.frame)
        num_moves = sum(summary.moves for summary in summaries)
        farthest = max(summary.worst for summary in summaries)
        empty_ids = [segment for segment in range(num_segments) if segment not in sizes]
        if num_moves > (0 if empty_ids else move_threshold):
            segment, move_threshold = col("nearest"), tolerance * sizes.total()
            sizes = Counter({summary.nearest: summary.stores for summary in summaries})
        elif empty_ids and farthest.gap > 0:
            # Reseed an empty segment with the store farthest from its centroid.
            segment, move_threshold = (
                when(col("store") == farthest.store, empty_ids[0]).otherwise(
                    col("segment")
                ),
                0.0,
            )
            sizes = sizes + Counter([empty_ids[0]]) - Counter([farthest.segment])
        else:
            break
        if previous_step:
            previous_step.discard()
        members = step.frame.select("store", segment.alias("segment"))
        previous_step = step
    return members, sizes


def _summarize_assignments(scored_df: DataFrame) -> list[Row]:
    """Collect the store count, reassignment count and farthest store for each ``nearest`` segment."""
    summary_df = scored_df.groupBy("nearest").agg(
        count("*").alias("stores"),
        count_if(col("segment") != col("nearest")).alias("moves"),
        F.max(struct("gap", "store", "segment")).alias("worst"),
    )
    return summary_df.collect()


def _compute_centroids(assigned_df: DataFrame, sizes: Counter) -> DataFrame:
    """Return one row per bottle size, with its mean share in each segment as ``centre_<segment>``."""
    return assigned_df.groupBy("size").agg(
        *(
            (
                or_zero(F.sum(when(col("segment") == segment, col("share"))))
                / num_stores
            ).alias(f"centre_{segment}")
            for segment, num_stores in sizes.items()
        )
    )


def _assign_nearest_segments(
    profiles: DataFrame, members: DataFrame, sizes: Counter
) -> DataFrame:
    """Return each store's current segment, ``nearest`` segment and squared distance to that centroid (``gap``)."""
    assigned_df = lookup_join(profiles, members, ["store"])
    centroids = prepare_lookup(_compute_centroids(assigned_df, sizes))
    sq_norms = centroids.frame.agg(
        *(F.sum(col(f"centre_{segment}") ** 2) for segment in sizes)
    ).first()
    # Expand the squared distance so that the sum only needs the bottle sizes a store sells.
    share = col("share")
    candidates = [
        struct(
            F.round(
                F.sum(share * (share - 2 * col(f"centre_{segment}"))) + sq_norm,
                _DISTANCE_DECIMALS,
            ).alias("gap"),
            lit(segment).alias("nearest"),
        )
        for segment, sq_norm in zip(sizes, sq_norms)
    ]
    by_store = lookup_join(assigned_df, centroids, ["size"]).groupBy("store", "segment")
    return by_store.agg(array_min(array(*candidates)).alias("best")).select(
        "store", "segment", "best.*"
    )


def _build_segment_report(
    profiles: DataFrame, members: DataFrame, sizes: Counter
) -> DataFrame:
    """Build the output table. Distances are summed term by term for numerical stability near zero."""
    min_store_rows = (
        members.groupBy("segment").agg(F.min("store").alias("store")).collect()
    )
    segment_order = [
        row.segment for row in sorted(min_store_rows, key=lambda row: row.store)
    ]
    segment_number = array_position(
        lit(segment_order).cast("array<int>"), col("segment")
    ).cast("int")
    assigned_df = lookup_join(profiles, members, ["store"]).withColumn(
        "segment", segment_number
    )

    num_stores = element_at(
        lit([sizes[segment] for segment in segment_order]).cast("array<bigint>"),
        col("segment"),
    )
    centroids_df = materialize(
        assigned_df.groupBy("segment", "size").agg(
            (F.sum("share") / num_stores).alias("centre")
        )
    )
    sq_norm = F.sum(col("centre") ** 2)
    centroid_stats_df = centroids_df.groupBy("segment").agg(
        count("*").alias("all_sizes"), sq_norm.alias("all_squares")
    )
    store_stats_df = (
        lookup_join(assigned_df, centroids_df, ["segment", "size"])
        .groupBy("store", "total_units", "segment")
        .agg(
            F.sum((col("share") - col("centre")) ** 2).alias("own_gap"),
            count("*").alias("own_sizes"),
            sq_norm.alias("own_squares"),
        )
    )
    unsold_sq_distance = expr(
        "IF(own_sizes = all_sizes, 0, greatest(all_squares - own_squares, 0))"
    )
    distance = sqrt(col("own_gap") + unsold_sq_distance).alias("distance")
    return lookup_join(store_stats_df, centroid_stats_df, ["segment"]).select(
        "store", "total_units", "segment", distance
    )
