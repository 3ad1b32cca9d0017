"""Connected components by linking each node to its minimum neighbour and applying path halving.

See algorithm A in Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components"
(2019). The edge count never grows, and the iteration count is logarithmic in the length of the
longest path. An iteration is one aggregation and two lookup joins, so a node with a third of all edges
does not end up in a single task. Each iteration deletes the scratch files of the previous one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from shelfledger.operators.joins import lookup_join, materialize_lookup
from shelfledger.sources.scratch import MaterializedStep


def connected_components(
    edges_df: DataFrame, node_col: str, component_col: str
) -> DataFrame:
    """Compute the connected components of the two-column edge list ``edges_df``.

    Returns each node as ``node_col`` with its component's root (minimum node) as ``component_col``. Roots
    themselves are omitted. Edges are undirected and may be duplicated; those with a null endpoint are ignored.
    """
    step = _materialize_edges(
        edges_df.toDF("one", "other").withColumn("moved", lit(True))
    )
    while step.figures["moved"]:
        previous_step = step
        step = _compress_paths(step.frame)
        previous_step.discard()
    return step.frame.select(
        col("high").alias(node_col), col("low").alias(component_col)
    )


def connected_components_by_key(
    df: DataFrame, node_col: str, key_col: str, component_col: str
) -> DataFrame:
    """Compute :func:`connected_components`, treating nodes that share a ``key_col`` value as connected.

    Isolated nodes are omitted and null keys are ignored. ``df`` is read twice.
    """
    keyed_df = df.select(node_col, key_col).dropna()
    # Linking each node to the minimum node for its key connects them all without generating every pair.
    anchors_df = keyed_df.groupBy(key_col).agg(F.min(node_col).alias("anchor"))
    return connected_components(
        lookup_join(keyed_df, anchors_df, [key_col], "inner").select(
            node_col, "anchor"
        ),
        node_col,
        component_col,
    )


def _materialize_edges(edges_df: DataFrame) -> MaterializedStep:
    endpoints = greatest("one", "other").alias("high"), least("one", "other").alias(
        "low"
    )
    deduped_df = (
        edges_df.filter("one != other")
        .groupBy(*endpoints)
        .agg(bool_or("moved").alias("moved"))
    )
    return MaterializedStep(deduped_df, moved=count_if("moved"))


def _compress_paths(edges_df: DataFrame) -> MaterializedStep:
    """Link each node to its grandparent, and replace the endpoints of its other edges with their parents.

    A node's parent is the minimum of itself and its neighbours. At convergence, when no remaining edge
    has changed, each non-root node has a single edge to a root (a node that is its own parent).
    """
    parent_lookup, parent_step = materialize_lookup(
        edges_df.groupBy(col("high").alias("node")).agg(F.min("low").alias("least"))
    )
    for endpoint in ("high", "low"):
        joined_df = lookup_join(
            edges_df.withColumn("node", col(endpoint)), parent_lookup, ["node"]
        )
        edges_df = joined_df.withColumn(
            f"{endpoint}_parent", coalesce("least", endpoint)
        ).drop("node", "least")
    src = when(col("low") == col("high_parent"), col("high")).otherwise(
        col("high_parent")
    )
    has_changed = (src != col("high")) | (col("low_parent") != col("low"))
    next_step = _materialize_edges(
        edges_df.select(
            src.alias("one"),
            col("low_parent").alias("other"),
            has_changed.alias("moved"),
        )
    )
    parent_step.discard()
    return next_step
