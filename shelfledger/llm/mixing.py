"""Mix sources to target weights by thresholding a hash of the document id.

If a source's target is 2.4 times its size, all its documents are included twice and those with the lowest
hashes a third time. The threshold comes from a histogram of sizes by source and hash bucket, refining only
the bucket that contains the boundary. Documents are never sorted, and source skew adds no cost because each
task shuffles only its partial histogram. All budgets use the same hash, so the mix for a smaller budget is
a subset of the mix for a larger one.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfledger.llm.documents import unwrap_documents, wrap_documents
from shelfledger.llm.words import word_count
from shelfledger.operators.columns import union_by_name
from shelfledger.operators.joins import lookup_join, prepare_lookup
from shelfledger.operators.ranking import with_row_number
from shelfledger.sources.scratch import MaterializedStep, materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]

_DRAW_BITS = 60
_BUCKET_BITS = 10


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weights:
    """Assign weights by source name. The key ``None`` matches the null source."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weight_cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources_df.withColumn(
            "weight", coalesce(*weight_cases, lit(float(default_weight)))
        )

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        numbered_df = with_row_number(sources_df, [asc_nulls_last("source")], "place")
        cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
        return numbered_df.withColumn(
            "weight", lit([float(weight) for weight in cycle])[cycle_index]
        ).drop("place")

    return add_weights


class SourceMix:
    """A sampling plan that sets the number of copies of each document so that every source reaches its target size.

    Each source gets as close to its target as the boundary document allows, so the error is at most half that
    document's size. The null source is treated like any other, null text has size 0, and a source with size or
    weight 0 contributes nothing. Rows in a source with the same id, including null, all count and get the same
    number of copies. Empty input produces an empty mix.

    Args:
        budgets: the mix sizes, as fractions of the total size of all documents.
        max_repeats: caps each target at this multiple of its source's size. The excess is redistributed by weight
            to the other sources, as long as any is below its cap.
        size: the document size, such as a token count column. Defaults to the word count.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        budgets: Sequence[float] = (1.0,),
        max_repeats: int = 3,
        size: Column | None = None,
        seed: int = 0,
    ):
        self._docs = docs
        self._budgets = sorted({float(budget) for budget in budgets})
        # Wrap the join key in a struct, which is never null, so that null sources still match.
        self._origin = struct(col("source").alias("source")).alias("origin")
        self._draw = shiftrightunsigned(
            xxhash64(lit(seed), "doc_id"), 64 - _DRAW_BITS
        ).alias("draw")
        size = word_count() if size is None else coalesce(size.cast("bigint"), lit(0))
        self._sized = materialize(
            docs.select("doc_id", self._origin, size.alias("size"))
        ).select("*", self._draw)

        sources_df = self._sized.groupBy("origin.source").agg(
            F.sum("size").alias("source_size")
        )
        weighted_df = materialize(weights(sources_df))
        targets_df = union_by_name(
            _compute_target_sizes(weighted_df, budget, max_repeats)
            for budget in self._budgets
        )
        plan_df = _compute_sampling_thresholds(
            self._sized,
            targets_df.select(self._origin, "budget", "source_size", "target"),
        )
        allocations = collect_list(struct(*plan_df.drop("origin").columns)).alias(
            "shares"
        )
        self._plan = prepare_lookup(plan_df.groupBy("origin").agg(allocations))

    def _with_copies(self, hashed_df: DataFrame) -> DataFrame:
        joined_df = lookup_join(hashed_df, self._plan, ["origin"], "inner").select(
            *hashed_df.columns, inline("shares")
        )
        return joined_df.withColumn(
            "copies", col("passes") + (col("draw") < col("threshold")).cast("int")
        )

    def report(self) -> DataFrame:
        """Return one row per document and budget, with the number of ``copies`` and their total size as ``taken``."""
        sampled_size = (col("size") * col("copies")).alias("taken")
        columns = (
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_size,
            "copies",
            "origin.source",
            "budget",
        )
        return self._with_copies(self._sized).select(*columns)

    def documents(self, budget: float | None = None) -> DataFrame:
        """Return the sampled documents for a planned budget (the largest by default), with one row per copy."""
        budget = self._budgets[-1] if budget is None else budget
        if budget not in self._budgets:
            raise ValueError(
                f"The mix was planned for the budgets {self._budgets}, not for {budget}"
            )
        copies_df = self._with_copies(
            wrap_documents(self._docs, self._origin, self._draw)
        ).filter(col("budget") == budget)
        return unwrap_documents(
            copies_df.select(
                "row", explode(array_repeat(lit(0), col("copies").cast("int")))
            )
        )


def _compute_target_sizes(
    sources_df: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise the size per unit weight until uncapped sources absorb the rest."""
    cap = max_repeats * col("source_size")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = level * weight >= cap
        total_size, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = least(level * weight, cap.cast("double"))
            return sources_df.withColumns({"budget": lit(budget), "target": target})
        level = next_level


def _compute_sampling_thresholds(
    doc_sizes_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Add each target's number of full ``passes`` and the hash ``threshold`` below which a document gets an extra copy."""
    passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remaining_size = col("target") - passes * col("source_size")
    pending_df = targets_df.withColumns(
        {"passes": passes, "wanted": remaining_size, "prefix": lit(0).cast("bigint")}
    )
    output_cols = [*targets_df.columns, "passes"]
    threshold_dfs = [
        pending_df.filter("wanted <= 0").select(
            *output_cols, lit(0).cast("bigint").alias("threshold")
        )
    ]
    pending_df = pending_df.filter("wanted > 0")

    has_single_hash = col("least_draw") == col("greatest_draw")
    include_boundary = (2 * col("wanted") >= col("bucket_size")).cast("int")
    for prefix_bits in range(0, _DRAW_BITS, _BUCKET_BITS):
        step = MaterializedStep(
            _find_boundary_buckets(doc_sizes_df, pending_df, prefix_bits),
            unsettled=count_if(~has_single_hash),
        )
        resolved_df = step.frame.filter(has_single_hash)
        threshold_dfs.append(
            resolved_df.select(
                *output_cols, (col("least_draw") + include_boundary).alias("threshold")
            )
        )
        if not step.figures["unsettled"]:
            break
        pending_df = step.frame.filter(~has_single_hash).select(*pending_df.columns)
    return union_by_name(threshold_dfs)


def _find_boundary_buckets(
    doc_sizes_df: DataFrame, pending_df: DataFrame, prefix_bits: int
) -> DataFrame:
    """For each pending target, find the bucket under its hash ``prefix`` where the cumulative size reaches ``wanted``."""
    prefixed_df = doc_sizes_df.filter("size > 0").withColumn(
        "prefix", shiftright("draw", _DRAW_BITS - prefix_bits)
    )
    join_keys = ["origin", "prefix"]
    if prefix_bits:
        prefixed_df = lookup_join(
            prefixed_df, pending_df.select(*join_keys).distinct(), join_keys, "inner"
        )
    bucket = shiftright("draw", _DRAW_BITS - prefix_bits - _BUCKET_BITS).alias("bucket")
    histogram_df = prefixed_df.groupBy(*join_keys, bucket).agg(
        F.sum("size").alias("bucket_size"),
        F.min("draw").alias("least_draw"),
        F.max("draw").alias("greatest_draw"),
    )
    preceding_size = F.sum("bucket_size").over(
        Window.partitionBy(*join_keys).orderBy("bucket")
    ) - col("bucket_size")
    candidates_df = histogram_df.withColumn("before", preceding_size).join(
        pending_df, join_keys
    )
    refined_df = candidates_df.withColumns(
        {"wanted": col("wanted") - col("before"), "prefix": col("bucket")}
    )
    return refined_df.filter("wanted > 0 AND wanted <= bucket_size").drop(
        "before", "bucket"
    )
