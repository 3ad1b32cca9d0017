"""Score document quality with a factorization machine.

The features are hashed words, text structure statistics and metadata. Feature interactions let the same word
or statistic carry a different weight in a long text, in a list, or with different metadata. The model is
trained on a bounded sample of labelled documents and scores all documents in one pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    log2,
    pmod,
    rint,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from shelfledger.llm.arrays import ragged_range, segment_sums, unique_counts
from shelfledger.llm.factorization_machine import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
)
from shelfledger.llm.words import Words, line_counts, to_utf8_bytes
from shelfledger.llm.workers import Columns, map_batches, slice_text_batches

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_ENTRIES = 4_000_000

# Word categories. The fraction of a text's words in each category is used as a statistic.
_WORD_KINDS = {
    "capitals": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalized": r"^\p{Lu}",
    "with a digit": r"\p{N}",
    "with a symbol": r"[\p{S}#*%&@\\_]",
    "without letters": r"^\PL+$",
    "ending a sentence": r"[.?!]$",
    "with piled punctuation": r"[\p{P}\p{S}]{2}",
}

# Each statistic lies in [0, 1] and is linearly interpolated between the two nearest of these evenly spaced knots.
_NUM_KNOTS = 9
_NUM_STATISTICS = len(_WORD_KINDS) + 6
_METADATA_BUCKETS = 1024


@dataclass(frozen=True)
class Featurizer:
    """Converts documents to sparse feature vectors.

    Attributes:
        metadata: additional feature columns. Numeric columns are bucketed by order of magnitude and all others
            are treated as categorical. Null is its own category.
    """

    word_buckets: int = 1 << 16
    metadata: tuple[str, ...] = ()

    @property
    def size(self) -> int:
        return self.word_buckets + 1 + _NUM_STATISTICS * _NUM_KNOTS + _METADATA_BUCKETS

    def inputs(self, docs: DataFrame) -> list[Column]:
        """Return the input columns required by :meth:`rows`."""

        def hash_metadata(col_name: str) -> Column:
            value = col(col_name)
            if isinstance(docs.schema[col_name].dataType, NumericType):
                value = signum(value) * rint(log2(1 + F.abs(value.cast("double"))))
            return pmod(
                F.hash(lit(col_name), value.cast("string")), lit(_METADATA_BUCKETS)
            )

        metadata = array(*map(hash_metadata, self.metadata)).cast("array<int>")
        return [coalesce("text", lit("")).alias("text"), metadata.alias("metadata")]

    def rows(self, batch: pa.RecordBatch) -> SparseRows:
        """Encode each document as L2-normalized hashed word features followed by a fixed number of other features."""
        words = Words.of(batch["text"])
        n_docs = batch.num_rows
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, to_utf8_bytes(pc.utf8_lower(words.vocabulary))),
            np.int64,
        )
        flat_indices = (
            words.text_index * self.word_buckets
            + (hashes % self.word_buckets)[words.ids]
        )
        flat_indices, term_counts = unique_counts(
            flat_indices.astype(np.min_scalar_type(n_docs * self.word_buckets))
        )
        text_index, buckets = np.divmod(flat_indices.astype(np.intp), self.word_buckets)
        n_buckets = np.bincount(text_index, minlength=n_docs)

        positions = np.clip(
            _compute_text_statistics(batch["text"], words, n_buckets), 0, 1
        ) * (_NUM_KNOTS - 1)
        lower_knots = np.minimum(positions.astype(np.intp), _NUM_KNOTS - 2)
        knot_indices = 1 + np.arange(_NUM_STATISTICS) * _NUM_KNOTS + lower_knots
        metadata = (
            1
            + _NUM_STATISTICS * _NUM_KNOTS
            + batch["metadata"].flatten().to_numpy().reshape(n_docs, len(self.metadata))
        )
        bias = np.zeros((n_docs, 1), np.intp)
        fixed_indices = self.word_buckets + np.hstack(
            [bias, metadata, knot_indices, knot_indices + 1]
        )
        fixed_values = np.hstack(
            [
                np.ones((n_docs, 1 + len(self.metadata))),
                1 + lower_knots - positions,
                positions - lower_knots,
            ]
        )

        lengths = n_buckets + fixed_indices.shape[1]
        is_word = np.ones(lengths.sum(), bool)
        is_word[
            ragged_range(
                np.cumsum(lengths) - fixed_indices.shape[1], lengths - n_buckets
            )
        ] = False
        indices = np.empty(len(is_word), np.intp)
        values = np.empty(len(is_word), np.float32)
        indices[is_word], values[is_word] = buckets, np.sqrt(
            term_counts / words.counts[text_index]
        )
        indices[~is_word], values[~is_word] = (
            fixed_indices.ravel(),
            fixed_values.ravel(),
        )
        return SparseRows(lengths, indices, values)


def _compute_text_statistics(
    texts: pa.Array, words: Words, n_buckets: np.ndarray
) -> np.ndarray:
    """Compute ratios and log-scaled sizes. The sizes reach 1 at 65,536 words, 32 characters/word and 1,024 words/line."""
    n_words = np.maximum(words.counts, 1)
    n_lines, repeated_lines = line_counts(texts)
    repeats_previous_word = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(words.text_index, prepend=-1) == 0
    )
    category_masks = (
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in _WORD_KINDS.values()
    )
    return np.column_stack(
        [
            *(
                words.totals(mask.to_numpy(zero_copy_only=False)) / n_words
                for mask in category_masks
            ),
            n_buckets / n_words,
            segment_sums(repeats_previous_word, words.counts, np.int64) / n_words,
            repeated_lines / np.maximum(n_lines, 1),
            np.log2(1 + words.counts) / 16,
            np.log2(1 + words.totals(pc.utf8_length(words.vocabulary)) / n_words) / 5,
            np.log2(1 + words.counts / np.maximum(n_lines, 1)) / 10,
        ]
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model. Its size depends only on the number of buckets and the rank (2.4 MB by default)."""

    features: Featurizer
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        featurizer: Featurizer = Featurizer(),
        config: TrainingConfig = TrainingConfig(),
        max_rows: int = MAX_TRAINING_ROWS,
        max_entries: int = MAX_TRAINING_ENTRIES,
    ) -> "QualityClassifier":
        """Train on the full text of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

        Other labels, including null, are ignored, and conflicting labels for an id are averaged.
        If there are no valid labels, every score is 0.5.

        Args:
            max_rows: maximum number of documents in the training sample, chosen by lowest id hash.
            max_entries: maximum total number of sparse entries in the sample, which bounds its memory use.
        """
        valid_labels_df = labels.filter(
            "doc_id IS NOT NULL AND cast(label AS double) IN (0, 1)"
        )
        mean_labels_df = valid_labels_df.groupBy("doc_id").agg(
            avg(col("label").cast("double")).alias("label")
        )
        hashed_df = mean_labels_df.withColumn(
            "draw", xxhash64(lit(config.seed), "doc_id")
        )
        sampled_labels_df = broadcast(hashed_df.orderBy("draw").limit(max_rows))
        examples_df = (
            docs.select("doc_id", *featurizer.inputs(docs))
            .join(sampled_labels_df, "doc_id")
            .drop("doc_id")
        )

        def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in slice_text_batches(batches):
                rows = featurizer.rows(batch)
                offsets = pa.array(np.cumsum(np.append(0, rows.lengths)), pa.int32())
                list_columns = {
                    name: pa.ListArray.from_arrays(offsets, getattr(rows, name))
                    for name in ("features", "values")
                }
                yield {"draw": batch["draw"], "label": batch["label"], **list_columns}

        encoded_df = map_batches(
            examples_df,
            encode_batches,
            "draw long, label double, features array<int>, values array<float>",
        )
        sort_cols = "draw", "features", "values"
        cumulative_entries = F.sum(F.size("features")).over(
            Window.orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, 0)
        )
        sample_df = (
            encoded_df.orderBy(*sort_cols)
            .limit(max_rows)
            .withColumn("entries", cumulative_entries)
        )
        table = sample_df.filter(col("entries") <= max_entries).toArrow()
        indices = table["features"].combine_chunks()
        values = table["values"].combine_chunks()
        rows = SparseRows(
            indices.value_lengths().to_numpy(),
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )
        return cls(
            featurizer,
            FactorizationMachine.fit(
                rows, table["label"].to_numpy(), featurizer.size, config
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the predicted probability of label 1, for each input row.

        Null text is scored as an empty string, using only the bias, the metadata and all-zero statistics.
        """
        featurizer = self.features
        model_broadcast = docs.sparkSession.sparkContext.broadcast(self.machine)

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in slice_text_batches(batches):
                yield {
                    "doc_id": batch["doc_id"],
                    "score": model_broadcast.value.probabilities(
                        featurizer.rows(batch)
                    ),
                }

        input_df = docs.select("doc_id", *featurizer.inputs(docs))
        return map_batches(
            input_df,
            score_batches,
            f"doc_id {input_df.schema['doc_id'].dataType.simpleString()}, score double",
        )
