"""Document quality filtering using count-based heuristics and tokenizer fertility outliers.

Typical fertility varies widely: a tokenizer may emit one token per four English characters but two tokens per
Tamil character. Threshold bands are therefore fitted on the corpus itself, per language and script, using
exact histograms over all documents that pass the count-based rules.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from shelfledger.llm.arrays import segment_sums
from shelfledger.llm.documents import document_key, filter_kept_documents
from shelfledger.llm.fertility import compute_fertility
from shelfledger.llm.vocabularies import (
    piece_tokenizer,
    ranked_bytes_tokenizer,
    broadcast_vocabulary,
)
from shelfledger.llm.words import Words, line_counts, to_utf8_bytes
from shelfledger.llm.workers import Columns, map_texts
from shelfledger.operators.joins import lookup_join
from shelfledger.sources.scratch import materialize

BYTE_LEVEL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_METRICS = ("chars_per_token", "byte_fallback_share", "token_entropy")
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    script string, n_tokens long, chars_per_token double, byte_fallback_share double, token_entropy double"""

# Metrics are binned to three decimals. Tokens have at most a few dozen characters, so the bin count is bounded.
_HISTOGRAM_DECIMALS = 3

# Each distinct word is tokenized once per slice, so larger slices avoid more repeated work.
_SLICE_BYTES = 4 * 1024 * 1024

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    A band extends ``fence`` interquartile ranges beyond the quartiles for the document's language and script,
    and at least the given margin from the median, to avoid spurious rejections in uniform or very small groups.

    Attributes:
        max_repeat_percent: maximum percentage of words covered by duplicate word 8-grams.
        fewer_chars_margin, more_chars_margin: margins for characters per token, as fractions of the median.
        min_entropy: floor applied to every group, since a group may be entirely low quality. It is set low
            because scripts that are tokenized as raw bytes repeat their leading bytes.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    fence: float = 3.0
    fewer_chars_margin: float = 0.18
    more_chars_margin: float = 1.5
    fallback_margin: float = 0.15
    entropy_margin: float = 0.06
    min_entropy: float = 0.3


def compute_document_metrics(
    docs: DataFrame, vocabulary_dir: str | None = None
) -> DataFrame:
    """Return each document's ``key``, ``lang`` (null if the column is missing), counts and fertility metrics."""
    bpe_broadcast = broadcast_vocabulary(
        docs.sparkSession, BYTE_LEVEL_VOCABULARY, vocabulary_dir
    )
    spm_broadcast = broadcast_vocabulary(
        docs.sparkSession, PIECE_VOCABULARY, vocabulary_dir
    )

    def compute_batch_metrics(texts: pa.Array) -> Columns:
        words = Words.of(texts)
        word_chars = pc.utf8_length(words.vocabulary).to_numpy()
        return {
            "n_words": words.counts,
            "word_chars": words.totals(word_chars),
            "n_symbols": [
                len(text) - len(text.translate(None, SYMBOLS))
                for text in to_utf8_bytes(texts)
            ],
            "n_dup_lines": line_counts(texts)[1],
            "n_repeat_words": _count_repeated_words(words),
            **compute_fertility(
                words,
                word_chars,
                ranked_bytes_tokenizer(bpe_broadcast.value),
                piece_tokenizer(spm_broadcast.value),
            ),
        }

    lang = col("lang") if "lang" in docs.columns else lit(None)
    texts_df = docs.select(document_key(), lang.cast("string").alias("lang"), "text")
    return map_texts(texts_df, compute_batch_metrics, _METRICS_SCHEMA, _SLICE_BYTES)


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by duplicate n-grams within each text. Hash matches are verified word by word."""
    text_index = words.text_index
    n_windows = max(len(words.ids) - REPEAT_WINDOW + 1, 0)
    hashes = text_index[:n_windows].astype(np.uint64)
    ids = words.ids.astype(np.uint64)
    for offset in range(REPEAT_WINDOW):
        hashes *= _HASH_MULTIPLIER
        hashes ^= ids[offset : offset + n_windows]
    # Exclude windows that cross a text boundary: they could sort between two duplicates and hide the match.
    valid_starts = np.flatnonzero(
        text_index[:n_windows] == text_index[REPEAT_WINDOW - 1 :]
    )
    sorted_starts = valid_starts[np.argsort(hashes[valid_starts])]
    sorted_hashes = hashes[sorted_starts]
    candidates = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    left = sorted_starts[candidates]
    right = sorted_starts[candidates + 1]
    is_match = text_index[left] == text_index[right]
    for offset in range(REPEAT_WINDOW):
        is_match &= ids[left + offset] == ids[right + offset]
    match_starts = np.concatenate([left[is_match], right[is_match]])
    is_repeated = np.zeros(len(ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[match_starts + offset] = True
    return segment_sums(is_repeated, words.counts, np.int64)


def _group_key() -> Column:
    return struct("lang", "script").alias("group")


def _base_failure_conditions(rules: QualityRules) -> dict[str, Column]:
    return {
        "too_short": col("n_words") < rules.min_words,
        "repetitive": 100 * col("n_repeat_words")
        > rules.max_repeat_percent * col("n_words"),
    }


def fit_bands(metrics_df: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Fit thresholds per language and script ``group`` from the output of :func:`compute_document_metrics`."""
    valid_df = metrics_df.filter(~reduce(or_, _base_failure_conditions(rules).values()))
    binned_df = valid_df.select(
        _group_key(),
        *(F.round(name, _HISTOGRAM_DECIMALS).alias(name) for name in _METRICS)
    )
    unpivoted_df = binned_df.unpivot("group", list(_METRICS), "measure", "value")
    hist_df = unpivoted_df.groupBy("group", "measure", "value").count()
    window = Window.partitionBy("group", "measure")
    cdf_df = hist_df.withColumn(
        "reached",
        F.sum("count").over(window.orderBy("value")) / F.sum("count").over(window),
    )

    def compute_fences(metric: str) -> tuple[Column, Column, Column]:
        q1, median, q3 = (
            F.min(
                when(
                    (col("measure") == metric) & (col("reached") >= quantile),
                    col("value"),
                )
            )
            for quantile in (0.25, 0.5, 0.75)
        )
        return q1 - rules.fence * (q3 - q1), median, q3 + rules.fence * (q3 - q1)

    lower_chars, median_chars, upper_chars = compute_fences("chars_per_token")
    _, median_fallback, upper_fallback = compute_fences("byte_fallback_share")
    lower_entropy, median_entropy, _ = compute_fences("token_entropy")
    return cdf_df.groupBy("group").agg(
        least(lower_chars, median_chars * (1 - rules.fewer_chars_margin)).alias(
            "min_chars_per_token"
        ),
        greatest(upper_chars, median_chars * (1 + rules.more_chars_margin)).alias(
            "max_chars_per_token"
        ),
        greatest(upper_fallback, median_fallback + rules.fallback_margin).alias(
            "max_byte_fallback_share"
        ),
        least(lower_entropy, median_entropy - rules.entropy_margin).alias(
            "min_token_entropy"
        ),
    )


def evaluate_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    bands: DataFrame | None = None,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, metrics, ``base_failed``, ``kept`` and the first rejection ``reason`` for each input row.

    Null or empty text has all counts equal to 0 and is rejected as too short. A null language is treated as a
    separate language. Duplicate rows are each counted and get the same result. The texts are scanned once.

    Args:
        bands: thresholds from :func:`fit_bands` on a trusted corpus. By default they are fitted on ``docs``.
            Groups without a band are checked only against the count-based rules and the minimum entropy.
    """
    metrics_df = compute_document_metrics(docs, vocabulary_dir)
    if bands is None:
        metrics_df = materialize(metrics_df)
        bands = fit_bands(metrics_df, rules)
    base_conditions = _base_failure_conditions(rules)
    failure_conditions = base_conditions | {
        "too_many_tokens": col("chars_per_token") < col("min_chars_per_token"),
        "too_few_tokens": col("chars_per_token") > col("max_chars_per_token"),
        "byte_fallback": col("byte_fallback_share") > col("max_byte_fallback_share"),
        "low_entropy": col("token_entropy")
        < greatest("min_token_entropy", lit(rules.min_entropy)),
    }
    reason = coalesce(
        *(when(condition, name) for name, condition in failure_conditions.items())
    )
    result_cols = {
        "base_failed": reduce(or_, base_conditions.values()),
        "kept": reason.isNull(),
        "reason": reason,
    }
    joined_df = lookup_join(metrics_df.select("*", _group_key()), bands, ["group"])
    return joined_df.withColumns(result_cols).select(
        "key.doc_id", *metrics_df.drop("key").columns, *result_cols, "key"
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Drop documents that fail the quality rules. ``options`` are forwarded to :func:`evaluate_documents`."""
    return filter_kept_documents(docs, evaluate_documents(docs, **options))
