"""Pack documents into training sequences by power-of-two decomposition.

Each document is split into as many maximum-length chunks as fit, plus one chunk for each set bit in the
remaining token count. Every chunk is a complete sequence, so sequences never cross document boundaries or
need padding. Chunks of equal length form a bucket, from which batches are sampled. See Pouransari et al.,
"Dataset Decomposition: Faster LLM Training with Variable Sequence Length Curriculum" (2024).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfledger.llm.documents import max_rows_per_id
from shelfledger.llm.vocabularies import (
    JsonTokenizer,
    json_tokenizer,
    broadcast_vocabulary,
)
from shelfledger.llm.workers import Columns, map_batches, slice_text_batches
from shelfledger.operators.sizes import get_shuffle_partitions
from shelfledger.sources.scratch import materialize

MAX_LENGTH = 1024
VOCABULARY = "byte_bpe_50k.json"

# Chunks are numbered within at most 2**16 hash slices, which bounds the size of the slice offset table.
_MAX_SLICE_BITS = 16
_SLICES_PER_TASK = 8

# Documents with more copies than this are spread across multiple tasks.
_COPIES_PER_ROW = 256


def piece_lengths(n_tokens: int, max_length: int) -> list[int]:
    """Return the chunk lengths for a document of ``n_tokens`` tokens, longest first."""
    n_full_chunks, remainder = divmod(n_tokens, max_length)
    return [max_length] * n_full_chunks + [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]


def decompose(
    docs: DataFrame,
    max_length: int = MAX_LENGTH,
    end_id: int = 0,
    vocabulary: str = VOCABULARY,
    vocabulary_dir: str | None = None,
    carried: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the tokens into chunks, without a shuffle.

    Returns the ``carried`` passthrough columns, ``start`` (the chunk's token offset in the document), ``length``,
    ``doc_tokens`` and ``token_ids`` (little-endian uint32 values, as bytes). Null or empty text yields one chunk
    containing only ``end_id``. Duplicate rows each produce their own chunks, and null ids are passed through.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(
            f"The longest sequence has to be a power of two, not {max_length}"
        )
    vocab_broadcast = broadcast_vocabulary(
        docs.sparkSession, vocabulary, vocabulary_dir
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _tokenize_and_split(
                batch, json_tokenizer(vocab_broadcast.value), max_length, end_id
            )
            for batch in slice_text_batches(batches)
        )

    texts_df = docs.select(*carried, coalesce("text", lit("")).alias("text"))
    chunk_schema = StructType.fromDDL(
        "start long, length long, doc_tokens long, token_ids binary"
    )
    return map_batches(
        texts_df,
        tokenize_batches,
        StructType([*texts_df.drop("text").schema, *chunk_schema]),
    )


def _tokenize_and_split(
    batch: pa.RecordBatch, tokenizer: JsonTokenizer, max_length: int, end_id: int
) -> Columns:
    chunks = []
    for row_index, text in enumerate(batch["text"].to_pylist()):
        token_ids = np.append(tokenizer.encode(text), np.uint32(end_id)).astype(
            "<u4", copy=False
        )
        start = 0
        for length in piece_lengths(len(token_ids), max_length):
            chunks.append(
                (
                    row_index,
                    start,
                    length,
                    len(token_ids),
                    token_ids[start : start + length].tobytes(),
                )
            )
            start += length
    row_indices, *columns = zip(*chunks)
    chunk_columns = dict(zip(("start", "length", "doc_tokens", "token_ids"), columns))
    passthrough = batch.drop_columns("text").take(list(row_indices))
    return dict(zip(passthrough.column_names, passthrough.columns)) | chunk_columns


def bucket_pieces(chunks_df: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the chunks from :func:`decompose`, using one shuffle.

    Sequence ids are contiguous from 0, longest bucket first, so consecutive ids form batches of
    equal-length sequences. The order within a bucket is pseudo-random, determined by ``seed`` and
    independent of the input partitioning. The offset is always 0 because each chunk fills its sequence.
    """
    hashed_df = materialize(
        chunks_df.withColumn("_draw", xxhash64(lit(seed), *chunks_df.columns)),
        compact=True,
    )
    slice_bits = min(
        _MAX_SLICE_BITS,
        (
            _SLICES_PER_TASK * get_shuffle_partitions(chunks_df.sparkSession)
        ).bit_length(),
    )
    sliced_df = hashed_df.withColumn("_slice", shiftright("_draw", 64 - slice_bits))

    slice_window = Window.orderBy(desc("length"), "_slice")
    counts_df = sliced_df.groupBy("_slice", "length").count()
    offsets_df = counts_df.select(
        "_slice",
        "length",
        (F.sum("count").over(slice_window) - col("count")).alias("_first"),
    )

    index_in_slice = (
        row_number().over(
            Window.partitionBy("_slice", "length").orderBy("_draw", "doc_id", "start")
        )
        - 1
    )
    numbered_df = sliced_df.withColumn("_place", index_in_slice).join(
        broadcast(offsets_df), ["_slice", "length"]
    )
    sequence_cols = {
        "sequence_id": col("_first") + col("_place"),
        "offset": lit(0).cast("bigint"),
    }
    return numbered_df.withColumns(sequence_cols).select(
        *dict.fromkeys([*chunks_df.columns, *sequence_cols])
    )


def pack_sequences(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """Return one row per training sequence by running :func:`decompose` with ``options``, then :func:`bucket_pieces`.

    Rows with the same id and text, as produced by source mixing, are tokenized once and distinguished by a zero-based
    ``copy`` index. Each copy is positioned independently, so a batch does not fill up with one repeated chunk.
    """
    chunks_df = decompose(
        _deduplicate_texts(docs), carried=("doc_id", "copies"), **options
    )
    return bucket_pieces(
        chunks_df.withColumn("copy", explode("copies")).drop("copies"), seed
    )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` and ``text``, listing copy indices in ``copies``. Shuffles text only if an id repeats."""
    texts_df = docs.select("doc_id", "text")
    max_copies = max_rows_per_id(texts_df)
    if max_copies <= 1:
        return texts_df.withColumn("copies", array(lit(0).cast("bigint")))
    first_copy = explode(sequence(lit(0), col("count") - 1, lit(_COPIES_PER_ROW)))
    copy_ranges_df = (
        texts_df.groupBy("doc_id", "text").count().withColumn("first", first_copy)
    )
    if max_copies > _COPIES_PER_ROW:
        copy_ranges_df = copy_ranges_df.repartition(
            get_shuffle_partitions(docs.sparkSession), "doc_id", "text", "first"
        )
    last_copy = least(col("first") + _COPIES_PER_ROW, "count") - 1
    return copy_ranges_df.select(
        "doc_id", "text", sequence("first", last_copy).alias("copies")
    )
