import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id
from tokenizers import Tokenizer

from shelfledger.llm import queries
from shelfledger.llm.packing import VOCABULARY, decompose, pack_sequences, piece_lengths
from shelfledger.llm.vocabularies import TOKENIZER_DIR_ENV_VAR, JsonTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import get_physical_plan, rows


@cache
def tokenizers(name: str = VOCABULARY) -> tuple[JsonTokenizer, Tokenizer]:
    content = Path(os.environ[TOKENIZER_DIR_ENV_VAR], name).read_bytes()
    return JsonTokenizer(content), Tokenizer.from_buffer(content)


def expected_token_ids(text: str | None, name: str = VOCABULARY) -> list[int]:
    return tokenizers(name)[1].encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.sampled_from(
            [" ", "  ", "\n", "'s", "'LL", "\u00a0", "\x85", "<|endoftext|>", "the"]
        )
    )
)
def test_token_ids_match_tokenizers_library(parts):
    assert tokenizers()[0].encode("".join(parts)).tolist() == expected_token_ids(
        "".join(parts)
    )


@pytest.mark.parametrize("unit", ["word ", "word \n ", "é\u00a0 ", " ", "\n", "ab"])
def test_chunking_long_texts_preserves_token_ids(unit):
    text = unit * (40_000 // len(unit))
    assert tokenizers()[0].encode(text).tolist() == expected_token_ids(text)


def test_tokenizer_supports_other_vocabulary_types():
    text = "Mixed CASE,  two spaces"
    assert tokenizers("word_bpe_49k.json")[0].encode(
        text
    ).tolist() == expected_token_ids(text, "word_bpe_49k.json")


def test_piece_lengths_are_full_sequences_then_binary_decomposition_of_remainder():
    assert piece_lengths(2 * 1024 + 512 + 8 + 1, 1024) == [1024, 1024, 512, 8, 1]
    assert piece_lengths(1024, 1024) == [1024] and piece_lengths(1, 1024) == [1]


def test_pieces_reconstruct_documents_with_one_sequence_per_piece(large_spark):
    pieces = pack_sequences(
        documents(large_spark, enumerate(EDGE_CASE_TEXTS))
    ).collect()
    token_ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(token_ids_by_doc[piece.doc_id]) and piece.offset == 0
        assert (
            len(piece.token_ids) == 4 * piece.length
            and piece.length.bit_count() == 1
            and piece.length <= 1024
        )
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert token_ids_by_doc == {
        doc_id: [*expected_token_ids(text), 0]
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }
    assert all(
        piece.doc_tokens == len(token_ids_by_doc[piece.doc_id]) for piece in pieces
    )

    sequence_ids, lengths = zip(
        *sorted((piece.sequence_id, piece.length) for piece in pieces)
    )
    assert sequence_ids == tuple(range(len(pieces))) and list(lengths) == sorted(
        lengths, reverse=True
    )


def test_sequence_ids_are_independent_of_partitioning(spark, large_spark):
    texts = [(doc_id, generate_text(doc_id, 5 * doc_id)) for doc_id in range(60)]
    columns = "sequence_id", "doc_id", "start"
    assert rows(pack_sequences(documents(spark, texts)), *columns) == rows(
        pack_sequences(documents(large_spark, texts[::-1])), *columns
    )


def test_packs_duplicate_rows_and_null_ids(spark):
    docs = make_edge_case_documents(spark)
    pieces = pack_sequences(docs).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(expected_token_ids(doc.text)) + 1 for doc in docs.collect()
    )
    assert len({piece.sequence_id for piece in pieces}) == len(pieces)
    assert pack_sequences(docs.limit(0)).count() == 0


def test_duplicate_documents_are_rarely_adjacent(spark, large_spark):
    texts = [(doc_id, "one two three") for doc_id in range(100) for _ in range(3)]
    texts += [(None, text) for text in ("one two", "two one", "one one", "two two")]
    columns = "sequence_id", "doc_id", "start", "token_ids"
    packed_rows = rows(pack_sequences(documents(spark, texts)), *columns)
    assert (
        sum(previous[1:] == current[1:] for previous, current in pairwise(packed_rows))
        < len(packed_rows) / 20
    )
    assert packed_rows == rows(
        pack_sequences(documents(large_spark, texts[::-1])), *columns
    )


def test_heavily_duplicated_rows_get_unique_ids_and_span_partitions(large_spark):
    packed_df = pack_sequences(
        documents(large_spark, [(1, "one two three")] * 3000)
    ).withColumn("task", spark_partition_id())
    copy_indices, sequence_ids, partition_ids = zip(
        *rows(packed_df, "copy", "sequence_id", "task")
    )
    assert list(copy_indices) == sorted(sequence_ids) == list(range(3000))
    assert max(Counter(partition_ids).values()) < 2000


def test_decompose_avoids_shuffle_and_requires_power_of_two_length(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    assert "Exchange" not in get_physical_plan(decompose(docs))
    with pytest.raises(ValueError, match="power of two"):
        decompose(docs, max_length=1000)


def test_query_sequence_ids_match_pack_sequences(spark, tmp_path):
    docs = documents(
        spark, [(seed, generate_text(seed, 40)) for seed in (0, *range(20))]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    columns = "sequence_id", "doc_id", "start", "length"
    assert rows(queries.packed_pieces(spark, str(tmp_path)), *columns) == rows(
        pack_sequences(docs), *columns
    )


def test_query_returns_token_id_checksums(spark, sample_dir):
    token_ids_by_doc = {
        doc.doc_id: [*expected_token_ids(doc.text), 0]
        for doc in queries.read_table(spark, sample_dir, "documents").collect()
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                token_ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
            )
        )


def test_stored_pieces_compress_below_40_percent_of_raw_token_bytes(spark):
    pieces_df = pack_sequences(
        documents(spark, [(seed, generate_text(seed, 2000)) for seed in range(60)])
    )
    stored_bytes = sum(
        Path(urlparse(file).path).stat().st_size for file in pieces_df.inputFiles()
    )
    assert (
        stored_bytes < 0.4 * pieces_df.agg(F.sum(octet_length("token_ids"))).first()[0]
    )
