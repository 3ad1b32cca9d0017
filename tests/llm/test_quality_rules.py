import math
import os
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import avg, col

from shelfledger.llm import queries
from shelfledger.llm.quality_rules import (
    BYTE_LEVEL_VOCABULARY,
    PIECE_VOCABULARY,
    drop_low_quality,
    fit_bands,
    evaluate_documents,
    compute_document_metrics,
)
from shelfledger.llm.vocabularies import (
    TOKENIZER_DIR_ENV_VAR,
    piece_tokenizer,
    ranked_bytes_tokenizer,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference(spark):
    rng = random.Random(1)
    parts = ["a", "a", "a", "b#", " ", " ", " ", "\n", "\r\n"]
    ngram = generate_text(1, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        ngram,
        ngram,
        "go " * 8,
        "go " * 9,
        *(f"{ngram} {generate_text(2, gap)} {ngram}" for gap in (37, 38)),
    ]
    texts += ["\u00a0" * 1_200_000 + "a"]
    texts += ["".join(rng.choices(parts, k=rng.randint(0, 400))) for _ in range(300)]
    actual = rows(
        evaluate_documents(documents(spark, enumerate(texts))), "doc_id", *COUNT_COLUMNS
    )
    assert actual == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_fertility_metrics_match_full_text_tokenization(spark):
    tokenizer_dir = Path(os.environ[TOKENIZER_DIR_ENV_VAR])
    bpe = ranked_bytes_tokenizer((tokenizer_dir / BYTE_LEVEL_VOCABULARY).read_bytes())
    sentencepiece = piece_tokenizer((tokenizer_dir / PIECE_VOCABULARY).read_bytes())
    texts = {
        "Latin": "the cat and the dog, ᚠᚢᚦ",
        "Cyrillic": "это просто пример text",
        "Han": "这是一个例子",
        "None": "1 + 1",
    }
    metric_rows = (
        compute_document_metrics(documents(spark, enumerate(texts.values())))
        .orderBy("key")
        .collect()
    )
    for actual, (script, text) in zip(metric_rows, texts.items(), strict=True):
        bpe_ids, piece_ids = bpe.encode_ordinary(f" {text}"), sentencepiece.encode(text)
        entropy = -sum(
            count / len(bpe_ids) * math.log(count / len(bpe_ids), len(bpe_ids))
            for count in Counter(bpe_ids).values()
        )
        assert (actual.script, actual.n_tokens) == (script, len(bpe_ids))
        assert actual.chars_per_token == pytest.approx(
            len(text.replace(" ", "")) / len(bpe_ids)
        )
        assert actual.byte_fallback_share == pytest.approx(
            sum(map(sentencepiece.is_byte, piece_ids)) / len(piece_ids)
        )
        assert actual.token_entropy == pytest.approx(entropy)


def test_bands_are_fitted_per_script_and_each_metric_rejects_outliers(large_spark):
    to_georgian = {
        code_point: 0x10D0 + code_point - ord("a")
        for code_point in range(ord("a"), ord("z") + 1)
    }
    clean_texts = [generate_text(seed, 200) for seed in range(40)] + [
        generate_text(seed, 200).translate(to_georgian) for seed in range(10)
    ]
    rng = random.Random(2)
    # Synthetic corrupted texts, keyed by the expected rejection reason.
    low_quality_texts = {
        "too_many_tokens": " ".join(rng.randbytes(6).hex() for _ in range(100)),
        "low_entropy": " ".join(rng.choices(generate_text(50, 5).split(), k=100)),
        "too_few_tokens": " ".join(
            rng.choices(
                [
                    "responsibilities",
                    "characteristics",
                    "recommendations",
                    "unfortunately",
                ],
                k=25,
            )
        ),
        "byte_fallback": " ".join(
            f"{generate_text(seed, 3)} information {chr(0x1400 + seed)}"
            for seed in range(60)
        ),
    }
    docs = documents(
        large_spark, enumerate([*clean_texts, *low_quality_texts.values()])
    )
    expected = list(enumerate([None] * len(clean_texts) + list(low_quality_texts)))
    assert rows(evaluate_documents(docs), "doc_id", "reason") == expected

    reference_bands = fit_bands(
        compute_document_metrics(documents(large_spark, enumerate(clean_texts)))
    )
    low_quality_df = docs.filter(col("doc_id") >= len(clean_texts))
    assert (
        rows(
            evaluate_documents(low_quality_df, bands=reference_bands),
            "doc_id",
            "reason",
        )
        == expected[len(clean_texts) :]
    )


def test_filter_keeps_clean_edge_case_rows_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns and set(filtered_df.collect()) <= set(
        docs.collect()
    )
    assert [doc_id for (doc_id,) in rows(filtered_df, "doc_id")] == [
        None,
        9,
        20,
        21,
        21,
        22,
        22,
    ]
    assert drop_low_quality(docs.drop("lang").limit(0)).count() == 0


def test_query_bands_reject_low_quality_and_keep_high_quality_documents(
    spark, large_sample_dir
):
    labels_df = queries.read_table(spark, large_sample_dir, "labels")
    evaluated_df = (
        queries.quality_verdicts(spark, large_sample_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    acceptance_rates = dict(
        evaluated_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert acceptance_rates[1] > 0.995 and acceptance_rates[0] < 0.1
