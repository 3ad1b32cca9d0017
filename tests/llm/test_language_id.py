import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, expr

from shelfledger.llm import queries
from shelfledger.llm.language_id import LanguageModel, normal_forms
from shelfledger.llm.suffix_automaton import PADDING, PhraseCounter
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import get_physical_plan, rows


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    phrase_count = start = 0
    while start < len(text):
        start += max(
            (
                size
                for size in range(1, len(text) - start + 1)
                if text[start:][:size] in reference
            ),
            default=1,
        )
        phrase_count += 1
    return phrase_count


def generate_foreign_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["zy", "kä", "rx", "uu", "öl", "sz"], k=3))
        for _ in range(num_words)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("abc", max_size=60),
    st.lists(st.text("abcé", max_size=20), min_size=1, max_size=4),
)
def test_phrase_counts_match_greedy_longest_match_parsing(reference, texts):
    windows = np.array(
        [list(text.encode().ljust(40, bytes([PADDING]))) for text in texts], np.uint8
    ).T
    counts = PhraseCounter.of(reference.encode()).count(windows)
    assert counts.tolist() == [
        count_greedy_phrases(text.encode(), reference.encode()) for text in texts
    ]


def test_normalization_lowercases_and_replaces_non_letters():
    assert normal_forms(["Ça VA,\n\n12 bien!", "", " x"]) == [
        "ça va bien ".encode(),
        b"",
        b" x",
    ]
    assert normal_forms([" x"]) == [b" x"]


def test_prediction_uses_full_text_and_does_not_favor_tiny_references(spark):
    training_rows = [(n, generate_text(n, 100), "aa") for n in range(30)] + [
        (n, generate_foreign_text(n, 100), "bb") for n in range(30, 35)
    ]
    training_rows += [
        (40, "an", "tiny"),
        (41, generate_text(41, 50), None),
        (42, "123", "digits"),
        (43, None, "nothing"),
    ]
    model = LanguageModel.fit(
        table(spark, DOCUMENT_SCHEMA, training_rows),
        sample_documents=20,
        reference_bytes=5000,
    )
    assert (
        list(model.references) == ["aa", "bb", "tiny"]
        and len(model.references["aa"]) == 5000
    )
    texts = [
        generate_text(50, 8),
        generate_foreign_text(51, 8),
        f"{generate_text(52, 300)} {generate_foreign_text(53, 3000)}",
    ]
    assert rows(
        model.identify(documents(spark, enumerate(texts))), "doc_id", "lang_pred"
    ) == [(0, "aa"), (1, "bb"), (2, "bb")]


def test_ties_break_alphabetically_with_half_score(spark):
    tied_df = LanguageModel({"bb": b"same text", "aa": b"same text"}).identify(
        documents(spark, [(1, "text")])
    )
    assert rows(tied_df, "lang_pred", "score") == [("aa", 0.5)]


def test_language_is_undetermined_for_text_without_letters_or_empty_model(spark):
    docs = make_edge_case_documents(spark)
    model = LanguageModel.fit(docs)
    assert model == LanguageModel.fit(docs.repartition(1))
    predictions = rows(model.identify(docs), "doc_id", "lang_pred", "score")
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in (0, 1, 2, 4)
    ]
    assert len(predictions) == docs.count() and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert set(rows(LanguageModel.fit(docs.limit(0)).identify(docs), "lang_pred")) == {
        ("und",)
    }
    assert model.identify(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="max_languages"):
        LanguageModel.fit(docs, max_languages=1)


def test_query_is_accurate_on_held_out_documents_and_avoids_shuffle(spark, sample_dir):
    languages_df = queries.document_languages(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(languages_df)
    held_out_df = languages_df.filter("held_out").join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert held_out_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] > 0.98
