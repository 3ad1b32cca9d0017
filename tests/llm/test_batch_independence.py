"""Text metrics are computed in batches, and a text's results must not depend on the other texts in its batch."""

import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfledger.llm.fertility import compute_fertility
from shelfledger.llm.language_id import normal_forms
from shelfledger.llm.quality_classifier import Featurizer
from shelfledger.llm.quality_rules import (
    BYTE_LEVEL_VOCABULARY,
    PIECE_VOCABULARY,
    _count_repeated_words,
)
from shelfledger.llm.vocabularies import (
    TOKENIZER_DIR_ENV_VAR,
    piece_tokenizer,
    ranked_bytes_tokenizer,
)
from shelfledger.llm.words import Words

_TEXT_FRAGMENTS = st.sampled_from(
    ["spam ", "spam " * 7, "buy now " * 4, " ", "\n", "É", "日本", "1."]
) | st.text(max_size=3)
BATCHES = st.lists(
    st.lists(_TEXT_FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=12
)


@cache
def vocabularies() -> tuple:
    folder = Path(os.environ[TOKENIZER_DIR_ENV_VAR])
    bpe_bytes, piece_bytes = (
        (folder / name).read_bytes()
        for name in (BYTE_LEVEL_VOCABULARY, PIECE_VOCABULARY)
    )
    return ranked_bytes_tokenizer(bpe_bytes), piece_tokenizer(piece_bytes)


def repeat_words(texts: list[str]) -> list:
    return _count_repeated_words(Words.of(pa.array(texts))).tolist()


def fertilities(texts: list[str]) -> list:
    words = Words.of(pa.array(texts))
    return list(
        zip(
            *compute_fertility(
                words, pc.utf8_length(words.vocabulary).to_numpy(), *vocabularies()
            ).values()
        )
    )


def classifier_features(texts: list[str]) -> list:
    metadata = pa.array([[]] * len(texts), pa.list_(pa.int32()))
    rows = Featurizer().rows(pa.record_batch({"text": texts, "metadata": metadata}))
    single_rows = (rows.take(np.array([index])) for index in range(len(texts)))
    return [list(zip(row.features, row.values)) for row in single_rows]


@pytest.mark.parametrize(
    "measure", [repeat_words, fertilities, classifier_features, normal_forms]
)
@settings(max_examples=60, deadline=None, database=None)
@given(texts=BATCHES)
def test_batch_results_match_per_text_results(measure, texts):
    assert measure(texts) == [measure([text])[0] for text in texts]


@pytest.mark.parametrize("phrase", ["spam ", "buy now "])
def test_windows_crossing_text_boundaries_do_not_mask_repeats(phrase):
    rng = random.Random(1)
    period = len(phrase.split())
    repeat_counts = [rng.randint(0, 20) for _ in range(1000)]
    expected = [
        count * period if count * period >= 8 + period else 0 for count in repeat_counts
    ]
    assert repeat_words([phrase * count for count in repeat_counts]) == expected
