"""Whitespace tokenization. A word is a run of characters other than the six ASCII whitespace characters."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from shelfledger.llm.arrays import segment_sums

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str = "text") -> Column:
    """Return the word count as a bigint, or 0 for null text."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("bigint")


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    counts = np.zeros((len(texts), 2), np.int64)
    for row, text in enumerate(to_utf8_bytes(texts)):
        lines = list(filter(bytes.strip, text.split(b"\n")))
        counts[row] = len(lines), len(lines) - len(set(lines))
    return counts[:, 0], counts[:, 1]


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, dictionary-encoded so that each distinct word is processed only once."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        # Leading or trailing whitespace produces an empty token.
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        counts = segment_sums(is_word, token_lists.value_lengths().to_numpy(), np.int64)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[is_word].astype(np.intp),
            counts,
        )

    @cached_property
    def text_index(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``vocab_values``, one integer per vocabulary entry, over the words of each text."""
        return segment_sums(np.asarray(vocab_values)[self.ids], self.counts, np.int64)
