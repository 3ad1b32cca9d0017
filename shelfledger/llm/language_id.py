"""Language identification by cross-parsing text against labelled reference text.

Each text is parsed into the longest phrases that occur in a language's reference text. The phrase count times
the bits needed to encode an offset into the reference estimates the text's cross entropy under that language.
The language with the lowest estimate is predicted. See Ziv and Merhav, "A Measure of Relative Entropy Between
Individual Sequences with Application to Universal Classification" (1993).
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, explode, xxhash64

from shelfledger.llm.arrays import segment_sums
from shelfledger.llm.characters import (
    CODE_POINTS,
    to_code_points,
    code_points_of_class,
    from_code_points,
)
from shelfledger.llm.suffix_automaton import PADDING, PhraseCounter
from shelfledger.llm.workers import Columns, map_texts
from shelfledger.operators.ranking import top_n_per_group
from shelfledger.sources.scratch import MaterializedStep, materialize

UNDETERMINED = "und"

SAMPLE_DOCUMENTS = 300
REFERENCE_BYTES = 32_000
MAX_LANGUAGES = 256

# The whole text is parsed in windows of this many bytes. Phrases do not cross window boundaries.
WINDOW_BYTES = 512

# References are built from short passages of many documents, so that no single document dominates.
_PASSAGE_CHARS = 160
_PASSAGE = regex.compile(rf"\S.{{,{_PASSAGE_CHARS - 1}}}\S{{,40}}")

_LETTER = regex.compile(r"\p{L}")


@cache
def _normalization_table() -> np.ndarray:
    table = np.full(CODE_POINTS, ord(" "), np.uint32)
    letters = code_points_of_class(r"[\p{L}\p{M}]")
    uppercase = code_points_of_class(r"[\p{Lu}\p{Lt}]")
    table[letters] = letters
    table[uppercase] = [ord(char.lower()[0]) for char in from_code_points(uppercase)]
    return table


def normal_forms(texts: list[str]) -> list[bytes]:
    """Normalize texts to lowercase UTF-8, collapsing each run of non-letter, non-mark characters to one space."""
    code_points = _normalization_table().take(to_code_points("\n".join([*texts, ""])))
    code_points[np.cumsum([len(text) + 1 for text in texts], dtype=np.intp) - 1] = ord(
        "\n"
    )
    is_space = code_points == ord(" ")
    return (
        from_code_points(code_points[~(is_space & np.roll(is_space, 1))])
        .encode()
        .split(b"\n")[:-1]
    )


def _sample_passages(passages: Iterable[bytes], target_bytes: int) -> list[bytes]:
    """Take distinct passages in ascending hash order until they fill ``target_bytes``."""
    ordered = sorted(set(passages), key=xxhash.xxh64_digest)
    return ordered[
        : np.searchsorted(
            np.cumsum([len(passage) for passage in ordered]), target_bytes
        )
        + 1
    ]


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one reference text per language.

    Each reference's suffix automaton takes about 3 MB for an alphabetic script and 15 MB for Han.
    """

    references: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        sample_documents: int = SAMPLE_DOCUMENTS,
        reference_bytes: int = REFERENCE_BYTES,
        max_languages: int = MAX_LANGUAGES,
    ) -> "LanguageModel":
        """Fit on rows with a non-null ``lang`` and at least one letter in ``text``. Duplicate texts count once.

        Args:
            sample_documents: maximum number of texts per language. Those with the lowest hashes are used.
            reference_bytes: size of each reference, which is sampled from all passages of those texts.
            max_languages: maximum number of labels. More raise an error, since every executor holds all automata.
        """
        valid_docs = labelled_docs.filter(
            col("lang").isNotNull() & col("text").rlike(_LETTER.pattern)
        )
        texts = valid_docs.select(
            col("lang").cast("string").alias("lang"),
            xxhash64("text").alias("draw"),
            "text",
        )
        sampled_hashes = _sample_hashes_per_language(
            texts.select("lang", "draw"), sample_documents, max_languages
        )

        def extract_passages(batch: pa.Array) -> Columns:
            split_texts = (
                _PASSAGE.findall(form.decode())
                for form in normal_forms(batch.to_pylist())
            )
            return {
                "passages": [
                    _sample_passages(map(str.encode, parts), reference_bytes)
                    for parts in split_texts
                ]
            }

        sample = (
            texts.join(broadcast(sampled_hashes), ["lang", "draw"], "semi")
            .distinct()
            .drop("draw")
        )
        passages_by_text = map_texts(sample, extract_passages, "passages array<binary>")
        passages = passages_by_text.select("lang", explode("passages").alias("passage"))
        # Only the last passage of a text can be short.
        max_passages = 1 + reference_bytes // _PASSAGE_CHARS + sample_documents
        sampled_passages = top_n_per_group(
            passages.distinct(),
            ["lang"],
            [xxhash64("passage"), "passage"],
            max_passages,
            "place",
        )
        collected = sorted(
            sampled_passages.groupBy("lang").agg(collect_list("passage")).collect()
        )
        references = {
            lang: b" ".join(_sample_passages(map(bytes, parts), reference_bytes))
            for lang, parts in collected
        }
        return cls(
            {
                lang: reference[:reference_bytes]
                for lang, reference in references.items()
            }
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, a ``score`` from 0 to 1 and ``bits_per_byte`` for each input row.

        The score increases with the margin over the other languages and with text length. Texts that are null or
        have no letters get ``und`` and a score of 0, as does every text if the model has no languages. Ties are
        broken by language name, ascending. Does not shuffle.
        """
        languages = sorted(self.references)
        # A phrase is encoded as either an offset into the reference or one of 256 literal bytes.
        phrase_bits = np.array(
            [math.log2(len(self.references[lang]) + 256) for lang in languages]
        )
        counters = docs.sparkSession.sparkContext.broadcast(
            [PhraseCounter.of(self.references[lang]) for lang in languages]
        )

        def predict(batch: pa.Array) -> Columns:
            texts = batch.to_pylist()
            is_valid = np.array(
                [bool(languages and _LETTER.search(text)) for text in texts]
            )
            predictions, (scores, bits) = np.full(
                len(texts), UNDETERMINED, object
            ), np.zeros((2, len(texts)))
            if is_valid.any():
                forms = normal_forms(
                    [text for text, has_letter in zip(texts, is_valid) if has_letter]
                )
                sizes = np.array([len(form) for form in forms])
                entropy = (
                    _count_phrases(forms, sizes, counters.value)
                    * phrase_bits
                    / sizes[:, None]
                )
                predictions[is_valid], bits[is_valid] = np.array(languages, object)[
                    entropy.argmin(axis=1)
                ], entropy.min(axis=1)
                # The error of an entropy estimate shrinks with the square root of the length.
                scores[is_valid] = 1 / np.exp2(
                    (bits[is_valid, None] - entropy) * np.sqrt(sizes)[:, None]
                ).sum(axis=1)
            return {
                "lang_pred": predictions,
                "score": scores,
                "bits_per_byte": pa.array(bits, mask=~is_valid),
            }

        output_schema = "lang_pred string, score double, bits_per_byte double"
        return map_texts(docs.select("doc_id", "text"), predict, output_schema)


def _sample_hashes_per_language(
    hashes: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Return the ``sample_size`` lowest values of the 64-bit hash ``draw`` for each ``lang``."""
    distinct_hashes = materialize(hashes.distinct())
    lang_counts = MaterializedStep(
        distinct_hashes.groupBy("lang").count(), languages=F.count("*")
    )
    if lang_counts.figures["languages"] > max_languages:
        raise ValueError(
            f"There are {lang_counts.figures['languages']} languages, and max_languages is {max_languages}"
        )
    # Hashes are uniform, so prefilter by expected rank to avoid sending all rows of a large language to one task.
    expected_rank = (col("draw") / 2.0**64 + 0.5) * col("count")
    candidates = distinct_hashes.join(broadcast(lang_counts.frame), "lang").filter(
        expected_rank <= 2 * sample_size + 20
    )
    return top_n_per_group(candidates, ["lang"], ["draw"], sample_size, "place")


def _count_phrases(
    forms: list[bytes], sizes: np.ndarray, counters: list[PhraseCounter]
) -> np.ndarray:
    """Return a matrix of phrase counts with one row per text and one column per language."""
    n_windows = -(-sizes // WINDOW_BYTES)
    padded = b"".join(
        form.ljust(count * WINDOW_BYTES, bytes([PADDING]))
        for form, count in zip(forms, n_windows)
    )
    windows = np.ascontiguousarray(
        np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES).T
    )
    return np.column_stack(
        [
            segment_sums(counter.count(windows), n_windows, np.int64)
            for counter in counters
        ]
    )
