"""Fertility metrics from public tokenizers. Low-quality text has more tokens, more byte fallback or low entropy.

Each word is tokenized as if preceded by a space, so text layout does not affect the metrics. Each
distinct word is tokenized only once per batch of texts.
"""

from functools import cache
from itertools import chain

import numpy as np
import sentencepiece
import tiktoken

from shelfledger.llm.arrays import ragged_range, segment_sums, unique_counts
from shelfledger.llm.characters import CODE_POINTS, to_code_points, code_points_of_class
from shelfledger.llm.words import Words
from shelfledger.llm.workers import Columns

# Entropy is measured in windows of roughly this many tokens, which makes it independent of text length.
ENTROPY_WINDOW = 64

# Recognized Unicode scripts. Other letters are classified as "Other", and texts without letters as "None".
_NAMED_SCRIPTS = (
    "Latin",
    "Greek",
    "Cyrillic",
    "Armenian",
    "Hebrew",
    "Arabic",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Telugu",
    "Thai",
    "Georgian",
    "Hangul",
    "Ethiopic",
    "Han",
    "Katakana",
    "Hiragana",
)
SCRIPTS = ("None", "Other", *_NAMED_SCRIPTS)

# Longer words are tokenized in chunks, since a million no-break spaces would overflow the regex engine's stack.
_CHARS_PER_BATCH = 1 << 16


def compute_fertility(
    words: Words,
    word_lengths: np.ndarray,
    bpe: tiktoken.Encoding,
    sp_model: sentencepiece.SentencePieceProcessor,
) -> Columns:
    """Compute each text's dominant ``script``, token count and three metrics, which are 0 for texts without words.

    ``chars_per_token`` and ``token_entropy`` use the byte-level BPE tokenizer. Entropy ranges from 0 (all tokens
    in a window are identical) to 1 (all are distinct). ``byte_fallback_share`` is the fraction of SentencePiece
    tokens that are raw bytes, the fallback for out-of-vocabulary characters.

    Args:
        word_lengths: the character count of each distinct word.
    """
    vocabulary = words.vocabulary.to_pylist()
    tokens, token_counts = _flatten_with_lengths(
        [_tokenize_word(f" {word}", bpe) for word in vocabulary]
    )
    piece_ids, piece_counts = _flatten_with_lengths(
        sp_model.encode(vocabulary, num_threads=1)
    )
    first_byte_id = sp_model.piece_to_id("<0x00>")
    fallback_counts = segment_sums(
        (piece_ids >= first_byte_id) & (piece_ids < first_byte_id + 256),
        piece_counts,
        np.int64,
    )

    n_tokens = words.totals(token_counts)
    text_tokens = tokens[
        ragged_range(
            (np.cumsum(token_counts) - token_counts)[words.ids], token_counts[words.ids]
        )
    ]
    return {
        "script": _dominant_scripts(words, vocabulary, word_lengths),
        "n_tokens": n_tokens,
        "chars_per_token": words.totals(word_lengths) / np.maximum(n_tokens, 1),
        "byte_fallback_share": words.totals(fallback_counts)
        / np.maximum(words.totals(piece_counts), 1),
        "token_entropy": _window_entropy(text_tokens, n_tokens, bpe.n_vocab),
    }


def _tokenize_word(word: str, bpe: tiktoken.Encoding) -> list[int]:
    if len(word) <= _CHARS_PER_BATCH:
        return bpe.encode_ordinary(word)
    chunks = (
        word[start : start + _CHARS_PER_BATCH]
        for start in range(0, len(word), _CHARS_PER_BATCH)
    )
    return list(chain.from_iterable(map(bpe.encode_ordinary, chunks)))


def _flatten_with_lengths(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(lists), np.int32), np.fromiter(
        map(len, lists), np.int64
    )


def _window_entropy(
    tokens: np.ndarray, n_tokens: np.ndarray, vocabulary_size: int
) -> np.ndarray:
    """Compute each text's mean normalized entropy over windows whose sizes differ by at most one token."""
    n_windows = -(-n_tokens // ENTROPY_WINDOW)
    window_index = ragged_range(np.zeros_like(n_windows), n_windows)
    sizes = (np.repeat(n_tokens, n_windows) + window_index) // np.repeat(
        n_windows, n_windows
    )
    key_type = np.min_scalar_type((len(sizes) + 1) * vocabulary_size)
    window_offsets = np.repeat(
        (np.arange(len(sizes)) * vocabulary_size).astype(key_type), sizes
    )
    keys, counts = unique_counts(window_offsets + tokens.astype(key_type))
    keys = keys[counts > 1]
    counts = counts[counts > 1]
    repetition = np.bincount(
        (keys // vocabulary_size).astype(np.intp), counts * np.log2(counts), len(sizes)
    )
    entropy = 1 - repetition / np.maximum(sizes * np.log2(sizes), 1)
    return segment_sums(entropy, n_windows) / np.maximum(n_windows, 1)


@cache
def _script_by_code_point() -> np.ndarray:
    table = np.zeros(CODE_POINTS, np.uint8)
    for script_id, pattern in enumerate(
        [r"\p{L}", *(rf"\p{{Script={name}}}" for name in _NAMED_SCRIPTS)], start=1
    ):
        table[code_points_of_class(pattern)] = script_id
    return table


def _dominant_scripts(
    words: Words, vocabulary: list[str], word_lengths: np.ndarray
) -> list[str]:
    """Return each text's top script by total word length. Mixed-script words use their last script in ``SCRIPTS``."""
    char_scripts = _script_by_code_point()[to_code_points(" ".join([*vocabulary, " "]))]
    word_scripts = np.maximum.reduceat(
        char_scripts, np.cumsum(word_lengths + 1) - word_lengths - 1
    )
    bins = words.text_index * len(SCRIPTS) + word_scripts[words.ids]
    char_counts = np.bincount(
        bins,
        (word_lengths * (word_scripts > 0))[words.ids],
        len(words.counts) * len(SCRIPTS),
    )
    return [
        SCRIPTS[script_id]
        for script_id in char_counts.reshape(-1, len(SCRIPTS)).argmax(axis=1)
    ]
