"""Public tokenizer vocabularies. Each file is read and broadcast once, and each worker caches its tokenizer."""

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-tokenization always splits between a non-whitespace character and a following space or line feed.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)[ \n]")
_SEGMENT_CHARS = 16_384


def broadcast_vocabulary(
    spark: SparkSession, name: str, folder: str | None = None
) -> Broadcast:
    """Broadcast the bytes of a vocabulary file, a few megabytes at most. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return spark.sparkContext.broadcast(
        Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name).read_bytes()
    )


def _byte_level_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "byte level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@lru_cache(maxsize=1)
def ranked_bytes_tokenizer(rank_file: bytes) -> tiktoken.Encoding:
    """Load a byte-level BPE tokenizer from the contents of a ``.tiktoken`` file."""
    entries = map(bytes.split, rank_file.splitlines())
    return _byte_level_encoding(
        {base64.b64decode(token): int(rank) for token, rank in entries}
    )


@lru_cache(maxsize=1)
def piece_tokenizer(model_file: bytes) -> sentencepiece.SentencePieceProcessor:
    """Load a SentencePiece tokenizer from the contents of a ``.model`` file."""
    return sentencepiece.SentencePieceProcessor(model_proto=model_file)


class JsonTokenizer:
    """Produces the same token ids as the ``tokenizers`` library for a ``.json`` file, without adding special tokens.

    Plain byte-level BPE with ids in merge order takes a fast path through ``tiktoken``, which is seven times
    as fast. Encoding falls back to ``tokenizers`` for other tokenizer types, texts containing an added token,
    and very long unbroken runs, on which the ``tiktoken`` regex engine can fail.
    """

    def __init__(self, json_file: bytes):
        self._json_file = json_file
        config = json.loads(json_file)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._fast = (
            _byte_level_encoding(self._ranks(config))
            if _is_plain_byte_level(config)
            else None
        )

    def _ranks(self, config: dict) -> dict[bytes, int]:
        # Printable bytes other than space map to themselves; the rest map to code points starting at U+0100.
        remapped_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        unicode_to_byte = {
            0x100 + index: byte for index, byte in enumerate(remapped_bytes)
        }
        entries = (
            entry
            for entry in config["model"]["vocab"].items()
            if entry[0] not in self._added_tokens
        )
        return {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in entries
        }

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._json_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text as an array of uint32 token ids."""
        if self._fast is None or any(token in text for token in self._added_tokens):
            return self._encode_generally(text)
        return np.concatenate(
            [np.empty(0, np.uint32), *map(self._encode_segment, _split_segments(text))]
        )

    def _encode_segment(self, segment: str) -> np.ndarray:
        if len(segment) > 2 * _SEGMENT_CHARS:
            return self._encode_generally(segment)
        return np.array(self._fast.encode_ordinary(segment), np.uint32)

    def _encode_generally(self, text: str) -> np.ndarray:
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


@lru_cache(maxsize=1)
def json_tokenizer(json_file: bytes) -> JsonTokenizer:
    """Load a tokenizer from the contents of a ``.json`` file."""
    return JsonTokenizer(json_file)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
    ):
        return False
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == list(range(256, 256 + len(merged_ids)))


def _split_segments(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        boundary = _SAFE_SPLIT_PATTERN.search(text, start + _SEGMENT_CHARS)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end
