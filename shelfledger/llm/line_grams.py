"""Character n-grams that similar lines have in common, in SQL functions only.

k edits leave at least L - k of a line's L characters in at most k + 1 unbroken runs, and the other line holds
these runs too. So n follows from the length and the least similarity: it is as long as the longest run is all
but sure to be. Longer n-grams bring fewer unrelated lines together.

A long n-gram need not have a row of its own. Of the w overlapping pieces of n - w + 1 characters in it, the one
that hashes lowest is its anchor. Equal n-grams have equal anchors, and about (w + 1) / 2 neighbours share one. So
lines meet by their anchors, and the characters around these show whether they have a whole n-gram in common.
See Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
"""

import math
from collections.abc import Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    encode,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    substring,
    when,
    xxhash64,
)

from shelfledger.llm.line_text import bitwise_or_all

# Lines from one of these lengths to the next get one n. The last n also serves all longer lines.
_LENGTH_STEPS = (1, 4, 8, 16, 28, 44, 68, 104, 160, 256, 400, 640, 1024, 1100)
_MAX_NGRAM_SIZE = 32

# Longer lines and words than these may hold an n-gram very many times.
_PLAIN_LINE_LENGTH = 2000
_PLAIN_WORD_LENGTH = 16

# The least n-grams of a line are chosen among about so many, which are picked by their lowest bits.
_CANDIDATE_NGRAMS = 48
_SELECTION_RANGE = 1 << 24

# An anchor is long enough to meet about so many others by chance, if a character tells so many bits.
_STRANGERS = 40
_BITS_PER_CHARACTER = 2

# Fewer n-grams than these do not repay a search of their own.
_MIN_ANCHORED_NGRAMS = 2_000_000

# The lowest bits of a piece's hash hold its place within two windows.
_POSITION_BITS = 4
_MAX_WINDOW = 1 << _POSITION_BITS - 1

# Shorter buckets are shuffled and sorted faster. Anchors that share one by accident are only compared in vain.
_BUCKET_BITS = 48


def _min_unedited_chars(length: int, min_similarity: float) -> int:
    """The characters of a line that the allowed edits leave."""
    return length - math.floor(length * (1 - min_similarity) + 1e-9)


def _run_survives(
    size: int, length: int, min_similarity: float, miss_chance: float
) -> bool:
    """Whether a run of ``size`` is left by all but ``miss_chance`` of the ways to place the allowed edits."""
    kept = _min_unedited_chars(length, min_similarity)
    edits = length - kept
    misses = sum(
        (-1) ** runs
        * math.comb(edits + 1, runs)
        * math.comb(length - runs * size, edits)
        for runs in range(kept // size + 1)
    )
    return not misses or misses / math.comb(length, edits) < miss_chance


@cache
def gram_sizes(
    min_similarity: float, miss_chance: float
) -> tuple[tuple[int, int], ...]:
    """Each n, rising, with the length from which it serves. The longer line of a pair decides."""
    starts, size = {}, _MAX_NGRAM_SIZE
    for start, end in reversed(list(zip(_LENGTH_STEPS, _LENGTH_STEPS[1:]))):
        while size and not all(
            _run_survives(size, n, min_similarity, miss_chance)
            for n in range(start, end)
        ):
            size -= 1
        starts[size] = start
    return tuple(sorted(starts.items()))


def with_ngram_sizes(
    forms: DataFrame, min_similarity: float, miss_chance: float
) -> DataFrame:
    """Each line once for each n-gram ``size`` that it, or a longer line similar to it, is searched by."""
    sizes = [size for size, _ in gram_sizes(min_similarity, miss_chance)]
    needed = [
        when(uses_ngram_sizes([size], min_similarity, miss_chance), size)
        for size in sizes
    ]
    return forms.withColumn("size", explode(array(*needed))).filter("size IS NOT NULL")


def uses_ngram_sizes(
    sizes: Sequence[int], min_similarity: float, miss_chance: float
) -> Column:
    """Whether a line of this ``length`` is searched by any n from the least to the greatest of ``sizes``."""
    starts = dict(gram_sizes(min_similarity, miss_chance))
    length = col("length")
    long_enough = length >= _min_unedited_chars(starts[min(sizes)], min_similarity)
    later = [start for size, start in starts.items() if size > max(sizes)]
    return long_enough & (length < min(later)) if later else long_enough


def minhash_buckets(sized: DataFrame, count: int) -> DataFrame:
    """Replace ``form`` and ``size`` by ``count`` values of ``bucket``, each from two n-grams that hash lowest."""
    others = sized.drop("form", "size").columns
    lot = col("bucket").bitwiseAND(_SELECTION_RANGE - 1).cast("double")
    contends = lot * col("length") < _CANDIDATE_NGRAMS * _SELECTION_RANGE
    least = [
        xxhash64(*(F.min(xxhash64("bucket", lit(2 * at + half))) for half in (0, 1)))
        for at in range(count)
    ]
    lines = (
        _grams(sized)
        .filter(contends)
        .groupBy(*others, "size")
        .agg(array(*least).alias("least"))
    )
    return lines.select(*others, explode("least").alias("bucket"))


def window_for(size: int, grams: int) -> int:
    """Among how many pieces an anchor is best chosen, for so many n-grams. It decides the work, not the links."""
    if grams < _MIN_ANCHORED_NGRAMS:
        return 1
    piece = max(1, round(math.log2(grams / _STRANGERS) / _BITS_PER_CHARACTER))
    return max(1, min(size - piece + 1, _MAX_WINDOW))


def anchor_buckets(
    sized: DataFrame, part: int = 0, parts: int = 1, window: int = 1
) -> DataFrame:
    """Replace ``form``, ``size`` and ``repetitive`` by each anchor that falls into one of so many parts.

    An anchor has its hash as ``bucket``, its position ``at``, a few bits of each character ``around`` it, and a
    number for those ``before`` it, from one ahead of its first n-gram. With a window of 1, it is the n-gram itself.
    A repetitive line gives a repeated one once, with nulls that stand for any position and any characters before.
    """
    columns = (
        *sized.drop("form", "size", "repetitive").columns,
        "bucket",
        *(["around"] if window > 1 else []),
    )
    in_part = pmod("bucket", lit(parts)) == part
    kinds = sized.filter("NOT repetitive"), sized.filter("repetitive")
    plain, repetitive = (
        (_extract_anchors(kind, window) if window > 1 else _grams(kind)).filter(in_part)
        for kind in kinds
    )
    if_single = (when(F.count("*") == 1, F.min(name)) for name in ("at", "before"))
    return plain.select(*columns, "at", "before").union(
        repetitive.groupBy(*columns).agg(*if_single)
    )


@cache
def share_gram(window: int) -> Column:
    """Whether the equal anchors ``one`` and ``other`` may lie at the same place of equal n-grams."""
    if window == 1:
        return lit(True)
    bits = _context_bits_per_character(window)
    difference = col("one.around").bitwiseXOR(col("other.around"))
    rest = (1 << bits * (window - 1)) - 1
    return reduce(
        or_,
        (difference.bitwiseAND(rest << bits * place) == 0 for place in range(window)),
    )


def _context_bits_per_character(window: int) -> int:
    """How many bits each character on the two sides of an anchor gets."""
    return min(8, 63 // (2 * (window - 1)))


def may_be_repetitive(words: Column | str, length: Column) -> Column:
    """Whether a line may hold an n-gram very many times."""
    return (length > _PLAIN_LINE_LENGTH) | (
        length > F.size(array_distinct(words)) * _PLAIN_WORD_LENGTH
    )


def _encode_forms(sized: DataFrame, margin: int = 0) -> DataFrame:
    """Replace ``form`` by ``_bytes``, which begin with so many characters that no normal form holds."""
    # With four bytes for every character, an n-gram is found without walking through the line.
    # Through a generator, the line is encoded once, and not again for each n-gram.
    encoded = encode(concat(lit("." * margin), "form"), "UTF-32")
    return sized.withColumn("_bytes", explode(array(encoded))).drop("form")


def _encoded_substring(encoded: str, at: Column | int, count: Column | int) -> Column:
    # Unlike products and sums, bit operations are not checked for overflow at each character.
    return substring(
        encoded, shiftleft(lit(at), 2).bitwiseOR(1), shiftleft(lit(count), 2)
    )


def _grams(sized: DataFrame) -> DataFrame:
    """The n-grams of each line of :func:`with_sizes`."""
    size, at = col("size"), col("at")
    placed = _encode_forms(sized).withColumn(
        "at", explode(sequence(lit(0), col("length") - size))
    )
    bucket = xxhash64(_encoded_substring("_bytes", at, size))
    # On four bytes this hash is one to one.
    before = when(at > 0, F.hash(_encoded_substring("_bytes", at - 1, 1)))
    return placed.withColumns({"bucket": bucket, "before": before}).drop("_bytes")


def _extract_anchors(sized: DataFrame, window: int) -> DataFrame:
    """The anchors of the n-grams of each line of :func:`with_sizes`, each once."""
    blocks = reduce(
        lambda frame, step: frame.select("*", *step),
        _block_steps(window),
        _encode_forms(sized, margin=window),
    )
    placed = blocks.filter("_lowest IS NOT NULL").select("*", *_anchor_sides(window))
    return placed.select(*sized.drop("form").columns, *_anchor_columns(window))


@cache
def _block_steps(window: int) -> list[list[Column]]:
    """The columns that lead to a row for each new ``_lowest`` piece, of the n-gram ``_step`` + 1 after ``_start``.

    A block takes ``window`` n-grams and the one before them, so a piece is hashed twice and nothing is sorted.
    Like the columns below they are built once, since they take hundreds of calls into the JVM.
    """
    size = col("size")
    start = col("_start")
    last = col("length") - col("size")
    pieces = [f"_piece_{place}" for place in range(2 * window)]

    def ranked(place: int) -> Column:
        value = xxhash64(_encoded_substring("_block", place, col("_piece")))
        return shiftleft(value, _POSITION_BITS).bitwiseOR(place).alias(pieces[place])

    def if_new(gram: int) -> Column:
        differs = col(f"_lowest_{gram}") != col(f"_lowest_{gram - 1}")
        is_new = (
            differs | (start < 0) if gram == 1 else differs & (col("_grams") >= gram)
        )
        return when(is_new, col(f"_lowest_{gram}"))

    block = _encoded_substring("_bytes", start + window, size + window)
    return [
        [explode(sequence(lit(-1), last - 1, lit(window))).alias("_start")],
        [
            block.alias("_block"),
            (size - (window - 1)).alias("_piece"),
            (last - start).alias("_grams"),
        ],
        [ranked(place) for place in range(2 * window)],
        [
            F.least(*pieces[gram : gram + window]).alias(f"_lowest_{gram}")
            for gram in range(window + 1)
        ],
        [
            posexplode(array(*map(if_new, range(1, window + 1)))).alias(
                "_step", "_lowest"
            )
        ],
    ]


@cache
def _anchor_sides(window: int) -> list[Column]:
    at = col("_start") + col("_lowest").bitwiseAND((1 << _POSITION_BITS) - 1).cast(
        "int"
    )
    left = _encoded_substring("_bytes", at, window)
    right = _encoded_substring("_bytes", at + col("size") + 1, window - 1)
    return [at.alias("at"), left.alias("_left"), right.alias("_right")]


@cache
def _anchor_columns(window: int) -> list[Column]:
    at = col("at")
    ahead = col("_start") + col("_step")
    bits = _context_bits_per_character(window)
    beside = [_encoded_substring("_left", step, 1) for step in range(1, window)]
    beside += [_encoded_substring("_right", step, 1) for step in range(window - 1)]
    codes = (xxhash64(character).bitwiseAND((1 << bits) - 1) for character in beside)
    return [
        at,
        shiftright("_lowest", _POSITION_BITS)
        .bitwiseAND((1 << _BUCKET_BITS) - 1)
        .alias("bucket"),
        when(
            ahead >= 0,
            xxhash64(_encoded_substring("_bytes", ahead + window, at - ahead)),
        ).alias("before"),
        bitwise_or_all(
            shiftleft(code, bits * place) for place, code in enumerate(codes)
        ).alias("around"),
    ]
