"""The normal form of a line, its SimHash, and the edit similarity of two lines, in SQL functions only."""

import string
from collections.abc import Callable, Iterable
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_remove,
    call_function,
    coalesce,
    col,
    concat_ws,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    least,
    left,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    right,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from shelfledger.llm.pigeonhole import BITS

# Kana and Han characters. They are written without spaces, so each counts as a word.
_CJK_CHARACTER = r"[぀-ヿ㐀-鿿]"
_WORD_CHARACTER = r"[a-z\p{L}\p{M}\p{N}]"

# Words with the spaces between them. Characters that are listed one by one are matched fastest, by a table.
_PHRASE = f"(?:[{string.ascii_lowercase}{string.digits} ]+|{_WORD_CHARACTER})++"

# A number is a word that begins with one of 0 to 9, and so sorts before the character that follows these.
_AFTER_DIGITS = ":"

# Numbers that take up no more than this share of a line are incidental to it.
_INCIDENTAL_NUMBER_SHARE = 0.15

# Widths of counters that fill 63 bits. Narrow ones need fewer passes over a line, but hold fewer words.
_NARROW_COUNTER_BITS = (7, 9, 21)
_AGG_COUNTER_BITS = 9

# The steps of a binary search that can reach any length.
_BINARY_SEARCH_STEPS = [1 << bit for bit in reversed(range(31))]

# How many words ahead the quick alignment looks for the next match.
_LOOKAHEAD = 4

# Up to so many allowed edits, the distance of near copies is quicker than their alignment.
_LOW_EDIT_THRESHOLD = 10

# Up to so many, the distance of unrelated lines is quicker than the search for missing pieces.
_HIGH_EDIT_THRESHOLD = 60

# Pieces are so long that the allowed edits can spoil at most this share of them. So many are sought together.
_MAX_EDITED_CHUNK_RATIO = 0.8
_MAX_CHUNK_LENGTH = 12
_CHUNKS_PER_SEGMENT = 16


def has_words(line: Column | str) -> Column:
    """Whether a text holds a letter, mark or digit."""
    return regexp_like(line, lit(_WORD_CHARACTER))


def normalize_words(line: str, fold_digits: bool) -> Column:
    """The runs of letters and digits in the named column, in lower case. Their text is the line's normal form."""
    text = col(line)
    # Only a line with characters of several bytes is searched for the unspaced ones.
    is_wide = octet_length(text) > F.length(text)
    text = lower(
        when(is_wide, regexp_replace(text, _CJK_CHARACTER, " $0 ")).otherwise(text)
    )
    if fold_digits:
        text = regexp_replace(text, r"\p{Nd}+", "0")
    phrases = regexp_extract_all(text, lit(_PHRASE), 0)
    return array_remove(split(array_join(phrases, " "), " "), "")


def word_hashes(words: Column | str) -> Column:
    """The features of a line: each distinct word once, so that common words do not make all long lines alike.

    Incidental numbers are left out, so even a short notice keeps its fingerprint when its year or counter changes.
    Where numbers carry the line, as in a table, they count, which keeps its rows out of each other's buckets.
    """
    numbers = F.filter(words, lambda word: word < _AFTER_DIGITS)
    are_incidental = (
        F.length(concat_ws("", numbers))
        <= F.length(concat_ws(" ", words)) * _INCIDENTAL_NUMBER_SHARE
    )
    has_numbers = array_min(words) < _AFTER_DIGITS
    without_numbers = when(
        has_numbers & are_incidental, F.filter(words, lambda word: word > _AFTER_DIGITS)
    )
    return array_distinct(
        transform(coalesce(without_numbers, words), lambda word: xxhash64(word))
    )


def simhash(hashes: str) -> Column:
    """The lower 63 bits that are set in over half of the hashes in the named column."""
    narrow = (
        when(size(hashes) < 1 << width, _majority_bits(hashes, width))
        for width in _NARROW_COUNTER_BITS
    )
    return coalesce(*narrow, _majority_bits(hashes, BITS))


def with_simhash(lines: DataFrame, hashes: str) -> DataFrame:
    """Replace the named column by its :func:`simhash` as ``fingerprint``. The others have to tell the rows apart.

    This suits many lines: an aggregate runs as compiled code, while a fold over an array is interpreted.
    A line's counters are complete before the shuffle, so it sends one row. Lines too long for them are folded.
    """
    width = _AGG_COUNTER_BITS
    others = lines.drop(hashes).columns
    fits = size(hashes) < 1 << width
    parted = lines.withColumns(
        {"_folded": when(~fits, simhash(hashes)), hashes: when(fits, col(hashes))}
    )
    single = parted.select(*others, "_folded", explode_outer(hashes).alias("hash"))
    start = _counter_init_sql("count(*)", width)
    bits = (
        _majority_bits_sql(
            f"{start} + sum({_bit_votes_sql(shift, width)})", shift, width
        )
        for shift in range(width)
    )
    summed = single.groupBy(*others, "_folded").agg(
        expr(" | ".join(bits)).alias("_summed")
    )
    return summed.select(*others, coalesce("_folded", "_summed").alias("fingerprint"))


def _majority_bits(hashes: str, width: int) -> Column:
    """Count every ``width``-th bit at once, in counters that lie side by side in a bigint.

    Each counter starts so far below its top bit that it reaches that bit with a majority.
    """
    start = _counter_init_sql(f"size({hashes})", width)
    counters = f"aggregate({hashes}, {start}, (counters, hash) -> counters + {_bit_votes_sql('shift', width)})"
    decided = _majority_bits_sql(counters, "shift", width)
    return expr(
        f"aggregate(sequence(0, {width - 1}), 0L, (bits, shift) -> bits | {decided})"
    )


def _lane_mask_sql(width: int) -> str:
    return f"{sum(1 << bit for bit in range(0, BITS, width))}L"


def _counter_init_sql(count: str, width: int) -> str:
    return f"({(1 << width - 1) - 1}L - {count} DIV 2) * {_lane_mask_sql(width)}"


def _bit_votes_sql(shift: int | str, width: int) -> str:
    return f"(shiftright(hash, {shift}) & {_lane_mask_sql(width)})"


def _majority_bits_sql(counters: str, shift: int | str, width: int) -> str:
    return f"shiftleft(shiftright({counters}, {width - 1}) & {_lane_mask_sql(width)}, {shift})"


def bitwise_or_all(values: Iterable[Column]) -> Column:
    """The bits that are set in any of the values, as a bigint."""
    return reduce(
        lambda bits, value: bits.bitwiseOR(value), values, lit(0).cast("bigint")
    )


def edit_budget(length: Column, min_similarity: float) -> Column:
    """:func:`allowed_edits` before it is rounded down."""
    return length * (1 - min_similarity) + 1e-9


def max_edit_distance(length: Column, min_similarity: float) -> Column:
    """The greatest edit distance of two similar lines, the longer of which has this length."""
    return floor(edit_budget(length, min_similarity)).cast("int")


def get_chunk_length(min_similarity: float) -> int:
    """The length of the pieces that a line is cut into, to count those that another one has too."""
    return max(
        1,
        int(
            _MAX_EDITED_CHUNK_RATIO
            / max(1 - min_similarity, _MAX_EDITED_CHUNK_RATIO / _MAX_CHUNK_LENGTH)
        ),
    )


def lacks_pieces(
    one: str, other: str, allowed: Column, min_similarity: float
) -> Column:
    """Whether ``other`` lacks more of the consecutive pieces of ``one`` than the allowed edits can spoil.

    An edit spoils at most one piece. Any other is still there, moved by no more than the edits and the lengths allow.
    """
    piece = get_chunk_length(min_similarity)
    stretch = piece * _CHUNKS_PER_SEGMENT

    def with_lacking(count: Column, texts: Column) -> Column:
        pieces = (
            substring(texts["own"], at + 1, piece) for at in range(0, stretch, piece)
        )
        return sum(
            ((~texts["near"].contains(text)).cast("double") for text in pieces), count
        )

    def in_line(_: Column, lead: Column) -> Column:
        def with_stretch(count: Column, start: Column) -> Column:
            near = substring(
                other, greatest(start - lead, lit(1)), allowed + stretch
            ).alias("near")
            texts = struct(substring(one, start, stretch).alias("own"), near)
            return when(count > allowed, count).otherwise(
                aggregate(array(texts), count, with_lacking)
            )

        starts = sequence(lit(1), greatest(F.length(one), lit(1)), lit(stretch))
        return aggregate(starts, lit(0.0), with_stretch)

    # A fold over a single value works that value out once.
    leads = array(shiftright(allowed + F.length(one) - F.length(other), 1))
    return aggregate(leads, lit(0.0), in_line) > allowed


def filter_similar_pairs(
    pairs: DataFrame, one: str, other: str, min_similarity: float
) -> DataFrame:
    """The rows whose two normal forms have at least this similarity: 1 - edit distance / the greater length.

    The distance takes time quadratic in the length. What both begin and end with adds nothing to it, and is cut off.
    Then a linear bound is tried: the words of both are matched greedily in order, and deleting all others from both
    makes them equal. That settles most near copies, and :func:`lacks_pieces` settles most unrelated lines.
    """
    steps = _trim_common_affixes(one, other, min_similarity)
    for name, value in steps.items():
        # Through a generator, a value is worked out once for the row, and not again for each piece.
        pairs = pairs.withColumn(name, explode(array(value)))
    return pairs.filter(_is_similar("_one", "_other", min_similarity)).drop(*steps)


@cache
def _trim_common_affixes(
    one: str, other: str, min_similarity: float
) -> dict[str, Column]:
    """The columns that lead to the ``_allowed`` edits, and to ``_one`` and ``_other`` without their common ends."""
    head = col("_head")
    tail = col("_tail")
    shorter = col("_shorter")

    def common(end: Callable[[str, Column], Column], most: Column) -> Column:
        def extended(count: Column, step: Column) -> Column:
            more = count + step
            return when(
                (more <= most) & (end(one, more) == end(other, more)), more
            ).otherwise(count)

        return aggregate(lit(_BINARY_SEARCH_STEPS), lit(0), extended)

    return {
        "_allowed": max_edit_distance(
            greatest(F.length(one), F.length(other)), min_similarity
        ),
        "_shorter": least(F.length(one), F.length(other)),
        "_head": common(left, shorter),
        "_tail": common(right, shorter - head),
        "_one": substring(one, head + 1, F.length(one) - head - tail),
        "_other": substring(other, head + 1, F.length(other) - head - tail),
    }


@cache
def _is_similar(one: str, other: str, min_similarity: float) -> Column:
    """Built once, since it takes hundreds of calls into the JVM and every pass needs it again."""
    allowed = col("_allowed")
    return (
        when(greatest(F.length(one), F.length(other)) <= allowed, True)
        .when(
            (allowed > _LOW_EDIT_THRESHOLD)
            & (_unmatched_characters(one, other) <= allowed),
            True,
        )
        .when(
            (allowed > _HIGH_EDIT_THRESHOLD)
            & lacks_pieces(one, other, allowed, min_similarity),
            False,
        )
        .otherwise(call_function("levenshtein", col(one), col(other), allowed) >= 0)
    )


def _unmatched_characters(one: str, other: str) -> Column:
    """What is left of both lines when their words are matched greedily in order."""

    def matched(_: Column, others: Column) -> Column:
        def aligned(state: Column, word: Column) -> Column:
            # A slice would copy all the other words first.
            coming = array(
                *(get(others, state["next"] + step) for step in range(_LOOKAHEAD))
            )
            ahead = array_position(coming, word).cast("int")
            length = state["matched"] + when(ahead > 0, F.length(word) + 1).otherwise(0)
            return struct(
                (state["next"] + ahead).alias("next"), length.alias("matched")
            )

        start = struct(lit(0).alias("next"), lit(0).alias("matched"))
        return aggregate(split(one, " "), start, aligned)["matched"]

    return (
        F.length(one)
        + F.length(other)
        + 2
        - 2 * aggregate(array(split(other, " ")), lit(0), matched)
    )
