"""Ruling out masses of chance matches by the pieces that they have in common, in SQL functions only.

The longer line of a pair is cut into pieces. An edit spoils at most one of them, and each of the others lies in the
shorter line, near its own place. This is the bound of :func:`line_text.lacks_pieces` in a form that suits many pairs:
with a row for each piece it runs as compiled code, and with a byte for each character a place is found at once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    contains,
    count,
    decode,
    encode,
    explode,
    floor,
    greatest,
    inline,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    shiftright,
    struct,
    substring,
    when,
)

from shelfledger.llm.line_text import max_edit_distance, get_chunk_length

# In this character set each byte is a character, so a pattern can match all bytes of a UTF-8 character but its last.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"
_LEADING_BYTES = r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])"

# Beyond so many allowed edits, aligning the words of two lines is quicker than this search.
_MANY_EDITS = 500


def byte_code(form: str) -> Column:
    """One byte for each character of the named column. Characters that share one only make lines more alike."""
    encoded = col(form).cast("binary")
    shortened = encode(
        regexp_replace(decode(encoded, _SINGLE_BYTE_CHARSET), _LEADING_BYTES, ""),
        _SINGLE_BYTE_CHARSET,
    )
    return when(octet_length(form) > F.length(form), shortened).otherwise(encoded)


def filter_by_overlap(
    pairs: DataFrame, one: str, other: str, min_similarity: float
) -> DataFrame:
    """The other columns of the rows whose two byte codes may be those of similar lines. No similar pair is lost.

    These columns have to tell the rows apart. Very long lines always pass, since the search is quadratic in length.
    """
    others = pairs.drop(one, other).columns
    is_longer = F.length(one) >= F.length(other)
    length = greatest(F.length(one), F.length(other))
    growth = F.abs(F.length(one) - F.length(other))
    allowed = max_edit_distance(length, min_similarity)
    piece = get_chunk_length(min_similarity)
    needed = floor(length / piece) - allowed
    is_sifted = (needed > 0) & (allowed <= _MANY_EDITS)
    measures = {
        "_longer": when(is_longer, col(one)).otherwise(col(other)),
        "_shorter": when(is_longer, col(other)).otherwise(col(one)),
        "_lead": shiftright(allowed + growth, 1),
        "_reach": allowed + piece,
        # A pair that is not sifted has one empty piece, which is always found.
        "_piece": when(is_sifted, piece).otherwise(0),
        "_last": when(is_sifted, length - piece + 1).otherwise(1),
        "_needed": when(is_sifted, needed).otherwise(0),
    }
    # Through a generator, the lines are measured once for the pair, and not again for each piece.
    measured = pairs.select(
        *others,
        inline(array(struct(*(value.alias(n) for n, value in measures.items()))))
    )
    pieces = measured.withColumn("_at", explode(sequence(lit(1), "_last", lit(piece))))
    near = substring(
        "_shorter", greatest(col("_at") - col("_lead"), lit(1)), col("_reach")
    )
    shared = pieces.filter(
        contains(near, substring("_longer", col("_at"), col("_piece")))
    )
    counted = shared.groupBy(*others, "_needed").agg(count("*").alias("_shared"))
    return counted.filter("_shared >= _needed").select(*others)
