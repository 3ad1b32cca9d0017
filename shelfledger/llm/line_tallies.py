"""Letter counts that rule out most unrelated short lines before their texts are fetched, in SQL functions only.

Replacing a character changes the counts of a line by two in all, and adding or deleting one changes them by one.
Each count is held in a byte of which one bit flips with every step, so two tallies never differ in more bits than
their counts do. No similar pair is ruled out, whichever letters are counted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    lower,
    octet_length,
    replace,
    shiftleft,
    split,
    substring,
    when,
)

from shelfledger.llm.line_text import bitwise_or_all, has_words

COLUMNS = ("tally_0", "tally_1", "tally_2")
_LETTERS_PER_COLUMN = 8

# From this length on, unrelated lines have nearly the same share of each letter. They get no tallies.
LONG_LINE = 256

# The letters are chosen from the beginnings of texts that hold about so many lines.
_SAMPLED_LINES = 20_000
_SAMPLED_CHARACTERS = 500


def common_letters(texts: DataFrame, lines: int) -> list[str]:
    """The characters that are most worth counting in a column ``text`` with so many lines."""
    sample = texts.select("text").sample(
        _SAMPLED_LINES / max(lines, _SAMPLED_LINES), seed=0
    )
    beginning = lower(substring("text", 1, _SAMPLED_CHARACTERS))
    counts = (
        sample.select(explode(split(beginning, "")).alias("letter"))
        .groupBy("letter")
        .count()
    )
    letters = counts.filter(has_words("letter") | (col("letter") == " ")).orderBy(
        desc("count"), "letter"
    )
    return [letter for letter, _ in letters.take(len(COLUMNS) * _LETTERS_PER_COLUMN)]


def with_tallies(forms: DataFrame, letters: Sequence[str]) -> DataFrame:
    """Add the tallies of these letters to lines with a ``form`` and a ``length``."""

    def tally(some: Sequence[str]) -> Column:
        codes = (
            shiftleft(_encode_letter_count(letter), 8 * place)
            for place, letter in enumerate(some)
        )
        return when(col("length") < LONG_LINE, bitwise_or_all(codes))

    return forms.withColumns(
        {name: tally(letters[at :: len(COLUMNS)]) for at, name in enumerate(COLUMNS)}
    )


def _encode_letter_count(letter: str) -> Column:
    """The count of a letter as a byte that fills with ones in eight steps, and with zeros in the next eight."""
    size = octet_length("form") - octet_length(replace("form", lit(letter)))
    step = (
        call_function("div", size, lit(len(letter.encode()))).bitwiseAND(15).cast("int")
    )
    return call_function("shiftright", lit(0xFF00).cast("bigint"), step).bitwiseAND(
        0xFF
    )


def within_edit_budget(edits: Column) -> Column:
    """Whether so many edits can give the line ``one`` the tallies and the length of ``other``."""
    flips = (
        bit_count(col(f"one.{name}").bitwiseXOR(col(f"other.{name}"))).cast("double")
        for name in COLUMNS
    )
    growth = F.abs(col("one.length").cast("double") - col("other.length"))
    return coalesce(sum(flips, growth) <= 2 * floor(edits), lit(True))
