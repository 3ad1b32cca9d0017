"""Strict parsers for string values in the extracts. Invalid input returns null and never raises.

Spark's casts alone are too permissive: they accept ``NaN`` and ``12d`` as doubles and ``2024`` as a
date. Each parser therefore validates the format first, which also makes the result
independent of the session's ANSI and date parser settings.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    octet_length,
    substring,
    substring_index,
    when,
)

_WHOLE_NUMBER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_NUMBER = r"\A *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_MONTH_FIRST_UNPADDED = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def parse_count(text: Column) -> Column:
    """Parse a 32-bit integer, allowing a sign and surrounding spaces."""
    return when(text.rlike(_WHOLE_NUMBER), text.try_cast("int"))


def parse_id(text: Column) -> Column:
    """Parse a 64-bit integer, allowing a sign and surrounding spaces."""
    return when(text.rlike(_WHOLE_NUMBER), text.try_cast("bigint"))


def parse_amount(text: Column) -> Column:
    """Parse a finite decimal number as a double, allowing a sign, an exponent and surrounding spaces."""
    return when(text.rlike(_DECIMAL_NUMBER), finite(text.try_cast("double")))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format.

    This runs on every sales row, where a regex would cost three times as much as the cast. The cast
    validates the digits, but also accepts shorter formats, year 0 and a trailing time component.
    """
    matches_format = (
        _has_separators(text, "-", 5, 8)
        & (text >= "0001")
        & substring(text, 10, 1).between("0", "9")
    )
    return when(matches_format, text.try_cast("date"))


def parse_us_date(text: Column) -> Column:
    """Parse a valid date in strict ``MM/dd/yyyy`` format, using the same approach as :func:`parse_iso_date`."""
    month = substring(text, 1, 2)
    day = substring(text, 4, 2)
    year = substring(text, 7, 4)
    matches_format = (
        _has_separators(text, "/", 3, 6)
        & (year >= "0001")
        & substring(text, 5, 1).between("0", "9")
    )
    return when(matches_format, concat_ws("-", year, month, day).try_cast("date"))


def parse_till_date(text: Column) -> Column:
    """Parse a valid date in either point-of-sale format: ``yyyy-MM-dd`` or ``M/d/yyyy``."""
    month = substring_index(text, "/", 1)
    year = substring_index(text, "/", -1)
    day = substring_index(substring_index(text, "/", 2), "/", -1)
    us_date = when(
        text.rlike(_MONTH_FIRST_UNPADDED),
        concat_ws("-", year, month, day).try_cast("date"),
    )
    return coalesce(parse_iso_date(text), us_date)


def _has_separators(
    text: Column, separator: str, first_pos: int, second_pos: int
) -> Column:
    """Check that the text is ten bytes long and has the separator at both 1-based positions."""
    separators_match = (substring(text, first_pos, 1) == separator) & (
        substring(text, second_pos, 1) == separator
    )
    return (octet_length(text) == 10) & separators_match


@dataclass(frozen=True)
class ValueType:
    """A logical type in the extracts, defined by its target Spark type and its string parser."""

    data_type: str
    parse: Callable[[Column], Column]

    def convert(self, value: Column, source_type: str) -> Column:
        """Convert a value to the target type, whether it was stored as a string or with a declared or inferred type."""
        if source_type == self.data_type:
            return finite(value) if source_type == "double" else value
        if self.data_type in ("int", "bigint") and source_type.startswith(
            ("double", "float", "decimal")
        ):
            # A single fractional value makes schema inference widen an entire integer column.
            return when(value % 1 == 0, value.try_cast(self.data_type))
        if self.data_type == "date" and source_type.startswith("timestamp"):
            return value.cast("date")
        return self.parse(value.cast("string"))


TEXT = ValueType("string", lambda text: text)
ID = ValueType("bigint", parse_id)
COUNT = ValueType("int", parse_count)
AMOUNT = ValueType("double", parse_amount)
ISO_DATE = ValueType("date", parse_iso_date)
US_DATE = ValueType("date", parse_us_date)
POS_DATE = ValueType("date", parse_till_date)
