"""Parse CSV content stored in a string column.

``from_csv`` requires a fixed schema and silently repairs malformed quoting. Each delivered file has
its own header and malformed lines must be detected, so this module uses regular expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    when,
)

# A field is either fully quoted, with inner quotes escaped by doubling, or contains no quotes.
# Possessive quantifiers prevent backtracking and deep recursion on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_WELL_FORMED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIRST_LINE = r"\A\uFEFF?+((?:[^\r\n]++|\r(?!\n))++)"


def split_lines(text: Column) -> Column:
    """Split file content into lines on LF or CRLF."""
    return split(text, r"\r?\n")


def first_line(text: Column) -> Column:
    """Return the first line without its byte-order mark, or null if the line is empty."""
    first_two_lines = substring_index(text, "\n", 2)
    return get(regexp_extract_all(first_two_lines, lit(_FIRST_LINE)), 0)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the line is malformed."""
    extracted_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_WELL_FORMED_LINE), extracted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape its inner quotes."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def field_value(field: Column) -> Column:
    """Return the unquoted value of a well-formed field. Empty fields, quoted or not, become null."""
    return when(~field.isin("", '""'), unquote(field))
