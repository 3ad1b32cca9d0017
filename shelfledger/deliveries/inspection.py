"""Validation and schema inference for delivered CSV files. Files are validated independently to isolate failures."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from shelfledger.functions import parsing
from shelfledger.functions.csv_text import (
    field_value,
    first_line,
    split_fields,
    split_lines,
    unquote,
)
from shelfledger.functions.money import or_zero
from shelfledger.functions.names import snake_case_text
from shelfledger.operators.columns import filter_without_pushdown, union_by_name
from shelfledger.operators.sizes import repartition_if_small
from shelfledger.sources.extracts import EXTRACTS

OK = "ok"

# Candidate non-string types for schema inference. Numeric types are ordered from narrowest to widest.
_INFERRED_TYPES = {
    "date": parsing.parse_iso_date,
    "int": parsing.parse_count,
    "bigint": parsing.parse_id,
    "double": parsing.parse_amount,
}


def with_header(files_df: DataFrame) -> DataFrame:
    """Add the ``raw_names`` and ``column_names`` arrays, which are null if the header is missing or malformed."""
    header_df = files_df.withColumn("header", first_line(col("csv_text")))
    raw_names_df = header_df.withColumn(
        "raw_names", transform(split_fields(col("header")), unquote)
    ).drop("header")
    return raw_names_df.withColumn(
        "column_names", transform("raw_names", snake_case_text)
    )


def header_columns(files_df: DataFrame) -> DataFrame:
    """Return one row per header field, with its snake-case name and a flag for name collisions within the file."""
    names = col("column_names")

    def build_field_metadata(name: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("position"),
            get("raw_names", index).alias("raw_name"),
            name.alias("column_name"),
            (array_size(array_remove(names, name)) < array_size(names) - 1).alias(
                "collides"
            ),
        )

    return with_header(files_df).select(
        "file_id", inline(transform(names, build_field_metadata))
    )


@cache
def _required_column_names() -> Column:
    """Return the required column names for a file's feed, or null if the feed is unknown."""
    return coalesce(
        *(
            when(col("feed") == feed, lit(extract.required))
            for feed, extract in EXTRACTS.items()
        )
    )


def with_status(files_df: DataFrame) -> DataFrame:
    """Add the parsed header, the ``missing`` required columns and the validation ``status``."""
    names = col("column_names")
    required = _required_column_names()
    status = (
        when(required.isNull(), "unknown_feed")
        .when(names.isNull(), "no_header")
        .when(array_distinct(names) != names, "name_collision")
        .when(array_size("missing") > 0, "missing_columns")
        .otherwise(OK)
    )
    return (
        with_header(files_df)
        .withColumn("missing", array_except(required, names))
        .withColumn("status", status)
    )


def _matches_header_length(fields: Column) -> Column:
    return array_size(fields).eqNullSafe(array_size("column_names"))


def validation_report(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its status, missing columns and counts of valid and malformed lines."""
    body = F.filter(
        split_lines(col("csv_text")), lambda line, index: (index > 0) & (line != "")
    )
    status_df = with_status(repartition_if_small(files_df, "file_id"))
    body_df = status_df.withColumn("body", when(col("missing").isNotNull(), body))
    valid_line_count = array_size(
        F.filter("body", lambda line: _matches_header_length(split_fields(line)))
    )
    return body_df.withColumn("good_lines", valid_line_count.cast("bigint")).select(
        "file_id",
        "feed",
        "status",
        nullif(array_join(sort_array("missing"), ","), lit("")).alias("missing_names"),
        "good_lines",
        (array_size("body") - col("good_lines")).alias("bad_lines"),
    )


def accepted_files(files_df: DataFrame) -> DataFrame:
    """Return the files that pass validation, with their parsed headers."""
    return filter_without_pushdown(
        with_status(repartition_if_small(files_df, "file_id")), col("status") == OK
    )


def data_lines(accepted_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`accepted_files` into one row per non-empty line after the header.

    ``line_no`` is the 1-based line number in the file. ``is_good`` is true if the line is well formed
    and has as many ``fields`` as the header.
    """
    lines_df = accepted_df.select(
        "*", posexplode(split_lines(col("csv_text"))).alias("index", "line")
    )
    numbered_df = lines_df.filter("index > 0 AND line != ''").withColumn(
        "line_no", col("index") + 1
    )
    fields_df = numbered_df.drop("csv_text", "index").withColumn(
        "fields", split_fields(col("line"))
    )
    return fields_df.withColumn("is_good", _matches_header_length(col("fields")))


def infer_schemas(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column from all valid lines of its feed."""
    accepted_df = accepted_files(files_df)
    group_keys = ["feed", "column_name"]
    header_df = accepted_df.select(
        "feed", explode("column_names").alias("column_name"), lit(1).alias("files")
    )
    valid_lines_df = filter_without_pushdown(data_lines(accepted_df), "is_good")
    fields_df = valid_lines_df.select(
        "feed", "column_names", posexplode("fields").alias("index", "field")
    )
    values_df = fields_df.withColumns(
        {"column_name": get("column_names", "index"), "text": field_value(col("field"))}
    )
    type_counts_df = values_df.groupBy(
        *group_keys, _narrowest_type(col("text")).alias("value_type")
    ).count()

    has_value = col("value_type").isNotNull()
    grouped = union_by_name([header_df, type_counts_df]).groupBy(*group_keys)
    return grouped.agg(
        _common_type(collect_set("value_type")).alias("inferred_type"),
        count("files").alias("file_count"),
        or_zero(F.sum(when(has_value, col("count")))).alias("value_count"),
        or_zero(F.sum(when(~has_value, col("count")))).alias("null_count"),
    )


def _narrowest_type(text: Column) -> Column:
    """Return the name of the narrowest type that the value parses as, or null for null input."""
    # Skip parsing where possible: numbers and dates start with a sign, point or digit, which sort from "+" to "9".
    is_plain_text = (text < "+") | (text >= ":") | text.endswith(" ")
    value_type = when(text.isNull(), None).when(is_plain_text, "string")
    for type_name, parse in _INFERRED_TYPES.items():
        value_type = value_type.when(parse(text).isNotNull(), type_name)
    return value_type.otherwise("string")


def _common_type(types: Column) -> Column:
    """Return the narrowest common supertype for an array of distinct type names."""
    common_type = when(array_size(types) == 1, get(types, 0))
    common_type = common_type.when(
        arrays_overlap(types, lit(["date", "string"])), "string"
    )
    for type_name in ("double", "bigint"):
        common_type = common_type.when(array_contains(types, type_name), type_name)
    return common_type.otherwise("string")
