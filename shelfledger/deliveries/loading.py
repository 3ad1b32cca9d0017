"""Load delivered files into a typed table, quarantining rejected files and malformed lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    struct,
    transform,
    when,
)

from shelfledger.deliveries.inspection import (
    OK,
    accepted_files,
    data_lines,
    with_status,
)
from shelfledger.functions.csv_text import field_value
from shelfledger.operators.columns import convert_columns, filter_without_pushdown
from shelfledger.parallel import parallel_map
from shelfledger.sources.extracts import Extract
from shelfledger.sources.stores import TableStore


def filter_files_for_extract(files_df: DataFrame, extract: Extract) -> DataFrame:
    """Return the delivered files that belong to the extract's feed."""
    return files_df.filter(col("feed") == extract.name)


def delivery_version() -> Column:
    """Return the sort key that identifies the latest delivery, or null for a rejected file. Requires ``status``."""
    return when(col("status") == OK, struct("loaded_at", "file_id"))


def parse_typed_rows(
    files_df: DataFrame, extract: Extract, *file_columns: str
) -> DataFrame:
    """Parse each valid line into a typed row. Columns are resolved by name, and unparseable values become null."""
    return convert_columns(
        _parse_text_rows(files_df, extract, *file_columns), extract.kinds
    )


def parse_raw_rows(files_df: DataFrame, extract: Extract) -> DataFrame:
    """Parse valid lines into the extract's raw table schema, leaving its string columns unconverted."""
    non_string_types = {
        field.name: field.kind for field in extract.fields if field.raw_type != "string"
    }
    return convert_columns(
        _parse_text_rows(files_df, extract, "loaded_at"), non_string_types
    ).select(*extract.raw_types)


def _parse_text_rows(
    files_df: DataFrame, extract: Extract, *file_columns: str
) -> DataFrame:
    positions = array(
        *(
            array_position("column_names", name).cast("int") - 1
            for name in extract.required
        )
    )
    valid_df = filter_without_pushdown(
        data_lines(accepted_files(files_df).withColumn("places", positions)), "is_good"
    )
    values_df = valid_df.withColumn(
        "texts", transform("places", lambda pos: field_value(get("fields", pos)))
    )
    value_columns = [
        get("texts", index).alias(name) for index, name in enumerate(extract.required)
    ]
    return values_df.select("file_id", *file_columns, "line_no", *value_columns)


def rejected_files(files_df: DataFrame) -> DataFrame:
    """Return the files that fail validation, with their status and missing columns."""
    rejected_df = filter_without_pushdown(with_status(files_df), col("status") != OK)
    return rejected_df.select("file_id", "file_name", "loaded_at", "status", "missing")


def bad_lines(files_df: DataFrame) -> DataFrame:
    """Return the line number and text of each malformed line in the accepted files."""
    malformed_df = filter_without_pushdown(
        data_lines(accepted_files(files_df)), "NOT is_good"
    )
    return malformed_df.select("file_id", "file_name", "line_no", "line")


def load_deliveries(
    files_df: DataFrame, extract: Extract, store: TableStore
) -> DataFrame:
    """Write a feed's typed rows to a table named after the extract and return the reloaded table.

    Invalid input is quarantined in the tables ``<name>_rejected_files`` and ``<name>_bad_lines``.
    """
    feed_files_df = filter_files_for_extract(files_df, extract)
    tables = {
        extract.name: parse_typed_rows(feed_files_df, extract),
        f"{extract.name}_rejected_files": rejected_files(feed_files_df),
        f"{extract.name}_bad_lines": bad_lines(feed_files_df),
    }
    parallel_map(store.spark, lambda name: store.write(name, tables[name]), tables)
    return store.read(extract.name)
