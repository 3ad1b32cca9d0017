"""Detection and quarantine of unparseable strings that cleaning would silently convert to null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, struct, to_json, when

from shelfledger.functions.money import or_zero
from shelfledger.functions.names import quoted
from shelfledger.functions.parsing import TEXT
from shelfledger.operators.columns import snake_case_columns, union_by_name
from shelfledger.sources.extracts import EXTRACTS, Extract, Field
from shelfledger.sources.stores import TableSource, TableStore, write_and_reload_table

QUARANTINE_TABLE = "bad_values"

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def _parsed_fields(df: DataFrame, extract: Extract) -> list[Field]:
    stored_types = dict(df.dtypes)
    return [
        field
        for field in extract.fields
        if field.kind is not TEXT and stored_types[field.name] == "string"
    ]


def find_bad_values(df: DataFrame, extract: Extract) -> DataFrame:
    """Return one row per unparseable value, with its table name, column name and source row as JSON."""
    raw_cols = {field.name: F.col(field.name) for field in _parsed_fields(df, extract)}
    bad_value_cols = {
        name: when(extract.kinds[name].parse(col).isNull(), col)
        for name, col in raw_cols.items()
    }
    invalid_rows = df.filter(coalesce(*bad_value_cols.values()).isNotNull()).select(
        lit(extract.raw_name).alias("table_name"),
        to_json(struct(*map(quoted, df.columns)), _JSON_OPTIONS).alias("raw_row"),
        *(col.alias(name) for name, col in bad_value_cols.items()),
    )
    unpivoted = invalid_rows.unpivot(
        ["table_name", "raw_row"], list(bad_value_cols), "column_name", "bad_value"
    )
    return unpivoted.filter("bad_value IS NOT NULL").select(
        "table_name", "column_name", "bad_value", "raw_row"
    )


def _count_non_null_values(df: DataFrame, extract: Extract) -> DataFrame:
    column_names = [field.name for field in _parsed_fields(df, extract)]
    counts = df.agg(
        lit(extract.raw_name).alias("table_name"),
        count("*").alias("rows"),
        *(count(name).alias(name) for name in column_names),
    )
    return counts.unpivot(["table_name", "rows"], column_names, "column_name", "filled")


def validate_types(bronze: TableSource, store: TableStore) -> DataFrame:
    """Quarantine unparseable values from all six extracts and count null, parsed and bad values per column.

    Values are parsed only to build the quarantine table. The report is derived from that table and simple counts.
    """
    all_tables = [
        (snake_case_columns(bronze.read(name)), extract)
        for name, extract in EXTRACTS.items()
    ]
    tables = [
        (df, extract) for df, extract in all_tables if _parsed_fields(df, extract)
    ]
    quarantine = write_and_reload_table(
        store,
        QUARANTINE_TABLE,
        union_by_name(find_bad_values(*table) for table in tables),
    )
    bad_value_counts = quarantine.groupBy("table_name", "column_name", "bad_value").agg(
        count("*").alias("bad")
    )

    bad_count = or_zero(F.sum("bad"))
    frequency_sort_key = when(
        F.col("bad").isNotNull(), struct(-F.col("bad"), "bad_value")
    )
    by_column = union_by_name(
        [bad_value_counts, *(_count_non_null_values(*table) for table in tables)]
    ).groupBy("table_name", "column_name")
    return by_column.agg(
        (F.sum("rows") - F.sum("filled")).alias("null_count"),
        (F.sum("filled") - bad_count).alias("parsed_count"),
        bad_count.alias("bad_count"),
        F.min(frequency_sort_key)["bad_value"].alias("top_bad_value"),
    )
