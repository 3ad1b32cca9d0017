"""Helpers for building small inputs and comparing results."""

import csv
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfledger import sql_definitions
from shelfledger.sources.extracts import EXTRACTS, FEEDS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

# Floating-point residuals, high-precision fractions, and barcodes mistakenly entered as prices.
EXTREME_AMOUNTS = (
    5e-17,
    0.1 + 0.2 - 0.3,
    1e-11,
    1e-30,
    8.004999999999999,
    10 / 3,
    1e13,
    1.24e13 + 0.25,
    1e18,
    1e30,
)

_DEFAULT_LOAD_METADATA = {"loaded_at": datetime(2024, 3, 2)}
_DEFAULT_PRODUCT = {"brand": 1, "description": "Gin"}
_DEFAULT_INVENTORY = {
    "inventory_id": "1_A_1",
    "store": 1,
    **_DEFAULT_PRODUCT,
    "size": "750mL",
    "on_hand": "10",
    "price": "6.00",
}

# Default row for each raw table. Tests override only the values they exercise.
DEFAULT_ROWS = {
    "sales": {
        "store": 1,
        **_DEFAULT_PRODUCT,
        "size": "750mL",
        "classification": 1,
        "sales_quantity": 1,
        "sales_dollars": 10.0,
        "sales_price": 10.0,
        "sales_date": "2024-03-01",
        **_DEFAULT_LOAD_METADATA,
    },
    "purchases": {
        "vendor_number": 1,
        "vendor_name": "ACME",
        "po_number": 1,
        **_DEFAULT_PRODUCT,
        "quantity": "10",
        "purchase_price": "7.00",
        "dollars": "70.00",
        "po_date": "02/01/2024",
        "receiving_date": "02/08/2024",
        "invoice_date": "02/10/2024",
        **_DEFAULT_LOAD_METADATA,
    },
    "invoices": {
        "vendor_number": 1,
        "po_number": 1,
        "invoice_date": "02/10/2024",
        "pay_date": "03/10/2024",
        "quantity": "10",
        "dollars": "70.00",
        "freight": "1.00",
        **_DEFAULT_LOAD_METADATA,
    },
    "prices": {**_DEFAULT_PRODUCT, "price": "6.50"},
    "begin_inventory": {**_DEFAULT_INVENTORY, "start_date": "2024-01-01"},
    "end_inventory": {**_DEFAULT_INVENTORY, "end_date": "2024-12-31"},
    "price_updates": {
        "update_id": 1,
        **_DEFAULT_PRODUCT,
        "change_type": "set",
        "price": "8.00",
        "effective_date": "2024-06-01",
        **_DEFAULT_LOAD_METADATA,
    },
    "csv_files": {
        "file_id": 1,
        "feed": "sales",
        "file_name": "sales/a.csv",
        "csv_text": "",
        **_DEFAULT_LOAD_METADATA,
    },
}


def _make_arrow_table(rows: Iterable[Mapping], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and literal rows."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _make_arrow_table((dict(zip(struct_type.names, row)) for row in rows), schema),
        struct_type,
    )


def _make_raw_table(name: str, overrides: Iterable[Mapping]) -> pa.Table:
    return _make_arrow_table(
        (DEFAULT_ROWS[name] | override for override in overrides),
        (EXTRACTS | FEEDS)[name].raw_schema,
    )


def make_raw_df(spark: SparkSession, name: str, *overrides: Mapping) -> DataFrame:
    """Create a raw DataFrame with one row per override mapping, applied to the table's default row."""
    return spark.createDataFrame(
        _make_raw_table(name, overrides), (EXTRACTS | FEEDS)[name].raw_schema
    )


def write_raw_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables as Parquet, with rows specified as in :func:`make_raw_df`. Omitted tables are empty."""
    for name, extract in (EXTRACTS | FEEDS).items():
        pq.write_table(
            _make_raw_table(name, tables.get(name, ())),
            folder / f"{extract.raw_name}.parquet",
        )
    return str(folder)


def camel_case(name: str) -> str:
    """Convert a snake_case column name to the header name used by the source systems."""
    special_cases = {"po_number": "PONumber", "po_date": "PODate", "on_hand": "onHand"}
    return special_cases.get(name, name.title().replace("_", ""))


def write_csv_extracts(folder: Path, data_dir: str) -> str:
    """Export the six raw tables in ``data_dir`` to CSV files without using Spark."""
    folder.mkdir()
    for name, extract in EXTRACTS.items():
        table = pq.read_table(f"{data_dir}/{extract.raw_name}.parquet")
        with open(folder / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(map(camel_case, table.column_names))
            writer.writerows(
                map(_to_csv_value, row.values()) for row in table.to_pylist()
            )
    return str(folder)


def _to_csv_value(value):
    return (
        {"nan": "NaN", "inf": "Infinity"}.get(str(value), value)
        if isinstance(value, float)
        else value
    )


def _sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, records), key=sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert to a pandas DataFrame, sorted as in :func:`rows`."""
    return pd.DataFrame(rows(df), columns=df.columns)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-11
) -> None:
    """Assert that rows match in any order. The default tolerance catches a one-cent error in totals below a billion."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            )
        return left == right

    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for extract in (EXTRACTS | FEEDS).values():
        connection.execute(
            f"CREATE VIEW {extract.raw_name} AS FROM '{data_dir}/{extract.raw_name}.parquet'"
        )
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. The query may reference the library's SQL definitions."""
    return (
        connect_duckdb(data_dir)
        .sql(sql_definitions.build_standalone_query(query))
        .fetchall()
    )


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that column names, column types and rows match the result of a standalone DuckDB statement."""
    connection = connect_duckdb(data_dir)
    duckdb_schema = connection.sql(f"DESCRIBE {statement}").fetchall()
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    assert_same_rows(df.collect(), connection.sql(statement).fetchall())


def assert_matches_definition(df: DataFrame, data_dir: str, name: str) -> None:
    assert_matches_sql(df, data_dir, sql_definitions.get_definition(name))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the full physical plan. This is the final executed plan if the DataFrame has been collected."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def list_parquet_files(folder: Path) -> set[Path]:
    """Recursively list the Parquet part files in a folder. Rewritten files get new names."""
    return set(folder.rglob("part-*.parquet"))
