"""Column renaming, validation and type conversion."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr

from shelfledger.functions.names import snake_case
from shelfledger.functions.parsing import ValueType


class SchemaError(ValueError):
    """Raised when a table's schema does not meet a job's requirements."""


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to snake case, raising :class:`SchemaError` on a name collision."""
    source_columns = defaultdict(list)
    for column in df.columns:
        source_columns[snake_case(column)].append(column)
    collisions = [
        f"{name} ({', '.join(columns)})"
        for name, columns in source_columns.items()
        if len(columns) > 1
    ]
    if collisions:
        raise SchemaError(
            f"Column names collide in snake case: {'; '.join(collisions)}"
        )
    return df if list(source_columns) == df.columns else df.toDF(*source_columns)


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`SchemaError` listing all missing required columns."""
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise SchemaError(
            f"Table {table_name} lacks required columns: {', '.join(missing)}"
        )
    return df


def convert_columns(df: DataFrame, target_types: Mapping[str, ValueType]) -> DataFrame:
    """Convert the given columns to their target types, leaving other columns unchanged."""
    stored_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: _conversion_expr(name, kind, stored_types[name])
            for name, kind in target_types.items()
        }
    )


@cache
def _conversion_expr(name: str, kind: ValueType, stored_type: str) -> Column:
    """Build a conversion expression. Cached because a parser takes hundreds of JVM calls and every batch needs it."""
    return kind.convert(col(name), stored_type)


def filter_without_pushdown(df: DataFrame, condition: Column | str) -> DataFrame:
    """Filter without predicate pushdown, for conditions on parsed columns that keep most rows.

    Spark would push the predicate below the parsing step and parse every row twice, without being able
    to skip any files. It does not push a filter past the generator that produces its input.
    """
    predicate = expr(condition) if isinstance(condition, str) else condition
    return (
        df.withColumn("_passes", explode(array(predicate)))
        .filter("_passes")
        .drop("_passes")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Grouping the union compares several tables in one pre-aggregated shuffle, with no outer joins.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
