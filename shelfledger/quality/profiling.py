"""Exact column profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, stack, trim, when

from shelfledger.functions.money import or_zero
from shelfledger.functions.names import quoted
from shelfledger.operators.columns import union_by_name


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null, distinct and top-value counts per column, plus blank count and max length for strings.

    A single scan unpivots the table and partially aggregates value counts before the shuffle. Values
    are held in one slot column per data type, since casting numbers and timestamps to strings would
    cost more than counting them.
    """
    types = [data_type for _, data_type in df.dtypes]
    slot_by_type = {
        data_type: f"slot_{index}"
        for index, data_type in enumerate(dict.fromkeys(["string", *types]))
    }

    def build_stack_row(position: int, name: str, column_type: str) -> list[Column]:
        values = (
            col(quoted(name)) if slot_type == column_type else lit(None).cast(slot_type)
            for slot_type in slot_by_type
        )
        return [lit(position), *values]

    stack_args = [
        expr
        for position, column in enumerate(df.dtypes)
        for expr in build_stack_row(position, *column)
    ]
    unpivoted = df.select(
        stack(lit(len(types)), *stack_args).alias("position", *slot_by_type.values())
    )
    value_counts = unpivoted.groupBy("position", *slot_by_type.values()).agg(
        count("*").alias("rows")
    )

    row_count = col("rows")
    string_value = col(slot_by_type["string"])
    is_null = F.expr(" AND ".join(f"{slot} IS NULL" for slot in slot_by_type.values()))
    is_string = lit(types)[col("position")] == "string"
    # Add a zero count for every column so that an empty table's columns still appear in the profile.
    zero_counts = df.sparkSession.range(len(types), numPartitions=1).selectExpr(
        "int(id) AS position", "0 AS rows"
    )
    by_column = union_by_name([value_counts, zero_counts]).groupBy("position")
    profile = by_column.agg(
        lit(df.columns)[col("position")].alias("column_name"),
        F.sum(row_count).alias("row_count"),
        or_zero(F.sum(when(is_null, row_count))).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        or_zero(F.max(when(~is_null, row_count))).alias("top_value_rows"),
        when(
            is_string, or_zero(F.sum(when(trim(string_value) == "", row_count)))
        ).alias("blank_count"),
        F.max(length(string_value)).alias("max_length"),
    )
    return profile.drop("position")
