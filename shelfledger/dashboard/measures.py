"""The four KPI measures computed from the gold table ``sales_enriched``."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, grouping, lit

from shelfledger.functions.money import (
    from_hundredths,
    to_hundredths,
    sum_integral_doubles,
)
from shelfledger.operators.columns import require_columns, union_by_name

CUBE_SLICERS = ("store", "size", "classification")

_MEASURES = ("total_revenue", "total_profit", "total_units_sold", "total_volume")


def _exact_measures() -> list[Column]:
    """Return aggregate expressions that sum the measures as whole numbers, with money and litres in hundredths."""
    return [
        sum_integral_doubles(to_hundredths("sales_dollars")).alias("total_revenue"),
        sum_integral_doubles(to_hundredths("profit_dollars")).alias("total_profit"),
        F.sum("sales_quantity").alias("total_units_sold"),
        sum_integral_doubles(to_hundredths("volume")).alias("total_volume"),
    ]


def _display_measures() -> list[Column | str]:
    return [
        name if name == "total_units_sold" else from_hundredths(name).alias(name)
        for name in _MEASURES
    ]


def apply_slicers(table: DataFrame, **slicers: Collection | None) -> DataFrame:
    """Filter a gold table to the rows that match all slicers.

    Each slicer maps a column name to its allowed values. A slicer set to ``None`` applies
    no filter, so nulls are kept too.
    """
    require_columns(table, slicers, "to be sliced")
    for column, allowed in slicers.items():
        if isinstance(allowed, str):
            raise TypeError(
                f"Slicer {column} takes a list of values, not the text {allowed!r}"
            )
        if allowed is not None:
            table = table.filter(col(column).isin(list(allowed)))
    return table


def totals(sales_enriched: DataFrame, **slicers: Collection | None) -> DataFrame:
    """Apply the slicers and return a single row with the row count and total revenue, profit, units and litres."""
    aggregated = apply_slicers(sales_enriched, **slicers).agg(
        count("*").alias("rows_selected"), *_exact_measures()
    )
    return aggregated.select("rows_selected", *_display_measures())


def build_slicer_cube(sales_enriched: DataFrame) -> DataFrame:
    """Aggregate the measures over a cube of store, size and classification.

    The ``by_`` flags distinguish a rolled-up dimension from a null in the data.
    """
    brand_subtotals = sales_enriched.groupBy(*CUBE_SLICERS, "brand").agg(
        count("*").alias("items"), *_exact_measures()
    )
    # A cube over empty input has no rows. An all-null row guarantees a grand total without affecting any sum.
    null_row = sales_enriched.sparkSession.range(1).select(
        lit(None).cast("bigint").alias("items")
    )
    flags = [f"by_{name}" for name in CUBE_SLICERS]
    cube = (
        union_by_name([brand_subtotals, null_row])
        .cube(*CUBE_SLICERS)
        .agg(
            *(
                (grouping(name) == 0).alias(flag)
                for name, flag in zip(CUBE_SLICERS, flags)
            ),
            *(F.sum(name).alias(name) for name in ("items", *_MEASURES)),
            count_distinct("brand").alias("unique_brands"),
        )
    )
    filtered_cube = cube.filter(f"items IS NOT NULL OR NOT ({' OR '.join(flags)})")
    return filtered_cube.select(
        *flags, *CUBE_SLICERS, *_display_measures(), "unique_brands"
    )
