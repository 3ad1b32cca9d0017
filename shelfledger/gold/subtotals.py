"""Additive subtotals of costed sales that can be rolled up to any coarser grain.

All measures are integral, and averages are stored as a sum and a count, so rounding is deferred to
the report. Spark's column pruning removes unused measures all the way down to the scan.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, when

from shelfledger.functions.money import (
    Exact,
    from_hundredths,
    combine_amount,
    rounded_quotient,
    round_to_double,
    rounded_mean,
    split_amount,
    sum_integral_doubles,
)
from shelfledger.functions.periods import month_start
from shelfledger.sources.scratch import materialize

MEASURES = {
    "lines": "bigint",
    "units": "bigint",
    "revenue_cents": "double",
    "revenue_rest": "double",
    "profit_cents": "double",
    "margin_points": "double",
    "margin_count": "bigint",
    "price_cents": "double",
    "price_rest": "double",
    "price_count": "bigint",
}

# The measures needed for units, revenue and profit, and for all four headline metrics.
TOTAL_MEASURES = ("units", "revenue_cents", "revenue_rest", "profit_cents")
HEADLINE_MEASURES = (*TOTAL_MEASURES, "margin_points", "margin_count")

HEADLINE_FIGURES = (
    "total_units_sold",
    "total_revenue",
    "total_profit_dollars",
    "avg_margin_pct",
)


@cache
def _per_sale_measures() -> dict[str, Column]:
    revenue_cents, revenue_remainder = split_amount("sales_dollars")
    price_cents, price_remainder = split_amount("sales_price")
    return {
        "lines": lit(1),
        "units": col("sales_quantity"),
        "revenue_cents": revenue_cents,
        "revenue_rest": revenue_remainder,
        "margin_count": F.expr("int(margin_points IS NOT NULL)"),
        "price_cents": price_cents,
        "price_rest": price_remainder,
        "price_count": F.expr("int(sales_price IS NOT NULL)"),
    }


def to_line_subtotals(costed_sales: DataFrame) -> DataFrame:
    """Convert costed sales to line-level subtotals with a ``month_start`` column."""
    return costed_sales.withColumns(
        {"month_start": month_start("sales_date")} | _per_sale_measures()
    )


def _sum(measure: str, values: Column) -> Column:
    may_overflow = measure.endswith(("_cents", "_points"))
    return sum_integral_doubles(values) if may_overflow else F.sum(values)


@cache
def _aliased_sum(measure: str) -> Column:
    return _sum(measure, col(measure)).alias(measure)


def _sum_measures(subtotals: DataFrame) -> list[Column]:
    return [
        _aliased_sum(measure) for measure in MEASURES if measure in subtotals.columns
    ]


def roll_up(subtotals: DataFrame, grain: Sequence[str], **others: Column) -> DataFrame:
    """Aggregate subtotals to a coarser grain, with any extra aggregates. A sum with no non-null input is null."""
    return subtotals.groupBy(*grain).agg(
        *_sum_measures(subtotals), *(expr.alias(name) for name, expr in others.items())
    )


def roll_up_grains(
    subtotals: DataFrame,
    *grains: Sequence[str],
    only_listed: Sequence[Sequence[str]] = (),
) -> list[DataFrame]:
    """Compute and materialize :func:`roll_up` for several grains in a single pass over the input.

    The ``only_listed`` grains are returned last, with null measures, which makes their rows much smaller.
    """
    return _materialize_roll_ups(subtotals, grains, only_listed, [lit(True)])[0]


def roll_up_subset_and_total(
    subtotals: DataFrame,
    predicate: Column,
    *grains: Sequence[str],
    only_listed: Sequence[Sequence[str]] = (),
) -> list[list[DataFrame]]:
    """Compute :func:`roll_up_grains` for the rows matching ``predicate`` and for all rows in a single pass."""
    return _materialize_roll_ups(subtotals, grains, only_listed, [predicate, lit(True)])


def _materialize_roll_ups(
    subtotals: DataFrame,
    grains: Sequence[Sequence[str]],
    only_listed: Sequence[Sequence[str]],
    predicates: Sequence[Column],
) -> list[list[DataFrame]]:
    """Materialize subtotals per predicate and grain. Each stored row has separate sum columns for each predicate."""
    all_grains = [*grains, *only_listed]
    keys = list(dict.fromkeys(key for grain in all_grains for key in grain))
    measures = [measure for measure in MEASURES if measure in subtotals.columns]
    flags = {f"_part{i}": predicate for i, predicate in enumerate(predicates)}
    grain_ids = {f"_grain{i}": lit(i) for i in range(len(all_grains))}
    expanded = subtotals.withColumns(flags | grain_ids).unpivot(
        [*keys, *measures, *flags], [*grain_ids], "_name", "_grain"
    )
    grain_id = col("_grain")
    masked_keys = (
        when(
            grain_id.isin([i for i, grain in enumerate(all_grains) if key in grain]),
            col(key),
        )
        for key in keys
    )
    sums = [
        _sum(measure, when(col(flag) & (grain_id < len(grains)), col(measure))).alias(
            f"{flag}_{measure}"
        )
        for flag in flags
        for measure in measures
    ]
    grouped = expanded.withColumns(dict(zip(keys, masked_keys))).groupBy(
        "_grain", *keys
    )
    materialized = materialize(
        grouped.agg(*sums, *(bool_or(flag).alias(flag) for flag in flags)), compact=True
    )

    def select_roll_up(grain_index: int, flag: str) -> DataFrame:
        measure_cols = (col(f"{flag}_{measure}").alias(measure) for measure in measures)
        return materialized.filter(col(flag) & (grain_id == grain_index)).select(
            *all_grains[grain_index], *measure_cols
        )

    return [[select_roll_up(i, flag) for i in range(len(all_grains))] for flag in flags]


def measures_schema(*measures: str) -> str:
    """Return the DDL schema string for the given measures."""
    return ", ".join(f"{measure} {MEASURES[measure]}" for measure in measures)


@cache
def exact_revenue() -> Exact:
    """Return the unrounded revenue of a subtotal."""
    return combine_amount("revenue_cents", "revenue_rest")


def _rounded_revenue() -> Column:
    return when(isnull("revenue_rest"), from_hundredths("revenue_cents")).otherwise(
        round_to_double(exact_revenue())
    )


_FIGURES: dict[str, Callable[[], Column]] = {
    "transaction_count": lambda: col("lines"),
    "total_units_sold": lambda: col("units"),
    "total_revenue": _rounded_revenue,
    "total_profit_dollars": lambda: from_hundredths("profit_cents"),
    "avg_margin_pct": lambda: from_hundredths(
        rounded_quotient("margin_points", "margin_count")
    ),
    "avg_selling_price": lambda: rounded_mean(
        combine_amount("price_cents", "price_rest"), "price_count"
    ),
}


@cache
def figure(name: str, alias: str | None = None) -> Column:
    """Return a rounded report metric derived from the measures, such as ``avg_margin_pct``."""
    return _FIGURES[name]().alias(alias or name)


def headline_figures() -> list[Column]:
    """Return the metrics shared by most reports: units, revenue, profit and average margin."""
    return [figure(name) for name in HEADLINE_FIGURES]
