"""Exposure of reported profit to fallback cost estimates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from shelfledger.functions.money import (
    from_hundredths,
    or_zero,
    reported,
    sum_integral_doubles,
)
from shelfledger.gold.subtotals import exact_revenue, roll_up, to_line_subtotals


def fallback_cost_exposure(costed_sales: DataFrame) -> DataFrame:
    """Return row count, revenue and profit per month and classification, overall and for fallback-cost sales."""
    sales = to_line_subtotals(costed_sales).withColumn(
        "guessed", isnull("median_cost_per_unit")
    )
    subtotals = roll_up(sales, ["month_start", "classification", "guessed"])
    uses_fallback = col("guessed")
    profit = col("profit_cents")
    return subtotals.groupBy("month_start", "classification").agg(
        F.sum("lines").alias("row_count"),
        reported(exact_revenue().total()).alias("revenue"),
        from_hundredths(or_zero(sum_integral_doubles(profit))).alias("profit"),
        or_zero(F.sum(when(uses_fallback, col("lines")))).alias("guessed_rows"),
        reported(exact_revenue().only_if(uses_fallback).total()).alias(
            "guessed_revenue"
        ),
        from_hundredths(
            or_zero(sum_integral_doubles(when(uses_fallback, profit)))
        ).alias("guessed_profit"),
    )
