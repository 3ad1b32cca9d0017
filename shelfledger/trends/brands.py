"""Monthly time series per brand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import add_months, col, count, desc, lag, when

from shelfledger.functions.money import to_exact, exact_sum, reported
from shelfledger.functions.periods import month_start
from shelfledger.operators.joins import lookup_join
from shelfledger.operators.ranking import with_running_totals
from shelfledger.sources.scratch import materialize


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Return each brand's monthly revenue and rank, the previous calendar month's values, and revenue growth."""
    by_brand_month = sales.groupBy(
        "brand", month_start("sales_date").alias("month_start")
    )
    revenues = materialize(
        by_brand_month.agg(
            reported(exact_sum("sales_dollars")).alias("revenue")
        ).dropna()
    )

    # A month has too many brands for a single window partition. Ties share a rank, so rank the
    # distinct revenues with a distributed running total and join the ranks back.
    revenue_counts = revenues.groupBy("month_start", "revenue").agg(
        count("*").alias("brands")
    )
    running_counts = with_running_totals(
        revenue_counts, [desc("revenue")], within=["month_start"], through=col("brands")
    )
    ranks = running_counts.selectExpr(
        "month_start", "revenue", "int(through - brands + 1) AS month_rank"
    )
    ranked = lookup_join(revenues, ranks, ["month_start", "revenue"], "inner")

    brand_window = Window.partitionBy("brand").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(brand_window) == add_months(
        "month_start", -1
    )

    def lag_one_month(name: str) -> Column:
        return when(is_consecutive_month, lag(name).over(brand_window))

    lagged = ranked.withColumns(
        {
            "before": lag_one_month("revenue"),
            "previous_rank": lag_one_month("month_rank"),
        }
    )
    previous_revenue = col("before")
    revenue_change = (to_exact("revenue") - to_exact("before")).to_double()
    return lagged.select(
        "brand",
        "month_start",
        "revenue",
        "month_rank",
        previous_revenue.alias("previous_revenue"),
        "previous_rank",
        when(previous_revenue > 0, 100 * revenue_change / previous_revenue).alias(
            "growth_pct"
        ),
    )
