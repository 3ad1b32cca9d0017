"""Daily time series per store."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    dayofweek,
    explode,
    lead,
    sequence,
    when,
    year,
)

from shelfledger.functions.money import (
    to_exact,
    exact_sum,
    from_hundredths,
    combine_amount,
    or_zero,
    reported,
    sum_integral_doubles,
)
from shelfledger.gold.subtotals import exact_revenue, roll_up, to_line_subtotals
from shelfledger.operators.columns import filter_without_pushdown
from shelfledger.operators.medians import with_median

STORE_DAY_KEY = ("store", "sales_date")

_STORE_DAY_NOT_NULL = "store IS NOT NULL AND sales_date IS NOT NULL"

# Daily revenue is anomalous beyond this many median absolute deviations (MAD) from the weekday median.
ANOMALY_DEVIATIONS = 5


def rolling_sales(costed_sales: DataFrame) -> DataFrame:
    """Return one row per day from each store's first sale to its last, with rolling and year-to-date totals."""
    store_window = Window.partitionBy("store").orderBy("sales_date")
    daily_totals = filter_without_pushdown(
        roll_up(to_line_subtotals(costed_sales), STORE_DAY_KEY), _STORE_DAY_NOT_NULL
    )
    gap_end = coalesce(date_sub(lead("sales_date").over(store_window), 1), "sales_date")
    exploded = daily_totals.withColumn("until", gap_end).withColumn(
        "day", explode(sequence("sales_date", "until"))
    )
    is_sales_day = col("day") == col("sales_date")
    gap_filled = exploded.select(
        "store",
        col("day").alias("sales_date"),
        *(
            when(is_sales_day, col(name)).alias(name)
            for name in ("revenue_cents", "revenue_rest", "profit_cents")
        ),
    )

    def sum_revenue(window: WindowSpec) -> Column:
        return reported(
            combine_amount(
                sum_integral_doubles("revenue_cents", window),
                F.sum("revenue_rest").over(window),
            )
        )

    def sum_profit(window: WindowSpec) -> Column:
        return from_hundredths(or_zero(sum_integral_doubles("profit_cents", window)))

    window_7d = store_window.rowsBetween(-6, 0)
    window_28d = store_window.rowsBetween(-27, 0)
    window_ytd = Window.partitionBy("store", year("sales_date")).orderBy("sales_date")
    return gap_filled.select(
        *STORE_DAY_KEY,
        reported(exact_revenue()).alias("revenue"),
        from_hundredths(or_zero("profit_cents")).alias("profit"),
        sum_revenue(window_7d).alias("revenue_7d"),
        sum_revenue(window_28d).alias("revenue_28d"),
        sum_profit(window_28d).alias("profit_28d"),
        sum_profit(window_ytd).alias("profit_ytd"),
    )


def detect_revenue_anomalies(
    sales: DataFrame, mad_threshold: int = ANOMALY_DEVIATIONS
) -> DataFrame:
    """Return the days on which a store's revenue is more than ``mad_threshold`` MADs from its weekday median.

    Medians are used because, unlike means, they are robust to the outliers being detected.
    """
    daily = sales.groupBy(*STORE_DAY_KEY).agg(
        reported(exact_sum("sales_dollars")).alias("revenue")
    )
    daily = filter_without_pushdown(daily, _STORE_DAY_NOT_NULL).withColumn(
        "weekday", dayofweek("sales_date")
    )
    residual = (to_exact("revenue") - to_exact("usual_revenue")).to_double()
    deviations = with_median(
        daily, ["store", "weekday"], "revenue", "usual_revenue"
    ).withColumn("deviation", F.abs(residual))
    with_mad = with_median(
        deviations, ["store", "weekday"], "deviation", "usual_deviation"
    )
    mad = col("usual_deviation")
    return with_mad.filter(
        (mad > 0) & (to_exact("deviation") > to_exact(mad) * mad_threshold)
    ).select(
        *STORE_DAY_KEY,
        "revenue",
        "usual_revenue",
        "usual_deviation",
        when(residual > 0, "high").otherwise("low").alias("direction"),
    )
