"""Stockout periods and reorder points.

Movements are netted per product and day before any window function runs, so even the best seller's
window partition has at most one row per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    inline,
    lead,
    lit,
    row_number,
    sqrt,
    struct,
    when,
)

from shelfledger.functions.money import or_zero
from shelfledger.functions.periods import Period
from shelfledger.operators.columns import union_by_name
from shelfledger.silver.rules import PRODUCT_KEY, drop_null_product_keys

# Safety stock in standard deviations of demand, giving a cycle service level of about 95%.
SAFETY_FACTOR = 1.65


def _daily_net_movements(
    opening: DataFrame, receipts: DataFrame, sales: DataFrame, period: Period
) -> DataFrame:
    """Compute net units per product and day. Out-of-period movements add no units but keep their product in the result."""
    first_day = lit(period.first_day)
    movements = union_by_name(
        [
            opening.select(
                *PRODUCT_KEY, first_day.alias("day"), col("on_hand").alias("units")
            ),
            receipts.selectExpr(
                *PRODUCT_KEY, "receiving_date AS day", "quantity AS units"
            ),
            sales.selectExpr(
                *PRODUCT_KEY, "sales_date AS day", "-bigint(sales_quantity) AS units"
            ),
        ]
    )
    in_period = period.contains("day")
    day = when(in_period, col("day")).otherwise(first_day)
    by_day = drop_null_product_keys(movements).groupBy(*PRODUCT_KEY, day.alias("day"))
    return by_day.agg(or_zero(F.sum(when(in_period, col("units")))).alias("units"))


def stockouts(
    opening: DataFrame, receipts: DataFrame, sales: DataFrame, period: Period
) -> DataFrame:
    """Find each maximal run of consecutive days on which a product's book inventory was zero or negative."""
    date_window = Window.partitionBy(*PRODUCT_KEY).orderBy("day")
    running_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    intervals = _daily_net_movements(opening, receipts, sales, period).withColumns(
        {
            "balance": F.sum("units").over(running_window),
            "until": coalesce(
                date_sub(lead("day").over(date_window), 1), lit(period.last_day)
            ),
            "starts_late": (row_number().over(date_window) == 1)
            & (col("day") > period.first_day),
        }
    )
    # Gaps and islands: intervals belong to the same stockout unless a positive balance separates them.
    islands = intervals.withColumn(
        "spell", count_if(col("balance") > 0).over(running_window)
    )
    current_interval = struct("spell", "day", "until", "balance")
    leading_interval = struct(lit(0), lit(period.first_day), date_sub("day", 1), lit(0))
    leading_interval = leading_interval.cast(
        "struct<spell bigint, day date, until date, balance bigint>"
    )
    all_intervals = islands.select(
        *PRODUCT_KEY,
        inline(array(current_interval, when(col("starts_late"), leading_interval))),
    )
    by_stockout = all_intervals.filter("balance <= 0").groupBy(*PRODUCT_KEY, "spell")
    return by_stockout.agg(
        F.min("day").alias("first_day"),
        F.max("until").alias("last_day"),
        (datediff(F.max("until"), F.min("day")) + 1).alias("spell_days"),
        F.min("balance").alias("lowest_balance"),
    ).drop("spell")


def reorder_levels(
    sales: DataFrame,
    purchase_lines: DataFrame,
    closing: DataFrame,
    period_days: int,
    safety_factor: float = SAFETY_FACTOR,
) -> DataFrame:
    """Compute reorder points as expected lead-time demand plus safety stock, for products both sold and received.

    ``sales`` must contain exactly the sales of a period lasting ``period_days`` days.
    """
    by_day = drop_null_product_keys(sales).groupBy(*PRODUCT_KEY, "sales_date")
    daily_sales = by_day.agg(or_zero(F.sum("sales_quantity")).alias("units"))
    # Days without sales add nothing to either sum, and integer arithmetic keeps the variance exact.
    units = col("units").cast("decimal(18,0)")
    sum_units = F.sum(units)
    sum_squares = F.sum(units * units)
    demand = daily_sales.groupBy(*PRODUCT_KEY).agg(
        (sum_units.cast("double") / period_days).alias("mean_daily_units"),
        (sqrt(sum_squares * period_days - sum_units * sum_units) / period_days).alias(
            "sd_daily_units"
        ),
    )
    line_lead_times = purchase_lines.select(
        *PRODUCT_KEY, datediff("receiving_date", "po_date").alias("days")
    ).filter("days >= 0")
    avg_lead_times = line_lead_times.groupBy(*PRODUCT_KEY).agg(
        avg("days").alias("lead_days")
    )
    on_hand = closing.groupBy(*PRODUCT_KEY).agg(F.sum("on_hand").alias("end_units"))

    products = demand.join(avg_lead_times, list(PRODUCT_KEY))
    safety_stock = safety_factor * col("sd_daily_units") * sqrt("lead_days")
    return products.join(on_hand, list(PRODUCT_KEY), "left").select(
        *products.columns,
        (col("mean_daily_units") * col("lead_days") + safety_stock).alias(
            "reorder_point"
        ),
        or_zero("end_units").alias("end_units"),
    )
