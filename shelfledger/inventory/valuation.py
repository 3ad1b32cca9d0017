"""FIFO and moving-average costing, as alternatives to the median cost.

Both pre-aggregate stock movements by product and day, so skewed products do not increase
the amount of data a single task has to sort.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    greatest,
    inline,
    lag,
    last,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from shelfledger.functions.money import Exact, extended_amount, or_zero, round_to_double
from shelfledger.functions.periods import month_start
from shelfledger.operators.columns import filter_without_pushdown, union_by_name
from shelfledger.silver.rules import PRODUCT_KEY, drop_null_product_keys
from shelfledger.sources.scratch import materialize

# Sentinel day number that sorts opening stock before all deliveries.
_OPENING_STOCK_DAY = -(2**31)

# Appending to an array copies it, so long histories are folded in chunks of this many delivery days.
_DAYS_PER_RUN = 64


def _supply_lots(opening: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return lots with ``cost``, ``received`` and ``day``. Opening stock has a null day, so it sorts first."""
    opening_lots = opening.filter("on_hand > 0").selectExpr(
        *PRODUCT_KEY, "price AS cost", "on_hand AS received"
    )
    valid_purchases = purchases.filter(
        "receiving_date IS NOT NULL AND cost_per_unit > 0"
    )
    purchase_lots = valid_purchases.selectExpr(
        *PRODUCT_KEY,
        "cost_per_unit AS cost",
        "quantity AS received",
        "receiving_date AS day",
    )
    return union_by_name([opening_lots, purchase_lots])


def monthly_fifo_cost(
    opening: DataFrame, purchases: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute the FIFO cost of each product's monthly sales: the k-th unit sold is the k-th unit supplied.

    Units are not matched individually. Each month end maps to a position in cumulative supply, and the
    month's cost is the cumulative value at that position minus the previous month's. A position is
    resolved first to a supply day, then to a lot within that day, ordered by cost.
    """
    day_number = coalesce(unix_date("day"), lit(_OPENING_STOCK_DAY)).alias("day")
    supply = drop_null_product_keys(_supply_lots(opening, purchases)).groupBy(
        *PRODUCT_KEY, day_number, "cost"
    )
    units = F.sum("received")
    lots = materialize(
        supply.agg(units.alias("units"), extended_amount("cost", units).alias("value"))
    )

    cost_window = Window.partitionBy(*PRODUCT_KEY, "day").orderBy("cost")
    day_lots = lots.select(
        *PRODUCT_KEY, "day", "cost", _fifo_position(cost_window).alias("lot")
    ).alias("lots")
    lot_offset = col("into_day") - col("lot.start")
    same_day = [
        col(f"ends.{name}") == col(f"lots.{name}") for name in (*PRODUCT_KEY, "day")
    ]
    month_ends = _month_end_positions(lots, sales).alias("ends")
    value = (
        Exact.stored("value_before")
        + Exact.stored("lot.value_before")
        + extended_amount("cost", lot_offset)
    )
    joined = month_ends.join(
        day_lots, [*same_day, lot_offset.between(1, col("lot.units"))], "left"
    )
    cumulative_costs = joined.select("ends.*", value.or_zero().alias("value"))

    def lag_by_month(name: str) -> Column:
        return lag(name).over(Window.partitionBy(*PRODUCT_KEY).orderBy("month_start"))

    return cumulative_costs.withColumn("last_value", lag_by_month("value")).select(
        *PRODUCT_KEY,
        "month_start",
        "units_sold",
        (col("units_reached") - or_zero(lag_by_month("units_reached"))).alias(
            "units_costed"
        ),
        round_to_double(
            Exact.stored("value") - Exact.stored("last_value").or_zero()
        ).alias("fifo_cost"),
    )


def _fifo_position(window: WindowSpec) -> Column:
    """Build a struct of a row's ``units`` and the preceding rows' total units (``start``) and ``value_before``."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    start = or_zero(F.sum("units").over(preceding))
    value_before = Exact.stored("value").total(preceding).or_zero()
    return struct("units", start.alias("start"), value_before.alias("value_before"))


def _month_end_positions(lots: DataFrame, sales: DataFrame) -> DataFrame:
    """Find the supply ``day`` being consumed at each month end, and the units consumed from it (``into_day``)."""
    demand = drop_null_product_keys(sales).filter("sales_quantity > 0")
    events = (
        union_by_name(
            [
                lots,
                demand.select(
                    *PRODUCT_KEY,
                    month_start("sales_date").alias("month_start"),
                    "sales_quantity",
                ),
            ]
        )
        .groupBy(*PRODUCT_KEY, "day", "month_start")
        .agg(
            F.sum("units").alias("units"),
            Exact.stored("value").total().alias("value"),
            F.sum("sales_quantity").alias("units_sold"),
        )
    )
    is_supply = col("day").isNotNull()
    dated_events = filter_without_pushdown(
        events, is_supply | col("month_start").isNotNull()
    )

    product_window = Window.partitionBy(*PRODUCT_KEY)
    time_window = product_window.orderBy("day", "month_start")
    with_positions = dated_events.withColumns(
        {
            "supply": when(is_supply, _fifo_position(time_window)),
            "sold_so_far": F.sum("units_sold").over(time_window),
        }
    ).withColumn("position", coalesce("supply.start", "sold_so_far"))

    # A month that ends exactly where a day's supply starts has consumed none of it, so the month sorts first.
    position_window = product_window.orderBy("position", "day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    last_supply = last(
        col("supply").withField("day", col("day")), ignorenulls=True
    ).over(position_window)
    with_last_supply = with_positions.withColumn("last", last_supply)
    day_offset = least(col("position") - col("last.start"), "last.units")
    return with_last_supply.filter(~is_supply).select(
        *PRODUCT_KEY,
        "month_start",
        "units_sold",
        "last.day",
        "last.value_before",
        day_offset.alias("into_day"),
        or_zero(col("last.start") + day_offset).alias("units_reached"),
    )


def moving_average_costs(
    opening: DataFrame, purchases: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute each product's average unit cost after every delivery day, weighted by prior stock on hand.

    Stock is a running sum. The average depends on its previous value, so it is folded over an array
    of the product's delivery days, whose size is bounded by the number of calendar days.
    """
    demand = sales.selectExpr(
        *PRODUCT_KEY, "sales_date AS day", "sales_quantity AS sold"
    )
    daily_totals = (
        drop_null_product_keys(
            union_by_name([_supply_lots(opening, purchases), demand])
        )
        .groupBy(*PRODUCT_KEY, "day")
        .agg(
            F.sum("received").alias("received"),
            F.sum(col("cost") * col("received")).alias("value"),
            F.sum("sold").alias("sold"),
        )
    )
    net_units = or_zero("received") - or_zero(when(col("day").isNotNull(), col("sold")))
    preceding = (
        Window.partitionBy(*PRODUCT_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    receipts = daily_totals.withColumn(
        "stock_before", or_zero(F.sum(net_units).over(preceding))
    ).filter("received IS NOT NULL")
    sorted_receipts = sort_array(
        collect_list(struct("day", "stock_before", "received", "value"))
    )
    histories = receipts.groupBy(*PRODUCT_KEY).agg(sorted_receipts.alias("receipt"))
    with_averages = histories.withColumn(
        "average_cost", _running_average_costs("receipt")
    )
    exploded = with_averages.select(
        *PRODUCT_KEY, inline(arrays_zip("receipt", "average_cost"))
    )
    return exploded.filter("receipt.day IS NOT NULL").selectExpr(
        *PRODUCT_KEY,
        "receipt.day AS receiving_date",
        "receipt.stock_before",
        "receipt.received AS received_units",
        "average_cost",
    )


def _running_average_costs(receipts_col: str) -> Column:
    """Compute the average cost after each receipt in the array column ``receipts_col``."""

    def append_average(averages: Column, receipt: Column) -> Column:
        average = element_at(averages, -1)
        on_hand = when(average.isNull(), 0).otherwise(
            greatest(receipt["stock_before"], lit(0))
        )
        return array_append(
            averages,
            (on_hand * or_zero(average) + receipt["value"])
            / (on_hand + receipt["received"]),
        )

    def append_chunk(chunks: Column, start: Column) -> Column:
        last_average = F.slice(element_at(chunks, -1), -1, 1)
        averages = aggregate(
            F.slice(receipts_col, start, _DAYS_PER_RUN), last_average, append_average
        )
        return array_append(chunks, F.slice(averages, 2, _DAYS_PER_RUN))

    starts = sequence(lit(1), size(receipts_col), lit(_DAYS_PER_RUN))
    initial_chunks = array(array(lit(None))).cast("array<array<double>>")
    return F.slice(
        flatten(aggregate(starts, initial_chunks, append_chunk)), 2, size(receipts_col)
    )
