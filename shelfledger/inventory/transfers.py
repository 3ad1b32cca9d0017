"""Inventory rebalancing from stores with dead stock to understocked stores."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, desc, last, lead, when

from shelfledger.functions.money import or_zero
from shelfledger.functions.periods import Period
from shelfledger.inventory.health import IDLE_DAYS
from shelfledger.operators.columns import union_by_name
from shelfledger.silver.rules import PRODUCT_KEY

COVER_DAYS = 30


def plan_transfers(
    closing: DataFrame,
    sales: DataFrame,
    as_of: date,
    idle_days: int = IDLE_DAYS,
    cover_days: int = COVER_DAYS,
) -> DataFrame:
    """Compute the units of each product to transfer between stores.

    A store with no sales of a product in the last ``idle_days`` supplies all its stock of it. A store
    with sales requests its shortfall for ``cover_days`` at that sales rate. Sources and destinations are
    matched largest first using running totals of supply and demand. Each interval between consecutive
    totals is one transfer, so a product has fewer transfers than stores and no pairwise join is needed.
    """
    store_product_key = ["store", *PRODUCT_KEY]
    lookback = Period(as_of - timedelta(days=idle_days - 1), as_of)
    recent_sales = sales.filter(
        lookback.contains("sales_date") & (col("sales_quantity") > 0)
    ).select(*store_product_key, "sales_quantity")
    grouped = (
        union_by_name(
            [
                closing.filter("on_hand > 0").select(*store_product_key, "on_hand"),
                recent_sales,
            ]
        )
        .dropna(subset=store_product_key)
        .groupBy(*store_product_key)
    )
    stock = or_zero(F.sum("on_hand"))
    demand = F.sum("sales_quantity")
    shortfall = ceil(demand * cover_days / idle_days) - stock
    candidates = grouped.agg(
        demand.isNull().alias("gives"), coalesce(shortfall, stock).alias("units")
    )

    product_window = Window.partitionBy(*PRODUCT_KEY)
    running_window = product_window.orderBy(desc("units"), "store").rowsBetween(
        Window.unboundedPreceding, 0
    )
    roles = {"from_store": col("gives"), "to_store": ~col("gives")}
    running_totals = (
        when(has_role, F.sum(when(has_role, col("units"))).over(running_window))
        for has_role in roles.values()
    )
    boundaries = candidates.filter("units > 0").withColumn(
        "end", coalesce(*running_totals)
    )

    reverse_window = product_window.orderBy(desc("end"), "gives")
    fill_window = reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    transfers = boundaries.select(
        *PRODUCT_KEY,
        *(
            last(when(has_role, col("store")), True).over(fill_window).alias(name)
            for name, has_role in roles.items()
        ),
        (col("end") - lead("end", 1, 0).over(reverse_window)).alias("units"),
    )
    return transfers.filter("units > 0").dropna()
