"""Per-store impact of delisting the worst loss-making products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, struct, when

from shelfledger.functions.money import (
    Exact,
    exact_sum,
    from_hundredths,
    or_zero,
    reported,
    sum_integral_doubles,
)
from shelfledger.gold.sales_tables import ADVICE_DROP, PRODUCT_SIZE, with_recommendation
from shelfledger.gold.subtotals import HEADLINE_MEASURES, exact_revenue, figure, roll_up
from shelfledger.operators.columns import union_by_name
from shelfledger.operators.joins import lookup_join
from shelfledger.silver.rules import drop_null_product_keys
from shelfledger.sources.scratch import materialize


def impact_of_delisting(subtotals: DataFrame, end_inventory: DataFrame) -> DataFrame:
    """Compute each store's lost revenue, profit before and after delisting, and stock left to clear.

    A product and bottle size is delisted if its product key is non-null and the loss-maker list recommends
    dropping it. Its demand is assumed to be lost, with no substitution by other products. Returns one row
    for every store with sales or inventory records.
    """
    group_cols = ["store", *PRODUCT_SIZE]
    product_size_key = struct(*PRODUCT_SIZE).alias("bottling")
    store_sales = materialize(
        roll_up(subtotals.select(*group_cols, "lines", *HEADLINE_MEASURES), group_cols)
    )
    loss_makers = roll_up(drop_null_product_keys(store_sales), PRODUCT_SIZE).filter(
        "profit_cents < 0"
    )
    recommendations = with_recommendation(
        loss_makers.select(product_size_key, figure("avg_margin_pct"))
    )
    to_drop = recommendations.filter(col("recommendation") == ADVICE_DROP).select(
        "bottling", lit(True).alias("dropped")
    )

    in_stock = col("on_hand") > 0
    store_inventory = end_inventory.groupBy(*group_cols).agg(
        F.sum(when(in_stock, col("on_hand"))).alias("stock_units"),
        exact_sum(when(in_stock, col("inventory_value"))).alias("stock_value"),
    )
    store_products = lookup_join(
        union_by_name([store_sales, store_inventory]).select("*", product_size_key),
        to_drop,
        ["bottling"],
    )
    is_dropped = col("dropped")

    def sum_profit_if(condition: Column) -> Column:
        return from_hundredths(
            or_zero(sum_integral_doubles(when(condition, col("profit_cents"))))
        )

    is_carried = coalesce("lines", "stock_units").isNotNull()
    return store_products.groupBy("store").agg(
        count_distinct(when(is_dropped & is_carried, col("bottling"))).alias(
            "dropped_products"
        ),
        reported(exact_revenue().only_if(is_dropped).total()).alias("revenue_lost"),
        sum_profit_if(lit(True)).alias("profit_before"),
        sum_profit_if(is_dropped.isNull()).alias("profit_after"),
        or_zero(F.sum(when(is_dropped, col("stock_units")))).alias("stock_units"),
        reported(Exact.stored("stock_value").only_if(is_dropped).total()).alias(
            "stock_value"
        ),
    )
