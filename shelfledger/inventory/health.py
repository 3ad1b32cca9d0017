"""Turnover, shrinkage and dead stock between two inventory snapshots."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, lit, when

from shelfledger.functions.money import (
    Exact,
    to_exact,
    exact_sum,
    extended_amount,
    extended_sum,
    line_total,
    or_zero,
    reported,
    round_to_double,
)
from shelfledger.gold.costing import FALLBACK_COST_RATIO
from shelfledger.operators.columns import union_by_name
from shelfledger.operators.joins import lookup_join
from shelfledger.silver.rules import PRODUCT_KEY, drop_null_product_keys

IDLE_DAYS = 90


def turnover(
    sales: DataFrame, costs: DataFrame, opening: DataFrame, closing: DataFrame
) -> DataFrame:
    """Compute turnover per product: cost of goods sold divided by the average of opening and closing inventory value.

    A product has at most one known cost, so sales are aggregated before costs are joined.
    """
    inputs = [
        sales.select(*PRODUCT_KEY, "sales_quantity", "sales_price"),
        opening.select(*PRODUCT_KEY, col("inventory_value").alias("beg_value")),
        closing.select(*PRODUCT_KEY, col("inventory_value").alias("end_value")),
    ]
    product_totals = (
        drop_null_product_keys(union_by_name(inputs))
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.sum("sales_quantity").alias("units"),
            extended_sum("sales_price", "sales_quantity").alias("shelf_value"),
            reported(exact_sum("beg_value")).alias("beg_value"),
            reported(exact_sum("end_value")).alias("end_value"),
        )
    )
    known_cost = extended_amount("median_cost_per_unit", "units")
    fallback_cost = Exact.stored("shelf_value") * FALLBACK_COST_RATIO
    cost_of_goods = or_zero(
        coalesce(round_to_double(known_cost), round_to_double(fallback_cost))
    )
    avg_inventory = reported(to_exact("beg_value") + to_exact("end_value")) / 2
    return product_totals.join(costs, list(PRODUCT_KEY), "left").select(
        *PRODUCT_KEY,
        cost_of_goods.alias("cost_of_goods_sold"),
        "beg_value",
        "end_value",
        when(avg_inventory > 0, cost_of_goods / avg_inventory).alias("turnover"),
    )


def shrinkage(
    opening: DataFrame,
    receipts: DataFrame,
    sales: DataFrame,
    closing: DataFrame,
    costs: DataFrame,
) -> DataFrame:
    """Compute book inventory minus the closing count per product, in units and at cost. A surplus is negative."""
    quantity_sources = {
        "beg_units": (opening, "on_hand"),
        "purchased_units": (receipts, "quantity"),
        "sold_units": (sales, "sales_quantity"),
        "end_units": (closing, "on_hand"),
    }
    quantities = union_by_name(
        df.select(*PRODUCT_KEY, col(column).alias(name))
        for name, (df, column) in quantity_sources.items()
    )
    totals = (
        drop_null_product_keys(quantities)
        .groupBy(*PRODUCT_KEY)
        .agg(*(or_zero(F.sum(name)).alias(name) for name in quantity_sources))
    )
    reconciled = totals.withColumn(
        "missing_units", expr("beg_units + purchased_units - sold_units - end_units")
    )
    missing_value = line_total("median_cost_per_unit", "missing_units")
    return reconciled.join(costs, list(PRODUCT_KEY), "left").select(
        *reconciled.columns, missing_value.alias("missing_value")
    )


def idle_stock(
    closing: DataFrame, sales: DataFrame, as_of: date, idle_days: int = IDLE_DAYS
) -> DataFrame:
    """Return stock on hand that, at ``as_of``, its store has never sold or has not sold for at least ``idle_days`` days."""
    store_product_key = ["store", *PRODUCT_KEY]
    grouped_sales = sales.filter(col("sales_quantity") > 0).groupBy(*store_product_key)
    last_sales = grouped_sales.agg(
        F.max(when(col("sales_date") <= as_of, col("sales_date"))).alias(
            "last_sale_date"
        )
    )
    in_stock = closing.filter("on_hand > 0").dropna(subset=store_product_key)
    with_last_sale = lookup_join(
        in_stock.select(
            "inventory_id", *store_product_key, "on_hand", "inventory_value"
        ),
        last_sales,
        store_product_key,
    )
    with_idle_days = with_last_sale.withColumn(
        "idle_days", datediff(lit(as_of), "last_sale_date")
    )
    return with_idle_days.filter(
        col("idle_days").isNull() | (col("idle_days") >= idle_days)
    )
