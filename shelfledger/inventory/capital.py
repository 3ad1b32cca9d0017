"""Inventory aging and gross margin return on inventory (GMROI)."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, least, lit, when

from shelfledger.functions.money import (
    Exact,
    exact_sum,
    from_hundredths,
    or_zero,
    reported,
    sum_integral_doubles,
)
from shelfledger.functions.periods import Period
from shelfledger.operators.columns import union_by_name
from shelfledger.silver.rules import PRODUCT_KEY, drop_null_product_keys


def stock_aging(closing: DataFrame, receipts: DataFrame, as_of: date) -> DataFrame:
    """Split each product's stock on hand into aging buckets by days since receipt.

    Assumes FIFO, so remaining stock comes from the latest receipts. Units not covered by receipts from
    the last 180 days fall into the oldest bucket and are valued at the product's average inventory price.
    """
    receipt_ages = receipts.select(
        *PRODUCT_KEY, "quantity", datediff(lit(as_of), "receiving_date").alias("age")
    )
    in_stock = closing.filter("on_hand > 0").select(
        *PRODUCT_KEY, "on_hand", "inventory_value"
    )
    units = F.sum("on_hand")
    value = reported(exact_sum("inventory_value"))

    def units_up_to_age(days: int) -> Column:
        return least(
            units, or_zero(F.sum(when(col("age").between(0, days), col("quantity"))))
        )

    by_product = drop_null_product_keys(
        union_by_name([in_stock, receipt_ages])
    ).groupBy(*PRODUCT_KEY)
    age_buckets = by_product.agg(
        units.alias("end_units"),
        value.alias("end_value"),
        units_up_to_age(30).alias("units_0_30"),
        (units_up_to_age(90) - units_up_to_age(30)).alias("units_31_90"),
        (units_up_to_age(180) - units_up_to_age(90)).alias("units_91_180"),
        (units - units_up_to_age(180)).alias("units_over_180"),
    )
    return age_buckets.filter("end_units > 0").withColumn(
        "value_over_180", expr("end_value * units_over_180 / end_units")
    )


def gross_margin_return_on_inventory(
    costed_sales: DataFrame, opening: DataFrame, closing: DataFrame, period: Period
) -> DataFrame:
    """Compute GMROI per store: the period's profit divided by the average of opening and closing inventory value.

    ``days_of_supply`` is how long the closing stock lasts at the period's daily cost of sales. Sales
    with a null profit are excluded, and each ratio is null unless its denominator is positive.
    """
    is_included = period.contains("sales_date") & col("profit_cents").isNotNull()
    sales_totals = costed_sales.groupBy("store", is_included.alias("counts")).agg(
        sum_integral_doubles("profit_cents").alias("cents"),
        exact_sum("sales_dollars").alias("takings"),
    )
    inputs = [
        sales_totals,
        opening.select("store", col("inventory_value").alias("opened")),
        closing.select("store", col("inventory_value").alias("closed")),
    ]
    by_store = union_by_name(inputs).filter("store IS NOT NULL").groupBy("store")
    totals = by_store.agg(
        reported(Exact.stored("takings").only_if(col("counts")).total()).alias(
            "revenue"
        ),
        from_hundredths(
            or_zero(sum_integral_doubles(when(col("counts"), col("cents"))))
        ).alias("profit"),
        reported(exact_sum("opened")).alias("beg_value"),
        reported(exact_sum("closed")).alias("end_value"),
    )
    avg_inventory = expr("(beg_value + end_value) / 2")
    cost_of_sales = expr("revenue - profit")
    return totals.withColumns(
        {
            "return_on_inventory": when(
                avg_inventory > 0, col("profit") / avg_inventory
            ),
            "days_of_supply": when(
                cost_of_sales > 0, col("end_value") * period.days / cost_of_sales
            ),
        }
    )
