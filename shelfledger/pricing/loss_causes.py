"""Root cause analysis for loss-making products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from shelfledger.functions.money import (
    Exact,
    exact_sum,
    from_hundredths,
    line_total,
    or_zero,
    reported,
    sum_integral_doubles,
)
from shelfledger.gold.sales_tables import PRODUCT_SIZE

SALE_KINDS = ("full_price", "discount", "giveaway", "return")


def _sale_kind() -> Column:
    quantity = col("sales_quantity")
    dollars = col("sales_dollars")
    return (
        when(quantity < 0, "return")
        .when(dollars == 0, "giveaway")
        .when(dollars < line_total("sales_price", quantity), "discount")
        .otherwise("full_price")
    )


def explain_losses(costed_sales_df: DataFrame) -> DataFrame:
    """Break down each loss-making product's profit by sale type, since only a loss at full price calls for repricing.

    ``main_cause`` is the sale type with the largest loss, with ties broken alphabetically. ``break_even_rise_pct``
    is the revenue increase needed to break even at the same volume, and is null unless revenue is positive.
    """
    subtotals_df = costed_sales_df.groupBy(
        *PRODUCT_SIZE, _sale_kind().alias("kind")
    ).agg(
        sum_integral_doubles("profit_cents").alias("cents"),
        exact_sum("sales_dollars").alias("revenue"),
    )
    profit_cents = sum_integral_doubles("cents")
    revenue = reported(Exact.stored("revenue").total())

    def sum_profit(sale_type: str) -> Column:
        return from_hundredths(
            or_zero(F.sum(when(col("kind") == sale_type, col("cents"))))
        )

    product_totals_df = subtotals_df.groupBy(*PRODUCT_SIZE).agg(
        from_hundredths(profit_cents).alias("total_profit_dollars"),
        *(
            sum_profit(sale_type).alias(f"{sale_type}_profit")
            for sale_type in SALE_KINDS
        ),
        F.min(struct(or_zero("cents"), "kind"))["kind"].alias("main_cause"),
        when(revenue > 0, -profit_cents / revenue).alias("break_even_rise_pct"),
    )
    return product_totals_df.filter("total_profit_dollars < 0")
