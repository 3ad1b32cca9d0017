"""Price elasticity of demand."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    ln,
    max_by,
    min_by,
    regr_intercept,
    regr_slope,
    struct,
)

from shelfledger.functions.money import Exact, extended_sum, reported
from shelfledger.functions.periods import month_start
from shelfledger.silver.rules import PRODUCT_KEY, drop_null_product_keys

MIN_MONTHS = 6
MIN_PRICE_SPREAD = Decimal("1.01")


def fit_elasticities(
    sales_df: DataFrame,
    min_months: int = MIN_MONTHS,
    min_price_spread: Decimal = MIN_PRICE_SPREAD,
) -> DataFrame:
    """Fit a log-log OLS regression of monthly units on monthly price per product. Expects non-null sales dates.

    The slope is the percent change in demand per 1% change in price. To ensure a meaningful fit, a product needs
    at least ``min_months`` months of sales and a maximum monthly price above ``min_price_spread`` times its minimum.
    """
    valid_df = drop_null_product_keys(sales_df).filter(
        "sales_quantity > 0 AND sales_price > 0"
    )
    monthly_df = valid_df.groupBy(*PRODUCT_KEY, month_start("sales_date")).agg(
        F.sum("sales_quantity").alias("units"),
        extended_sum("sales_price", "sales_quantity").alias("value"),
    )
    price = reported("value") / col("units")
    totals = struct("value", "units")
    products_df = monthly_df.groupBy(*PRODUCT_KEY).agg(
        count("*").cast("int").alias("month_count"),
        regr_slope(ln("units"), ln(price)).alias("elasticity"),
        regr_intercept(ln("units"), ln(price)).alias("intercept"),
        max_by(totals, price).alias("dearest"),
        min_by(totals, price).alias("cheapest"),
    )
    # Cross-multiply to avoid rounding errors when the price ratio is exactly at the threshold.
    scaled_max_price = Exact.stored("dearest.value") * col("cheapest.units")
    scaled_min_price = Exact.stored("cheapest.value") * col("dearest.units")
    is_eligible = (col("month_count") >= min_months) & (
        scaled_max_price > scaled_min_price * min_price_spread
    )
    return products_df.filter(is_eligible).drop("dearest", "cheapest")
