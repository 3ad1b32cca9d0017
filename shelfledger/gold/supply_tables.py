"""The inventory and vendor dashboard tables."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    datediff,
    greatest,
    lit,
    when,
)

from shelfledger.functions.money import (
    Exact,
    to_exact,
    exact_sum,
    extended_sum,
    or_zero,
    round_to_double,
    rounded_mean,
)
from shelfledger.silver.rules import PRODUCT_KEY

# Closing stock above this multiple of opening stock is overstock.
OVERSTOCK_RATIO = Decimal("1.2")
UNKNOWN_VENDOR = "Unknown"


def _aggregate_stock(inventory: DataFrame, prefix: str) -> DataFrame:
    """Sum units per product and size, and value them at the unweighted average inventory price."""
    units = F.sum("on_hand")
    value = exact_sum("price") * units / count("*")
    counted = inventory.filter("on_hand IS NOT NULL")
    return counted.groupBy(*PRODUCT_KEY, "size").agg(
        units.alias(f"{prefix}_units"), value.alias(f"{prefix}_value")
    )


def inventory_delta(
    opening: DataFrame,
    closing: DataFrame,
    purchases: DataFrame,
    overstock_ratio: Decimal = OVERSTOCK_RATIO,
) -> DataFrame:
    """Compute the change in units and value between two inventory snapshots, for items in stock in either.

    Items with a null description or size do not match in the join, so they get one row per snapshot.
    A product with several vendors shows the first alphabetically.
    """
    opening_units = or_zero("opening_units")
    closing_units = or_zero("closing_units")
    joined = _aggregate_stock(opening, "opening").join(
        _aggregate_stock(closing, "closing"), [*PRODUCT_KEY, "size"], "full"
    )
    vendors = purchases.groupBy(*PRODUCT_KEY).agg(
        F.min("vendor_name").alias("vendor_name")
    )
    is_overstocked = closing_units > opening_units * lit(overstock_ratio)
    value_change = (
        Exact.stored("closing_value").or_zero()
        - Exact.stored("opening_value").or_zero()
    )
    in_stock = joined.filter(greatest(opening_units, closing_units) > 0)
    return in_stock.join(vendors, list(PRODUCT_KEY), "left").select(
        *PRODUCT_KEY,
        "size",
        coalesce("vendor_name", lit(UNKNOWN_VENDOR)).alias("vendor_name"),
        opening_units.alias("beg_on_hand"),
        closing_units.alias("end_on_hand"),
        (closing_units - opening_units).alias("inventory_change"),
        round_to_double(value_change).alias("inventory_value_change"),
        when(closing_units == 0, "DEPLETED")
        .when(is_overstocked, "OVERSTOCKED")
        .otherwise("STABLE")
        .alias("stock_status"),
    )


def vendor_performance(purchases: DataFrame) -> DataFrame:
    """Summarize assortment, spend, unit cost and lead time per vendor name. ``total_po_count`` counts lines, not orders."""
    lead_days = datediff("receiving_date", "po_date")
    # Pre-aggregate per product, because two distinct counts expand each input row into three.
    vendor_products = (
        purchases.filter("vendor_name IS NOT NULL")
        .groupBy("vendor_name", *PRODUCT_KEY)
        .agg(
            count("*").alias("lines"),
            extended_sum("cost_per_unit", "quantity").alias("spend"),
            exact_sum("cost_per_unit").alias("cost_sum"),
            count("cost_per_unit").alias("cost_count"),
            F.sum(lead_days).alias("lead_sum"),
            count(lead_days).alias("lead_count"),
        )
    )
    return vendor_products.groupBy("vendor_name").agg(
        count_distinct("brand").alias("brands_supplied"),
        count_distinct("description").alias("skus_supplied"),
        round_to_double(Exact.stored("spend").total()).alias("total_purchase_spend"),
        rounded_mean(Exact.stored("cost_sum").total(), F.sum("cost_count")).alias(
            "avg_cost_per_unit"
        ),
        rounded_mean(to_exact(F.sum("lead_sum")), F.sum("lead_count"), places=1).alias(
            "avg_lead_time_days"
        ),
        F.sum("lines").alias("total_po_count"),
    )
