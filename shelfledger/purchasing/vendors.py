"""Vendor price variance, profitability and entity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    nullif,
    struct,
    trim,
    upper,
)

from shelfledger.functions.money import (
    Exact,
    extended_sum,
    from_hundredths,
    or_zero,
    reported,
    round_to_double,
    sum_integral_doubles,
)
from shelfledger.functions.periods import month_start
from shelfledger.gold.subtotals import exact_revenue, roll_up
from shelfledger.gold.supply_tables import UNKNOWN_VENDOR
from shelfledger.operators.components import connected_components_by_key
from shelfledger.operators.joins import lookup_join
from shelfledger.silver.rules import PRODUCT_KEY
from shelfledger.silver.tables import with_list_price
from shelfledger.sources.scratch import materialize


def price_variance(purchase_lines: DataFrame, price_list: DataFrame) -> DataFrame:
    """Compare the charged and list-price amounts of listed products per vendor and month."""
    listed_lines = with_list_price(
        purchase_lines.filter("purchase_price > 0"), price_list
    ).filter("list_price IS NOT NULL")
    charged_total = extended_sum("purchase_price", "quantity").round()
    list_total = extended_sum("list_price", "quantity").round()
    return listed_lines.groupBy(
        "vendor_number", month_start("receiving_date").alias("month_start")
    ).agg(
        count("*").alias("line_count"),
        count_if(col("purchase_price") > col("list_price")).alias("lines_above_list"),
        reported(charged_total).alias("charged_dollars"),
        reported(list_total).alias("list_dollars"),
        reported(charged_total - list_total).alias("variance_dollars"),
    )


def main_vendors(purchase_lines: DataFrame) -> DataFrame:
    """Return the vendor that delivered the most units of each product, breaking ties by ascending name."""
    lines_with_vendor = purchase_lines.filter("vendor_name IS NOT NULL")
    vendor_units = lines_with_vendor.groupBy(*PRODUCT_KEY, "vendor_name").agg(
        F.sum("quantity").alias("units")
    )
    top_vendor = F.min(struct(-col("units"), "vendor_name"))
    return vendor_units.groupBy(*PRODUCT_KEY).agg(
        top_vendor["vendor_name"].alias("vendor_name")
    )


def profit_by_vendor(subtotals: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """Attribute sales subtotals to each product's main vendor, so that every sale is counted exactly once."""
    products = roll_up(subtotals, PRODUCT_KEY).join(
        main_vendors(purchase_lines), list(PRODUCT_KEY), "left"
    )
    return products.groupBy(
        coalesce("vendor_name", lit(UNKNOWN_VENDOR)).alias("vendor_name")
    ).agg(
        F.sum("lines").alias("transaction_count"),
        count_if(expr("brand IS NOT NULL AND description IS NOT NULL")).alias(
            "products_sold"
        ),
        or_zero(F.sum("units")).alias("total_units_sold"),
        reported(exact_revenue().total()).alias("total_revenue"),
        from_hundredths(or_zero(sum_integral_doubles("profit_cents"))).alias(
            "total_profit_dollars"
        ),
    )


def resolve_vendor_entities(purchases: DataFrame) -> DataFrame:
    """Map each vendor number to its entity: the connected component of numbers linked by shared names.

    Name matching ignores case and leading or trailing spaces.
    """
    normalized_name = nullif(trim(upper("vendor_name")), lit("")).alias("name")
    by_alias = purchases.filter("vendor_number IS NOT NULL").groupBy(
        "vendor_number", normalized_name
    )
    aliases = materialize(
        by_alias.agg(extended_sum("cost_per_unit", "quantity").alias("spend"))
    )
    resolved = lookup_join(
        aliases,
        connected_components_by_key(aliases, "vendor_number", "name", "vendor_id"),
        ["vendor_number"],
    )
    resolved = resolved.withColumn("vendor_id", coalesce("vendor_id", "vendor_number"))
    entities = resolved.groupBy("vendor_id").agg(
        count_distinct("vendor_number").alias("number_count"),
        count_distinct("name").alias("name_count"),
        or_zero(round_to_double(Exact.stored("spend").total())).alias(
            "total_purchase_spend"
        ),
    )
    return lookup_join(
        resolved.select("vendor_number", "vendor_id").distinct(),
        entities,
        ["vendor_id"],
        "inner",
    )
