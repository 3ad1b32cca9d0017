"""Assortment reports computed from a directory of silver or raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.assortment.classes import classify_abc
from shelfledger.assortment.delisting import impact_of_delisting
from shelfledger.assortment.families import brand_families
from shelfledger.assortment.tastes import recommend_products
from shelfledger.gold.costing import costed_sales
from shelfledger.gold.subtotals import roll_up, to_line_subtotals
from shelfledger.silver.rules import PRODUCT_KEY
from shelfledger.silver.tables import Silver
from shelfledger.sources.scratch import materialize


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify items as A, B or C by cumulative revenue share."""
    return classify_abc(Silver.over(spark, data_dir).sales)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group brand numbers into product families and compute each family's revenue."""
    silver = Silver.over(spark, data_dir)
    return brand_families(
        silver.sales,
        silver.with_repeats("purchases"),
        silver.with_repeats("purchase_prices"),
    )


def assortment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten profitable products for each store to add, using collaborative filtering on sales."""
    silver = Silver.over(spark, data_dir)
    sales = to_line_subtotals(costed_sales(silver)).select(
        "store", *PRODUCT_KEY, "units", "profit_cents"
    )
    subtotals = materialize(roll_up(sales, ["store", *PRODUCT_KEY]))
    return recommend_products(
        subtotals,
        materialize(silver.end_inventory.select("store", *PRODUCT_KEY, "on_hand")),
    )


def delisting_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue, profit and stock impact per store of dropping the loss makers flagged for delisting."""
    silver = Silver.over(spark, data_dir)
    return impact_of_delisting(
        to_line_subtotals(costed_sales(silver)), silver.end_inventory
    )
