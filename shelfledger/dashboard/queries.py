"""Dashboard reports computed directly from a directory of silver or raw tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from shelfledger.dashboard import leaders, measures
from shelfledger.gold.costing import with_cost_and_profit, median_costs
from shelfledger.gold.sales_tables import brand_totals, product_totals, sales_enriched
from shelfledger.gold.subtotals import to_line_subtotals
from shelfledger.gold.tables import Gold
from shelfledger.silver.tables import Silver


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_totals(
        Gold.over(spark, data_dir).subtotals_behind("product_profitability")
    )


def _brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return brand_totals(
        Gold.over(spark, data_dir).subtotals_behind("brand_profitability")
    )


def _sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return Gold.over(spark, data_dir).read("sales_enriched")


def top_products_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by profit."""
    return leaders.top_products(_products(spark, data_dir), by="profit")


def top_products_by_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by average margin."""
    return leaders.top_products(_products(spark, data_dir), by="margin")


def top_brands_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by profit."""
    return leaders.top_brands(_brands(spark, data_dir), by="profit")


def top_brands_by_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by average margin."""
    return leaders.top_brands(_brands(spark, data_dir), by="margin")


def top_vendors_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vendors by purchase spend."""
    return leaders.top_vendors(Gold.over(spark, data_dir).read("vendor_performance"))


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by profit in each store."""
    return leaders.top_items_per_store(_sales_enriched(spark, data_dir))


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide totals for revenue, profit, units and litres."""
    return measures.totals(_sales_enriched(spark, data_dir)).drop("rows_selected")


def kpi_totals_sliced(
    spark: SparkSession,
    data_dir: str,
    brand: Collection[int] | None = None,
    store: Collection[int] | None = None,
    size: Collection[str] | None = ("750mL", "1.75L"),
    classification: Collection[int] | None = (1, 2),
) -> DataFrame:
    """Return KPI totals filtered by the slicers, defaulting to spirits and wine in the two main bottle sizes."""
    silver = Silver.over(spark, data_dir)
    # Filter first, because Spark does not push predicates down through a salted join.
    sales = measures.apply_slicers(
        silver.sales, brand=brand, store=store, size=size, classification=classification
    )
    return measures.totals(
        sales_enriched(
            to_line_subtotals(
                with_cost_and_profit(sales, median_costs(silver.costed_receipts))
            )
        )
    )


def kpi_slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the KPIs for every combination of the store, size and classification slicers."""
    return measures.build_slicer_cube(_sales_enriched(spark, data_dir))
