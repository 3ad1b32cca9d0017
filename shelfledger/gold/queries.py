"""Build gold tables from a directory of persisted silver tables or raw tables.

Each ``gold_`` function overwrites one catalog table and returns the reloaded table. If ``database``
is omitted, the table is written to a new database in scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.gold.costing import costed_sales, format_costed_sales, median_costs
from shelfledger.gold.tables import Gold
from shelfledger.silver.tables import Silver
from shelfledger.sources.stores import CatalogStore, write_and_reload_table


def cost_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median unit cost of each purchased product, used in all profit calculations."""
    return median_costs(Silver.over(spark, data_dir).costed_receipts)


def sales_enriched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale with its unit cost, profit and margin."""
    return format_costed_sales(costed_sales(Silver.over(spark, data_dir)))


def _publish(
    spark: SparkSession, data_dir: str, database: str | None, name: str
) -> DataFrame:
    return write_and_reload_table(
        CatalogStore.named(spark, database), name, Gold.over(spark, data_dir).read(name)
    )


def gold_sales_enriched(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish units, revenue, profit and litres per item and store."""
    return _publish(spark, data_dir, database, "sales_enriched")


def gold_product_profitability(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish profit and margin per item, with a rank for each metric."""
    return _publish(spark, data_dir, database, "product_profitability")


def gold_brand_profitability(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish profit and margin per brand, with a rank for each metric."""
    return _publish(spark, data_dir, database, "brand_profitability")


def gold_loss_makers(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish loss-making products with a recommendation to drop, review or monitor each."""
    return _publish(spark, data_dir, database, "loss_makers")


def gold_sales_by_store(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish transaction, brand and SKU counts, revenue, profit and margin per store."""
    return _publish(spark, data_dir, database, "sales_by_store")


def gold_sales_time_series(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish monthly revenue, profit, margin and activity metrics."""
    return _publish(spark, data_dir, database, "sales_time_series")


def gold_inventory_delta(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the change from opening to closing inventory, classified as depleted, overstocked or stable."""
    return _publish(spark, data_dir, database, "inventory_delta")


def gold_vendor_performance(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish assortment size, spend, unit cost and lead time per vendor."""
    return _publish(spark, data_dir, database, "vendor_performance")


def gold_size_analysis(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish brand and SKU counts, profit, margin and average selling price per bottle size."""
    return _publish(spark, data_dir, database, "size_analysis")


def gold_classification_performance(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish brand and SKU counts, revenue, profit and margin for spirits, wine and beer."""
    return _publish(spark, data_dir, database, "classification_performance")
