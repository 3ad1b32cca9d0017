"""Clean a raw table, overwrite its silver table and return the stored result.

If ``silver_dir`` is omitted, the table is written to temporary storage for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.silver.tables import CleanedBronze
from shelfledger.sources.extracts import RawTables
from shelfledger.sources.stores import FolderStore, write_and_reload_table


def _build_silver_table(
    spark: SparkSession, data_dir: str, silver_dir: str | None, name: str
) -> DataFrame:
    return write_and_reload_table(
        FolderStore.at(spark, silver_dir),
        name,
        CleanedBronze(RawTables(spark, data_dir)).read(name),
    )


def silver_sales(
    spark: SparkSession, data_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Build the sales table, keeping every line, with parsed dates and finite amounts."""
    return _build_silver_table(spark, data_dir, silver_dir, "sales")


def silver_purchase_prices(
    spark: SparkSession, data_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Build the price list with one positive price per product."""
    return _build_silver_table(spark, data_dir, silver_dir, "purchase_prices")


def silver_invoice_purchases(
    spark: SparkSession, data_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Build the invoices table with one typed row per vendor invoice."""
    return _build_silver_table(spark, data_dir, silver_dir, "invoice_purchases")


def silver_purchases(
    spark: SparkSession, data_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Build the purchases table with one typed row per delivered line, costed from the price list."""
    return _build_silver_table(spark, data_dir, silver_dir, "purchases")


def silver_beg_inventory(
    spark: SparkSession, data_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Build the opening inventory snapshot with one row per inventory ID, including its stock value."""
    return _build_silver_table(spark, data_dir, silver_dir, "beg_inventory")


def silver_end_inventory(
    spark: SparkSession, data_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Build the closing inventory snapshot with one row per inventory ID, including its stock value."""
    return _build_silver_table(spark, data_dir, silver_dir, "end_inventory")
