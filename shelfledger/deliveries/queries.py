"""Queries that validate and load the delivered CSV files in a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.deliveries.inspection import (
    header_columns,
    infer_schemas,
    validation_report,
)
from shelfledger.deliveries.loading import load_deliveries
from shelfledger.sources.extracts import SALES, RawTables
from shelfledger.sources.stores import FolderStore


def _read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).read("csv_files")


def csv_header_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize header fields to snake case and flag name collisions within each file."""
    return header_columns(_read_csv_files(spark, data_dir))


def csv_delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's validation status, missing columns and counts of valid and malformed lines."""
    return validation_report(_read_csv_files(spark, data_dir))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's column types from all of its accepted files."""
    return infer_schemas(_read_csv_files(spark, data_dir))


def csv_sales_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered sales into one typed table, written to ``output_dir`` with its quarantine tables."""
    return load_deliveries(
        _read_csv_files(spark, data_dir), SALES, FolderStore.at(spark, output_dir)
    )
