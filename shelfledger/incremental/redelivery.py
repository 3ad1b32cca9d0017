"""Incremental file ingestion in which a redelivered file replaces its previous version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from shelfledger.deliveries.inspection import with_status
from shelfledger.deliveries.loading import (
    filter_files_for_extract,
    parse_typed_rows,
    delivery_version,
)
from shelfledger.functions.money import exact_sum, or_zero, reported
from shelfledger.operators.columns import union_by_name
from shelfledger.sources import files
from shelfledger.sources.extracts import SALES
from shelfledger.sources.keyed import KeyedTable
from shelfledger.sources.scratch import materialize, scratch_scope

_LOG_SCHEMA = "file_id bigint, file_name string, loaded_at timestamp_ntz, status string"


def _delivery_changes(log: DataFrame, new_deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that become active, flagged ``incoming``, and the logged deliveries they supersede."""
    sources = {"logged": log, "arrived": new_deliveries}
    deliveries = union_by_name(
        df.select("file_name", delivery_version().alias(source))
        for source, df in sources.items()
    )
    latest = deliveries.groupBy("file_name").agg(
        *(F.max(source).alias(source) for source in sources)
    )
    changed_files = latest.filter("logged IS NULL OR arrived > logged")
    unpivoted = changed_files.selectExpr(
        "stack(2, arrived, true, logged, false) AS (delivery, incoming)"
    )
    return unpivoted.filter("delivery IS NOT NULL").select("delivery.*", "incoming")


class StoredSalesDeliveries:
    """The rows from the latest valid delivery of each sales file, and a log of all deliveries.

    A batch upserts the rows of its files and deletes those of the files they supersede. The log is written
    last, so a failed batch can simply be retried before the next one is loaded.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.log = KeyedTable(
            spark, files.join(folder, "log"), _LOG_SCHEMA, ["file_name", "file_id"]
        )
        schema = f"file_id bigint, line_no int, {SALES.clean_schema}, load_date date"
        self.rows = KeyedTable(
            spark,
            files.join(folder, "sales"),
            schema,
            ["file_id", "line_no"],
            day="load_date",
        )

    def load(self, delivered_files: DataFrame) -> None:
        """Load a batch of files. Batches may arrive out of order or be replayed."""
        sales_files = filter_files_for_extract(delivered_files, SALES)
        with scratch_scope(self.spark):
            new_deliveries = materialize(
                with_status(sales_files).select(*self.log.schema.names)
            )
            delivery_changes = materialize(
                _delivery_changes(
                    self.log.matching(new_deliveries, ["file_name"]), new_deliveries
                )
            )
            load_date = {"load_date": col("loaded_at").cast("date")}
            superseded_rows = self.rows.matching(
                delivery_changes.filter("NOT incoming").withColumns(load_date),
                ["file_id"],
            )
            new_rows = parse_typed_rows(
                sales_files.join(
                    delivery_changes.filter("incoming"), "file_id", "semi"
                ),
                SALES,
                "loaded_at",
            )
            row_changes = union_by_name(
                [
                    new_rows.withColumns(load_date),
                    superseded_rows.select(*self.rows.keys, "load_date"),
                ]
            )
            self.rows.upsert(row_changes, deleted=isnull("loaded_at"))
            self.log.upsert(new_deliveries)

    def summary(self) -> DataFrame:
        """Return one row per file name with an active delivery, including its stored row count and revenue."""
        by_file_id = self.rows.read().groupBy("file_id")
        totals = by_file_id.agg(
            count("*").alias("rows"), exact_sum("sales_dollars").alias("revenue")
        )
        by_file_name = self.log.read().groupBy("file_name")
        active_deliveries = by_file_name.agg(
            F.max(delivery_version())["file_id"].alias("file_id"),
            count("*").alias("deliveries"),
        )
        return (
            active_deliveries.filter("file_id IS NOT NULL")
            .join(totals, "file_id", "left")
            .select(
                "file_name",
                "file_id",
                "deliveries",
                or_zero("rows").alias("row_count"),
                reported("revenue").alias("total_revenue"),
            )
        )
