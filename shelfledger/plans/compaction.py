"""Small-file compaction for tables fragmented by many small loads."""

import copy
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfledger.functions.money import exact_sum, or_zero, reported
from shelfledger.functions.periods import month_start
from shelfledger.sources import files
from shelfledger.sources.stores import TableStore

TARGET_FILE_BYTES = 128 * 1024 * 1024


class CompactionResult(NamedTuple):
    files_before: int
    files_after: int


def _list_file_sizes(store: TableStore, table_name: str) -> DataFrame:
    """Return the size of each data file from the file listing, without reading its contents."""
    files_df = store.spark.read.format("binaryFile").load(
        store.path(table_name), recursiveFileLookup=True
    )
    return files_df.select("length")


def _create_compaction_session(spark: SparkSession, target_bytes: int) -> SparkSession:
    """Create a session with the caller's config that sizes partitions to ``target_bytes``, regardless of file count."""
    compaction_conf = {
        "spark.sql.files.maxPartitionBytes": target_bytes,
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target_bytes,
    }
    session = spark.newSession()
    caller_overrides = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in (caller_overrides | compaction_conf).items():
        # Non-Spark config keys, such as file system options, can always be set.
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session


def compact(
    store: TableStore,
    table_name: str,
    target_bytes: int = TARGET_FILE_BYTES,
    into: TableStore | None = None,
) -> CompactionResult:
    """Rewrite a table into fewer files of about the target size.

    In-place compaction is skipped if no two files together are smaller than the target size.
    The scan itself packs the small files, so rows are shuffled only if the store partitions the table.
    Readers see the old files until the new ones are complete. Concurrent appends are not allowed.

    Args:
        into: an alternative output store. Required for streaming output, since Spark's file sink
            tracks its files in a metadata log.
    """
    if into is None and files.exists(
        store.spark, files.join(store.path(table_name), "_spark_metadata")
    ):
        raise ValueError(
            f"Table {table_name} belongs to a stream; compact it into another store"
        )
    sizes_df = _list_file_sizes(store, table_name)
    files_before = sizes_df.count()
    can_compact = (
        files_before > 1
        and sum(file.length for file in sizes_df.orderBy("length").take(2))
        < target_bytes
    )
    if not can_compact and into is None:
        return CompactionResult(files_before, files_before)
    source_store = copy.copy(store)
    target_store = into or store
    source_store.spark = _create_compaction_session(store.spark, target_bytes)
    target_store.write(
        table_name,
        source_store.read(table_name).coalesce(max(files_before - can_compact, 1)),
    )
    return CompactionResult(
        files_before, _list_file_sizes(target_store, table_name).count()
    )


def compact_sales(
    store: TableStore, table_name: str = "sales", target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a silver sales table and return its monthly control totals with the before and after file counts."""
    result = compact(store, table_name, target_bytes)
    by_month = store.read(table_name).groupBy(
        month_start("sales_date").alias("month_start")
    )
    return by_month.agg(
        F.count("*").alias("row_count"),
        or_zero(F.sum("sales_quantity")).alias("total_units_sold"),
        reported(exact_sum("sales_dollars")).alias("total_revenue"),
        *(
            lit(count).cast("bigint").alias(name)
            for name, count in result._asdict().items()
        ),
    )
