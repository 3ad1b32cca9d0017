"""Backfills of incremental tables from a directory of raw tables.

Without ``table_dir``, tables are written to scratch space and last for the lifetime of the application.
A directory that was populated from different sales data is rejected.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfledger.gold.costing import with_cost_and_profit, build_cost_lookup
from shelfledger.gold.tables import SALES_TABLES
from shelfledger.incremental.batches import quarterly_batches
from shelfledger.incremental.monthly_trend import StoredMonthlyTrend
from shelfledger.incremental.redelivery import StoredSalesDeliveries
from shelfledger.incremental.sales_subtotals import StoredSalesSubtotals
from shelfledger.silver.tables import Silver
from shelfledger.sources.extracts import RawTables
from shelfledger.sources.scratch import new_scratch_path
from shelfledger.sources.stores import CatalogStore

# By default, the initial load covers three quarters of the business year and the rest is loaded incrementally.
BUILT_ON = date(2024, 10, 1)


def _costed_batches(
    spark: SparkSession, data_dir: str, day: date
) -> tuple[DataFrame, DataFrame]:
    """Split costed sales into those loaded before ``day`` and those loaded on or after it."""
    silver = Silver.over(spark, data_dir)
    costs = build_cost_lookup(silver)
    is_prior = col("loaded_at") < lit(day).cast("timestamp_ntz")
    return with_cost_and_profit(
        silver.sales.filter(is_prior), costs
    ), with_cost_and_profit(silver.sales.filter(~is_prior), costs)


def time_series_late_refresh(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    built_on: date = BUILT_ON,
) -> DataFrame:
    """Build the monthly trend as of ``built_on``, refresh it with all later loads and report the changes."""
    initial_batch, incremental_batch = _costed_batches(spark, data_dir, built_on)
    trend = StoredMonthlyTrend(
        spark, table_dir or new_scratch_path(spark, "monthly_trend")
    )
    trend.add(initial_batch, batch_id=0)
    return trend.refresh_report(trend.add(incremental_batch, batch_id=1))


def csv_redelivery_replace(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Load all delivered sales files in quarterly batches and report the active delivery of each."""
    deliveries = StoredSalesDeliveries(
        spark, table_dir or new_scratch_path(spark, "deliveries")
    )
    for batch in quarterly_batches(RawTables(spark, data_dir).read("csv_files")):
        deliveries.load(batch)
    return deliveries.summary()
