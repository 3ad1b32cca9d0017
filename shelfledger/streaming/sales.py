"""Streaming jobs for point-of-sale line items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff
from pyspark.sql.streaming import DataStreamWriter

from shelfledger.functions.money import exact_sum, or_zero, reported
from shelfledger.gold.costing import with_cost_and_profit
from shelfledger.gold.sales_tables import PRODUCT_SIZE, with_recommendation
from shelfledger.gold.subtotals import (
    TOTAL_MEASURES,
    exact_revenue,
    figure,
    headline_figures,
    measures_schema,
    roll_up,
    to_line_subtotals,
)
from shelfledger.operators.joins import Lookup
from shelfledger.silver.rules import SALES
from shelfledger.sources.keyed import KeyedTable
from shelfledger.streaming.job import MergingJob, StreamJob
from shelfledger.trends.stores import STORE_DAY_KEY

_LOSSES_SCHEMA = (
    "brand bigint, description string, size string, total_units_sold bigint, total_revenue double, "
    "total_profit_dollars double, avg_margin_pct double, recommendation string"
)


def _subtotals(raw_sales: DataFrame, costs: Lookup) -> DataFrame:
    return to_line_subtotals(with_cost_and_profit(SALES.clean(raw_sales), costs))


class SalesIngest(StreamJob):
    """Appends incoming sales to a silver table. Spark's file sink provides exactly-once semantics.

    Args:
        partition_by_day: partition the table by ``sales_date`` so that date-range queries can prune partitions.
    """

    sources = (SALES.extract,)

    def __init__(
        self, spark: SparkSession, folder: str, partition_by_day: bool = False
    ):
        super().__init__(spark, folder)
        self.by_day = partition_by_day

    def _writer(self, raw_sales: DataFrame) -> DataStreamWriter:
        writer = (
            SALES.clean(raw_sales)
            .writeStream.format("parquet")
            .option("path", self._path("sales"))
        )
        return writer.partitionBy("sales_date") if self.by_day else writer

    def read(self) -> DataFrame:
        sales = self.spark.read.schema(SALES.extract.clean_schema).parquet(
            self._path("sales")
        )
        return sales.select(*SALES.extract.raw_types)

    def arrival_report(self, late_after_days: int = 1) -> DataFrame:
        """Return row counts, late-arrival metrics and revenue per load date."""
        load_date = col("loaded_at").cast("date")
        delay_days = datediff(load_date, "sales_date")
        by_load_date = self.read().groupBy(load_date.alias("load_date"))
        return by_load_date.agg(
            count("*").alias("row_count"),
            count_if(col("sales_date").isNull()).alias("undated_rows"),
            count_if(delay_days > late_after_days).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
            reported(exact_sum("sales_dollars")).alias("revenue"),
        )


class StoreDailyProfit(MergingJob):
    """Maintains revenue and profit per store and sales date. Late-arriving sales are included with no cutoff."""

    sources = (SALES.extract,)

    def __init__(self, spark: SparkSession, folder: str, costs: Lookup):
        super().__init__(spark, folder)
        self.costs = costs
        schema = f"store bigint, sales_date date, {measures_schema('lines', *TOTAL_MEASURES)}"
        self.days = KeyedTable(spark, self._path("store_days"), schema, STORE_DAY_KEY)

    def events(self, raw_sales: DataFrame) -> DataFrame:
        return roll_up(_subtotals(raw_sales, self.costs), STORE_DAY_KEY).select(
            *self.days.schema.names
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        self.days.upsert(events.filter("sales_date IS NOT NULL"))

    def read(self) -> DataFrame:
        return self.days.read().select(
            *STORE_DAY_KEY,
            figure("transaction_count"),
            figure("total_units_sold"),
            exact_revenue().to_double().alias("total_revenue"),
            figure("total_profit_dollars"),
        )


class LossMakerMonitor(MergingJob):
    """Maintains a table of products with negative cumulative profit, deleting those that reach break-even.

    Running totals are kept for all products, since any of them can become unprofitable later.
    """

    sources = (SALES.extract,)

    def __init__(self, spark: SparkSession, folder: str, costs: Lookup):
        super().__init__(spark, folder)
        self.costs = costs
        self.losses = KeyedTable(
            spark, self._path("loss_makers"), _LOSSES_SCHEMA, PRODUCT_SIZE
        )

    def events(self, raw_sales: DataFrame) -> DataFrame:
        return roll_up(_subtotals(raw_sales, self.costs), PRODUCT_SIZE).select(
            *PRODUCT_SIZE, *headline_figures()
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        self.losses.upsert(
            with_recommendation(events), deleted=or_zero("total_profit_dollars") >= 0
        )

    def read(self) -> DataFrame:
        return self.losses.read()
