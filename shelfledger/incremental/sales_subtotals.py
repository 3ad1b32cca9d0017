"""The eight gold sales tables, refreshed incrementally without rereading historical sales."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfledger.gold.sales_tables import BRAND_MONTH, ITEM_STORE, STORE_MONTH
from shelfledger.gold.subtotals import (
    MEASURES,
    measures_schema,
    roll_up,
    roll_up_grains,
    to_line_subtotals,
)
from shelfledger.gold.tables import SALES_TABLES
from shelfledger.incremental.monthly_trend import StoredMonthlyTrend
from shelfledger.parallel import parallel_map
from shelfledger.sources import files
from shelfledger.sources.keyed import KeyedTable
from shelfledger.sources.scratch import scratch_scope
from shelfledger.sources.stores import CatalogStore

_KEY_SCHEMA = (
    "brand bigint, description string, size string, classification int, store bigint"
)
_SCHEMA = f"{_KEY_SCHEMA}, {measures_schema(*MEASURES)}"


class StoredSalesSubtotals:
    """Running subtotals per item and store and per month, from which the gold sales tables are derived.

    A sale keeps the cost it was loaded with. If median costs change, a full load is needed to restate it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.items = KeyedTable(spark, files.join(folder, "items"), _SCHEMA, ITEM_STORE)
        self.months = StoredMonthlyTrend(spark, files.join(folder, "months"))

    def add(self, costed_sales: DataFrame, batch_id: int) -> None:
        """Merge a batch of costed sales, reading it only once.

        IDs may arrive in any order. A replayed batch is skipped, and reusing an ID for different sales is
        rejected before anything is written.
        """
        with scratch_scope(self.spark):
            items, *by_month = roll_up_grains(
                to_line_subtotals(costed_sales), ITEM_STORE, STORE_MONTH, BRAND_MONTH
            )
            roll_up_items = partial(roll_up, grain=ITEM_STORE)
            merges = [
                partial(
                    self.items.merge_checked,
                    self.items.checked(items, batch_id),
                    roll_up_items,
                ),
                partial(
                    self.months.add_checked, self.months.checked(*by_month, batch_id)
                ),
            ]
            parallel_map(self.spark, lambda merge: merge(), merges)

    def read(self, name: str) -> DataFrame:
        """Return the named gold sales table, covering all batches loaded so far."""
        return (
            self.months.read()
            if name == "sales_time_series"
            else SALES_TABLES[name](self.items.read())
        )

    def publish(self, gold: CatalogStore) -> None:
        """Overwrite the eight sales tables in the catalog."""
        with scratch_scope(self.spark), gold.publication():
            parallel_map(
                self.spark, lambda name: gold.write(name, self.read(name)), SALES_TABLES
            )
