"""The incrementally maintained price list."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.pricing.changes import (
    PRICE_CHANGE_SCHEMA,
    deciding_changes,
    initial_prices,
    filter_valid_changes,
)
from shelfledger.silver.rules import PRODUCT_KEY
from shelfledger.sources import files
from shelfledger.sources.keyed import KeyedTable


class StoredPriceList:
    """A price list that accepts batches of updates in any order.

    A deleted entry is retained as a tombstone with a null price, so that an older, late-arriving
    update cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, files.join(folder, "prices"), PRICE_CHANGE_SCHEMA, PRODUCT_KEY
        )

    def start_from(self, price_list: DataFrame) -> None:
        """Load a silver price list as the initial snapshot that precedes all updates."""
        self.table.merge(initial_prices(price_list), deciding_changes)

    def merge(self, raw_updates: DataFrame) -> None:
        """Apply a raw batch of inserts, price updates and deletes."""
        self.table.merge(filter_valid_changes(raw_updates), deciding_changes)

    def read(self) -> DataFrame:
        """Return the currently listed products, each with the update that set its price, if any."""
        return self.table.read().filter("price IS NOT NULL")
