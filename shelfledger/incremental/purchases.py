"""The incrementally maintained silver purchases table."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.silver.rules import PURCHASES
from shelfledger.silver.tables import cost_purchases
from shelfledger.sources import files
from shelfledger.sources.keyed import KeyedTable


class StoredPurchases:
    """Silver purchases that match a full rebuild, regardless of how batches are split or replayed.

    The receiving date is part of the key, so a batch reads only the dates and writes only the keys it contains.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            f"{PURCHASES.extract.clean_schema}, cost_per_unit double, total_cost double"
        )
        self.table = KeyedTable(
            spark,
            files.join(folder, "purchases"),
            schema,
            PURCHASES.key,
            day="receiving_date",
        )

    def merge(self, raw_purchases: DataFrame, price_list: DataFrame) -> None:
        """Clean, cost and merge raw purchase lines. Key conflicts are resolved by the silver deduplication rule."""
        self.table.merge(
            cost_purchases(PURCHASES.clean(raw_purchases), price_list),
            PURCHASES.deduplicate,
        )

    def read(self) -> DataFrame:
        return self.table.read()
