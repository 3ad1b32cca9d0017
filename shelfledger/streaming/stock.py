"""Book inventory computed from the purchase and sales streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, struct

from shelfledger.functions.money import or_zero
from shelfledger.operators.columns import union_by_name
from shelfledger.silver.rules import (
    PRODUCT_KEY,
    PURCHASES,
    SALES,
    drop_null_product_keys,
)
from shelfledger.sources.keyed import KeyedTable
from shelfledger.streaming.job import MergingJob

_UNIT_COLUMNS = ("opening_units", "received_units", "sold_units")
_POSITION_SCHEMA = (
    "brand bigint, description string, opening_units bigint, received_units bigint, sold_units bigint, "
    "last_movement date"
)

_ENTRY_KEY = (*PURCHASES.key, "is_sale")
_ENTRY_SCHEMA = (
    "vendor_number bigint, po_number bigint, brand bigint, description string, receiving_date date, "
    "is_sale boolean, received_units bigint, sold_units bigint"
)

# Spark's micro-batch IDs start at 0, and the opening inventory is applied before the first batch.
_OPENING_BATCH_ID = -1


def _aggregate_movements(movements: DataFrame) -> DataFrame:
    unit_sums = [or_zero(F.sum(name)).alias(name) for name in _UNIT_COLUMNS]
    return movements.groupBy(*PRODUCT_KEY).agg(
        *unit_sums, F.max("last_movement").alias("last_movement")
    )


class StockPosition(MergingJob):
    """Maintains each product's book inventory across all stores.

    A resent purchase line must be counted once and may correct the quantity. The state therefore has one entry
    per purchase line and one for each product's sales. The quantities already booked for each entry are stored,
    and a micro-batch applies only the deltas to the positions.
    """

    sources = (PURCHASES.extract, SALES.extract)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.positions = KeyedTable(
            spark, self._path("positions"), _POSITION_SCHEMA, PRODUCT_KEY
        )
        self.booked = KeyedTable(
            spark, self._path("booked"), _ENTRY_SCHEMA, _ENTRY_KEY, day="receiving_date"
        )

    def open_with(self, inventory: DataFrame) -> None:
        """Load the opening inventory. Call this before the job first starts; repeated calls are no-ops."""
        self._move(
            drop_null_product_keys(inventory).selectExpr(
                *PRODUCT_KEY, "on_hand AS opening_units"
            ),
            _OPENING_BATCH_ID,
        )

    def events(self, raw_purchases: DataFrame, raw_sales: DataFrame) -> DataFrame:
        line_struct = struct(*PURCHASES.preference_through("quantity")).alias("line")
        deliveries = PURCHASES.usable(raw_purchases).select(*PURCHASES.key, line_struct)
        sales = SALES.clean(raw_sales).select(
            *PRODUCT_KEY, "sales_quantity", "sales_date"
        )
        movements = drop_null_product_keys(
            union_by_name([deliveries, sales])
        ).withColumn("is_sale", isnull("line"))
        return movements.groupBy(*_ENTRY_KEY).agg(
            F.min("line")["quantity"].alias("received_units"),
            F.sum("sales_quantity").alias("sold_units"),
            F.max(coalesce("receiving_date", "sales_date")).alias("last_movement"),
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        negated_units = {name: -col(name) for name in ("received_units", "sold_units")}
        reversals = self.booked.matching(events).withColumns(negated_units)
        # Update positions first: until that write completes, a retry needs the previously booked entries.
        self._move(union_by_name([events, reversals]), batch_id)
        self.booked.upsert(events)

    def read(self) -> DataFrame:
        book_units = expr("opening_units + received_units - sold_units").alias(
            "book_units"
        )
        return self.positions.read().select(
            *PRODUCT_KEY, *_UNIT_COLUMNS, book_units, "last_movement"
        )

    def _move(self, movements: DataFrame, batch_id: int) -> None:
        if batch_id not in self.positions.applied():
            self.positions.merge(
                _aggregate_movements(movements.to(self.positions.schema)),
                _aggregate_movements,
                batch_id,
            )
