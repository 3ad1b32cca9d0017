"""Streaming jobs for vendor invoices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, datediff, explode, explode_outer

from shelfledger.operators.columns import union_by_name
from shelfledger.operators.dedup import keep_least
from shelfledger.silver.rules import INVOICES, ORDER_KEY, PURCHASES
from shelfledger.sources.keyed import KeyedTable
from shelfledger.streaming.job import MergingJob

# An invoice matches a delivery if it is dated at most this many days before or after the receiving date.
MAX_DAYS_EARLY = 5
MAX_DAYS_LATE = 30


class InvoiceDeduplicator(MergingJob):
    """Deduplicates invoices to prevent double payment, keeping the earliest-loaded record and a count of copies."""

    sources = (INVOICES.extract,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{INVOICES.extract.clean_schema}, copies bigint"
        self.invoices = KeyedTable(spark, self._path("invoices"), schema, INVOICES.key)

    def events(self, raw_invoices: DataFrame) -> DataFrame:
        dedup_order = ["loaded_at", *INVOICES.preference]
        return keep_least(
            INVOICES.usable(raw_invoices), INVOICES.key, dedup_order, copies=count("*")
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        self.invoices.upsert(events)

    def read(self) -> DataFrame:
        return self.invoices.read()


class InvoiceMatcher(MergingJob):
    """Matches deliveries to invoices, regardless of arrival order.

    The state holds each order's sets of receiving dates and invoice dates, both bounded by the number of calendar days.
    Each micro-batch rematches only the orders it touches and upserts each delivery with its matching invoice dates.
    """

    sources = (PURCHASES.extract, INVOICES.extract)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "vendor_number bigint, po_number bigint, receiving_date date, covered_by array<date>"
        self.deliveries = KeyedTable(
            spark, self._path("deliveries"), schema, [*ORDER_KEY, "receiving_date"]
        )

    def events(self, raw_purchases: DataFrame, raw_invoices: DataFrame) -> DataFrame:
        deliveries = PURCHASES.usable(raw_purchases).select(
            *ORDER_KEY, "receiving_date"
        )
        invoices = INVOICES.usable(raw_invoices).select(*ORDER_KEY, "invoice_date")
        orders = union_by_name([deliveries.dropna(), invoices.dropna()]).groupBy(
            *ORDER_KEY
        )
        return orders.agg(
            collect_set("receiving_date").alias("received"),
            collect_set("invoice_date").alias("billed"),
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        def is_in_match_window(invoice_date: Column) -> Column:
            return datediff(invoice_date, "receiving_date").between(
                -MAX_DAYS_EARLY, MAX_DAYS_LATE
            )

        deliveries = events.withColumn("receiving_date", explode("received"))
        self.deliveries.upsert(
            deliveries.withColumn("covered_by", F.filter("billed", is_in_match_window))
        )

    def read(self) -> DataFrame:
        """Return one row per delivery and matching invoice, with null invoice columns for unmatched deliveries."""
        matches = self.deliveries.read().select(
            *ORDER_KEY,
            "receiving_date",
            explode_outer("covered_by").alias("invoice_date"),
        )
        return matches.withColumn(
            "days_to_invoice", datediff("invoice_date", "receiving_date")
        )
