"""The six silver tables."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from shelfledger.functions.money import line_total, round_amount
from shelfledger.functions.periods import Period
from shelfledger.operators.columns import filter_without_pushdown
from shelfledger.operators.joins import lookup_join
from shelfledger.silver.rules import PRODUCT_KEY, PURCHASES, RULES
from shelfledger.sources import files
from shelfledger.sources.extracts import RawTables
from shelfledger.sources.stores import FolderStore, TableSource


def with_stock_value(inventory_df: DataFrame) -> DataFrame:
    """Add ``total_cost`` and ``inventory_value``, both computed as units on hand times price."""
    valued_df = inventory_df.withColumn("total_cost", line_total("price", "on_hand"))
    return valued_df.withColumn("inventory_value", col("total_cost"))


def with_list_price(
    lines_df: DataFrame, prices_df: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Add ``list_price`` to purchase lines; it is null for unlisted products."""
    list_prices_df = prices_df.select(*PRODUCT_KEY, col("price").alias("list_price"))
    return lookup_join(lines_df, list_prices_df, PRODUCT_KEY, skewed_like=skewed_like)


def with_line_cost(lines_df: DataFrame) -> DataFrame:
    """Add unit and total cost to purchase lines using ``list_price``, falling back to ``purchase_price``."""
    costed_df = lines_df.withColumn(
        "cost_per_unit",
        round_amount(coalesce("list_price", "purchase_price"), places=4),
    )
    return costed_df.withColumn("total_cost", line_total("cost_per_unit", "quantity"))


def cost_purchases(
    lines_df: DataFrame, prices_df: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Add ``cost_per_unit`` and ``total_cost`` to cleaned purchase lines."""
    return with_line_cost(with_list_price(lines_df, prices_df, skewed_like)).drop(
        "list_price"
    )


class Silver(ABC):
    """The silver tables as DataFrames, each built lazily on first access.

    Also exposes narrower views of the purchases table. They contain the same rows, but let jobs
    that read from bronze skip cleaning unused columns.
    """

    def __init__(self, source: TableSource):
        self.spark = source.spark
        self.source = source

    @staticmethod
    def over(spark: SparkSession, data_dir: str) -> "Silver":
        """Open the Parquet or Delta silver tables in ``data_dir``, falling back to cleaning its raw tables."""
        sales_path = files.join(data_dir, "sales")
        if not files.exists(spark, sales_path):
            return CleanedBronze(RawTables(spark, data_dir))
        is_delta = files.exists(spark, files.join(sales_path, "_delta_log"))
        return StoredSilver(
            FolderStore(spark, data_dir, "delta" if is_delta else "parquet")
        )

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read one of the six silver tables by name."""

    def with_repeats(self, name: str) -> DataFrame:
        """Read a table that may contain duplicate keys, for jobs that only check which keys exist."""
        return self.read(name)

    def sales_in(self, period: Period) -> DataFrame:
        """Return the sales in a period, pruning stored files and partitions outside it."""
        return self.sales.filter(period.contains("sales_date"))

    @cached_property
    def sales(self) -> DataFrame:
        """All point-of-sale lines. Not deduplicated, since identical rows can be separate sales."""
        return self.read("sales")

    @cached_property
    def purchase_prices(self) -> DataFrame:
        """The lowest positive list price of each product."""
        return self.read("purchase_prices")

    @cached_property
    def purchases(self) -> DataFrame:
        """One row per delivery of a product on a purchase order, with its cost."""
        return self.read("purchases")

    @cached_property
    def invoice_purchases(self) -> DataFrame:
        """One row per vendor invoice."""
        return self.read("invoice_purchases")

    @cached_property
    def beg_inventory(self) -> DataFrame:
        """Beginning inventory counts with their value."""
        return self.read("beg_inventory")

    @cached_property
    def end_inventory(self) -> DataFrame:
        """Ending inventory counts with their value."""
        return self.read("end_inventory")

    @cached_property
    def purchase_lines(self) -> DataFrame:
        """Purchases view for jobs that do not need the cost columns."""
        return self.purchases

    @cached_property
    def receipts(self) -> DataFrame:
        """Purchases view for jobs that need only the key, vendor name, quantity and purchase price."""
        return self.purchases

    @cached_property
    def costed_receipts(self) -> DataFrame:
        """Receipts with the cost columns added."""
        return self.purchases


class StoredSilver(Silver):
    """Silver tables read directly from storage."""

    def read(self, name: str) -> DataFrame:
        return self.source.read(name)


class CleanedBronze(Silver):
    """Silver tables derived by cleaning bronze on read.

    Args:
        prefilter_duplicates: find duplicate keys in the wide tables (purchases and inventory) first, and shuffle
            only the rows with those keys. Enable this when all columns will be read.
    """

    def __init__(self, source: TableSource, prefilter_duplicates: bool = False):
        super().__init__(source)
        self.sift = prefilter_duplicates

    def read(self, name: str) -> DataFrame:
        if name == "purchases":
            return self._costed(self.purchase_lines)
        if name in ("beg_inventory", "end_inventory"):
            return with_stock_value(
                RULES[name].deduplicate(self.with_repeats(name), self.sift)
            )
        return RULES[name].deduplicate(self.with_repeats(name))

    def with_repeats(self, name: str) -> DataFrame:
        rule = RULES[name]
        return rule.usable(self.source.read(rule.extract.name))

    def sales_in(self, period: Period) -> DataFrame:
        return filter_without_pushdown(self.sales, period.contains("sales_date"))

    @cached_property
    def purchase_lines(self) -> DataFrame:
        return PURCHASES.deduplicate(self._usable_lines, self.sift)

    @cached_property
    def receipts(self) -> DataFrame:
        return PURCHASES.deduplicate_through(self._usable_lines, "purchase_price")

    @cached_property
    def costed_receipts(self) -> DataFrame:
        return self._costed(self.receipts)

    def _costed(self, lines_df: DataFrame) -> DataFrame:
        # Sample for skewed product keys before deduplication to avoid deduplicating twice.
        return cost_purchases(
            lines_df, self.purchase_prices, skewed_like=self._usable_lines
        )

    @cached_property
    def _usable_lines(self) -> DataFrame:
        return self.with_repeats("purchases")
