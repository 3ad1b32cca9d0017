"""Registry of the ten gold tables and their inputs."""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession

from shelfledger.gold import sales_tables, supply_tables
from shelfledger.gold.costing import costed_sales
from shelfledger.gold.sales_tables import (
    BRAND_MONTH,
    ITEM,
    ITEM_STORE,
    STORE_MONTH,
    time_series_subtotals,
)
from shelfledger.gold.subtotals import (
    roll_up,
    roll_up_subset_and_total,
    roll_up_grains,
    to_line_subtotals,
)
from shelfledger.parallel import once
from shelfledger.silver.tables import Silver
from shelfledger.sources.scratch import materialize

SALES_TABLES = {
    "sales_enriched": sales_tables.sales_enriched,
    "product_profitability": sales_tables.product_profitability,
    "brand_profitability": sales_tables.brand_profitability,
    "loss_makers": sales_tables.loss_makers,
    "sales_by_store": sales_tables.sales_by_store,
    "sales_time_series": sales_tables.sales_time_series,
    "size_analysis": sales_tables.size_analysis,
    "classification_performance": sales_tables.classification_performance,
}

GOLD_TABLES = (*SALES_TABLES, "inventory_delta", "vendor_performance")

# The monetary column used for each table's control total. Sales tables use profit.
CONTROL_COLUMNS = dict.fromkeys(SALES_TABLES, "total_profit_dollars") | {
    "sales_enriched": "profit_dollars",
    "sales_time_series": "monthly_profit",
    "inventory_delta": "inventory_value_change",
    "vendor_performance": "total_purchase_spend",
}

# Tables aggregated across all stores and months.
_CHAIN_WIDE_TABLES = (
    "product_profitability",
    "brand_profitability",
    "size_analysis",
    "classification_performance",
)


class Subtotals(NamedTuple):
    by_item_and_store: DataFrame
    by_month: DataFrame


def prior_and_current_subtotals(silver: Silver, is_prior: Column) -> list[Subtotals]:
    """Materialize subtotals for the sales matching ``is_prior`` and for all sales. Each sale is costed once."""
    sales = to_line_subtotals(costed_sales(silver))
    snapshots = roll_up_subset_and_total(
        sales, is_prior, ITEM_STORE, STORE_MONTH, only_listed=[BRAND_MONTH]
    )
    return [
        Subtotals(items, time_series_subtotals(*by_month))
        for items, *by_month in snapshots
    ]


class Gold:
    """The gold tables as DataFrames over a silver layer.

    Args:
        share_subtotals: set this when several tables will be read. Sales are then read, costed and
            aggregated once, and all eight sales tables are built from the materialized subtotals.
        subtotals: previously materialized subtotals of the layer's sales, if available.
    """

    def __init__(
        self,
        silver: Silver,
        share_subtotals: bool = False,
        subtotals: Subtotals | None = None,
    ):
        self.spark = silver.spark
        self.silver = silver
        self.share_subtotals = share_subtotals or subtotals is not None
        self._subtotals = once(lambda: subtotals or self._add_up_sales())
        self._item_subtotals = once(self._add_up_stores)

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, share_subtotals: bool = False
    ) -> Self:
        """Create the gold layer from a directory of persisted silver tables or raw tables."""
        return cls(Silver.over(spark, data_dir), share_subtotals)

    def read(self, name: str) -> DataFrame:
        silver = self.silver
        if name == "inventory_delta":
            return supply_tables.inventory_delta(
                silver.beg_inventory, silver.end_inventory, silver.receipts
            )
        if name == "vendor_performance":
            return supply_tables.vendor_performance(silver.purchases)
        subtotals = self.subtotals_behind(name)
        if self.share_subtotals:
            if name == "sales_enriched":
                return sales_tables.enriched_items(subtotals)
            if name == "sales_by_store":
                return sales_tables.sales_by_store(subtotals, condensed=True)
            if name == "loss_makers":
                subtotals = sales_tables.loss_maker_candidates(
                    subtotals, self._item_subtotals()
                )
        return SALES_TABLES[name](subtotals)

    def subtotals_behind(self, name: str) -> DataFrame:
        """Return the input subtotals for the named sales table. They cover every sale."""
        if name in _CHAIN_WIDE_TABLES and self.share_subtotals:
            return self._item_subtotals()
        subtotals = self._subtotals()
        return (
            subtotals.by_month
            if name == "sales_time_series"
            else subtotals.by_item_and_store
        )

    def _add_up_sales(self) -> Subtotals:
        sales = to_line_subtotals(costed_sales(self.silver))
        if not self.share_subtotals:
            return Subtotals(sales, sales)
        items, *by_month = roll_up_grains(
            sales, ITEM_STORE, STORE_MONTH, only_listed=[BRAND_MONTH]
        )
        return Subtotals(items, time_series_subtotals(*by_month))

    def _add_up_stores(self) -> DataFrame:
        return materialize(roll_up(self._subtotals().by_item_and_store, ITEM))
