"""Prepare gold tables for dashboard display. Stored tables are unordered, so they are sorted on read."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from shelfledger.dashboard.measures import apply_slicers
from shelfledger.sources.stores import TableSource

_DESCENDING_SORT_COLUMNS = {
    "sales_enriched": "sales_dollars",
    "sales_by_store": "total_revenue",
    "vendor_performance": "total_purchase_spend",
    "size_analysis": "total_profit_dollars",
    "classification_performance": "total_revenue",
}
_ASCENDING_SORT_COLUMNS = {
    "product_profitability": ["rank_by_profit"],
    "brand_profitability": ["rank_by_profit"],
    "loss_makers": ["total_profit_dollars"],
    "sales_time_series": ["sale_year", "sale_month"],
    "inventory_delta": ["inventory_value_change"],
}


def prepare_for_display(
    gold: TableSource, name: str, **slicers: Collection | None
) -> DataFrame:
    """Read a gold table, apply the slicers and sort it for display, breaking ties by all columns in schema order."""
    table = apply_slicers(gold.read(name), **slicers)
    sort_cols = (
        [desc_nulls_last(_DESCENDING_SORT_COLUMNS[name])]
        if name in _DESCENDING_SORT_COLUMNS
        else _ASCENDING_SORT_COLUMNS[name]
    )
    return table.orderBy(*sort_cols, *table.columns)
