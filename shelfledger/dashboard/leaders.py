"""Leaderboards that select the top N rows without ranking the whole table."""

from pyspark.sql import DataFrame

from shelfledger.gold.sales_tables import ITEM, ranking_order
from shelfledger.gold.subtotals import HEADLINE_FIGURES
from shelfledger.operators.ranking import top_n, top_n_per_group

LEADERBOARD_SIZE = 10

_MEASURES = {"profit": "total_profit_dollars", "margin": "avg_margin_pct"}


def top_products(
    products: DataFrame, by: str, count: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``count`` products by ``"profit"`` or ``"margin"``."""
    rank_col = f"rank_by_{by}"
    return top_n(products, ranking_order(_MEASURES[by], ITEM), count, rank_col).select(
        rank_col, *ITEM, *HEADLINE_FIGURES
    )


def top_brands(brands: DataFrame, by: str, count: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``count`` brands by ``"profit"`` or ``"margin"``."""
    rank_col = f"rank_by_{by}"
    ranked = top_n(brands, ranking_order(_MEASURES[by], ["brand"]), count, rank_col)
    return ranked.select(rank_col, "brand", "sku_count", *HEADLINE_FIGURES)


def top_vendors(vendors: DataFrame, count: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``count`` vendors by purchase spend."""
    ranked = top_n(
        vendors,
        ranking_order("total_purchase_spend", ["vendor_name"]),
        count,
        "rank_by_spend",
    )
    return ranked.select(
        "rank_by_spend",
        "vendor_name",
        "total_purchase_spend",
        "avg_lead_time_days",
        "total_po_count",
    )


def top_items_per_store(
    sales_enriched: DataFrame, count: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return each store's top ``count`` items by profit, among those with positive net units sold."""
    eligible_items = sales_enriched.filter("store IS NOT NULL AND sales_quantity > 0")
    ranked = top_n_per_group(
        eligible_items,
        ["store"],
        ranking_order("profit_dollars", ITEM),
        count,
        "rank_in_store",
    )
    return ranked.select(
        "store",
        "rank_in_store",
        *ITEM,
        "sales_quantity",
        "sales_dollars",
        "profit_dollars",
    )
