"""Price-list reports over a directory of silver or raw tables.

Raw price updates are read from ``updates_dir``, which defaults to ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.gold.costing import costed_sales
from shelfledger.pricing.changes import (
    build_change_log,
    cost_as_of_receipt,
    current_prices,
    build_price_history,
)
from shelfledger.pricing.loss_causes import explain_losses
from shelfledger.pricing.near_matches import suggest_price_list_matches
from shelfledger.pricing.restatement import restate_profit
from shelfledger.silver.tables import Silver
from shelfledger.sources.extracts import RawTables


def _load_price_changes(silver: Silver, updates_dir: str) -> DataFrame:
    return build_change_log(
        silver.purchase_prices,
        RawTables(silver.spark, updates_dir).read("price_updates"),
    )


def price_list_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest price-list entries for sold products that fail to match because of case, spacing or typos."""
    silver = Silver.over(spark, data_dir)
    return suggest_price_list_matches(silver.sales, silver.purchase_prices)


def price_list_history(
    spark: SparkSession, data_dir: str, updates_dir: str | None = None
) -> DataFrame:
    """Return the effective date range of each list price."""
    return build_price_history(
        _load_price_changes(Silver.over(spark, data_dir), updates_dir or data_dir)
    )


def purchases_cost_as_of(
    spark: SparkSession, data_dir: str, updates_dir: str | None = None
) -> DataFrame:
    """Cost each purchase line at the list price as of its receiving date."""
    silver = Silver.over(spark, data_dir)
    return cost_as_of_receipt(
        silver.receipts, _load_price_changes(silver, updates_dir or data_dir)
    )


def profit_restatement(
    spark: SparkSession, data_dir: str, updates_dir: str | None = None
) -> DataFrame:
    """Report the change in each brand's profit after applying all price updates."""
    silver = Silver.over(spark, data_dir)
    new_prices = current_prices(_load_price_changes(silver, updates_dir or data_dir))
    return restate_profit(
        silver.sales, silver.receipts, silver.purchase_prices, new_prices
    )


def loss_maker_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each unprofitable product's loss to shelf price, discounts, giveaways or returns."""
    return explain_losses(costed_sales(Silver.over(spark, data_dir)))
