"""Purchasing reports over a directory of silver or raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.functions.periods import BUSINESS_YEAR, Period
from shelfledger.gold.costing import costed_sales
from shelfledger.gold.subtotals import to_line_subtotals
from shelfledger.purchasing.orders import landed_costs, reconcile_orders
from shelfledger.purchasing.payables import aged_payables
from shelfledger.purchasing.scorecard import score_vendors
from shelfledger.purchasing.vendors import (
    price_variance,
    profit_by_vendor,
    resolve_vendor_entities,
)
from shelfledger.silver.tables import Silver


def invoice_receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's receipts against its vendor invoices."""
    silver = Silver.over(spark, data_dir)
    return reconcile_orders(silver.purchase_lines, silver.invoice_purchases)


def freight_landed_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit cost of each purchase line, including allocated freight."""
    silver = Silver.over(spark, data_dir)
    return landed_costs(silver.costed_receipts, silver.invoice_purchases)


def open_payables_by_month(
    spark: SparkSession, data_dir: str, period: Period = BUSINESS_YEAR
) -> DataFrame:
    """Report each vendor's unpaid invoices at every month end, by ageing bucket."""
    return aged_payables(Silver.over(spark, data_dir).invoice_purchases, period)


def purchase_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the variance between each vendor's monthly charges and the list prices used for costing."""
    silver = Silver.over(spark, data_dir)
    return price_variance(silver.receipts, silver.purchase_prices)


def vendor_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and profit by the main vendor of each product sold."""
    silver = Silver.over(spark, data_dir)
    return profit_by_vendor(to_line_subtotals(costed_sales(silver)), silver.receipts)


def vendor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve vendor entities across name, number and formatting changes, and report their total spend."""
    return resolve_vendor_entities(Silver.over(spark, data_dir).costed_receipts)


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lead time, billing accuracy, freight percentage and days to pay for each vendor."""
    silver = Silver.over(spark, data_dir)
    return score_vendors(silver.purchase_lines, silver.invoice_purchases)
