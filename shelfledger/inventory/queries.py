"""Inventory reports over a directory of persisted silver tables or raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.functions.periods import BUSINESS_YEAR, Period
from shelfledger.gold.costing import costed_sales, median_costs
from shelfledger.inventory.availability import reorder_levels, stockouts
from shelfledger.inventory.capital import gross_margin_return_on_inventory, stock_aging
from shelfledger.inventory.health import idle_stock, shrinkage, turnover
from shelfledger.inventory.transfers import plan_transfers
from shelfledger.inventory.valuation import monthly_fifo_cost, moving_average_costs
from shelfledger.silver.tables import Silver


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory turnover ratio for each product."""
    silver = Silver.over(spark, data_dir)
    return turnover(
        silver.sales,
        median_costs(silver.costed_receipts),
        silver.beg_inventory,
        silver.end_inventory,
    )


def inventory_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units missing from the closing count and their cost."""
    silver = Silver.over(spark, data_dir)
    costs = median_costs(silver.costed_receipts)
    return shrinkage(
        silver.beg_inventory, silver.receipts, silver.sales, silver.end_inventory, costs
    )


def dead_stock(
    spark: SparkSession, data_dir: str, period: Period = BUSINESS_YEAR
) -> DataFrame:
    """Return closing stock that its store has not sold for at least 90 days, with its inventory value."""
    silver = Silver.over(spark, data_dir)
    return idle_stock(silver.end_inventory, silver.sales, as_of=period.last_day)


def stock_transfers(
    spark: SparkSession, data_dir: str, period: Period = BUSINESS_YEAR
) -> DataFrame:
    """Plan transfers of dead stock to understocked stores that sell the product."""
    silver = Silver.over(spark, data_dir)
    return plan_transfers(silver.end_inventory, silver.sales, as_of=period.last_day)


def stockout_spells(
    spark: SparkSession, data_dir: str, period: Period = BUSINESS_YEAR
) -> DataFrame:
    """Return the date ranges in which a product's chain-wide book inventory was zero or negative."""
    silver = Silver.over(spark, data_dir)
    return stockouts(silver.beg_inventory, silver.receipts, silver.sales, period)


def reorder_points(
    spark: SparkSession, data_dir: str, period: Period = BUSINESS_YEAR
) -> DataFrame:
    """Return the stock level at which each product should be reordered."""
    silver = Silver.over(spark, data_dir)
    return reorder_levels(
        silver.sales_in(period),
        silver.purchase_lines,
        silver.end_inventory,
        period.days,
    )


def fifo_cost_of_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly FIFO cost of sales."""
    silver = Silver.over(spark, data_dir)
    return monthly_fifo_cost(silver.beg_inventory, silver.costed_receipts, silver.sales)


def moving_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's moving average unit cost after each receiving date."""
    silver = Silver.over(spark, data_dir)
    return moving_average_costs(
        silver.beg_inventory, silver.costed_receipts, silver.sales
    )


def closing_stock_ageing(
    spark: SparkSession, data_dir: str, period: Period = BUSINESS_YEAR
) -> DataFrame:
    """Return each product's closing stock by aging bucket, as a basis for write-downs."""
    silver = Silver.over(spark, data_dir)
    return stock_aging(silver.end_inventory, silver.receipts, as_of=period.last_day)


def store_inventory_return(
    spark: SparkSession, data_dir: str, period: Period = BUSINESS_YEAR
) -> DataFrame:
    """Return each store's profit per dollar of inventory (GMROI) and closing days of supply."""
    silver = Silver.over(spark, data_dir)
    return gross_margin_return_on_inventory(
        costed_sales(silver), silver.beg_inventory, silver.end_inventory, period
    )
