"""Trend reports over a folder of stored silver tables or raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.gold.costing import costed_sales
from shelfledger.silver.tables import Silver
from shelfledger.trends.brands import monthly_growth
from shelfledger.trends.bridge import profit_bridge
from shelfledger.trends.stores import rolling_sales, detect_revenue_anomalies


def store_rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series per store, with rolling revenue and profit and year-to-date profit."""
    return rolling_sales(costed_sales(Silver.over(spark, data_dir)))


def store_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a store's revenue was an outlier for that weekday."""
    return detect_revenue_anomalies(Silver.over(spark, data_dir).sales)


def brand_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's monthly revenue, rank and month-over-month growth."""
    return monthly_growth(Silver.over(spark, data_dir).sales)


def monthly_profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the month-over-month change in profit into volume, price, cost and range effects."""
    return profit_bridge(costed_sales(Silver.over(spark, data_dir)))
