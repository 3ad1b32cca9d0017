"""Entry points that run the forecasts and models on a directory of silver or raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfledger.functions.periods import BUSINESS_YEAR, Period
from shelfledger.gold.costing import costed_sales, median_costs
from shelfledger.models.demand import forecast_demand
from shelfledger.models.elasticity import fit_elasticities
from shelfledger.models.lead_time import forecast_lead_times
from shelfledger.models.loss_risk import score_loss_risk
from shelfledger.models.segments import segment_stores
from shelfledger.models.store_effects import mix_adjusted_margins
from shelfledger.models.unit_cost import predict_unit_costs
from shelfledger.silver.tables import Silver

# Default holdout period and cutoff within the business year, used to evaluate forecast accuracy.
LAST_QUARTER = Period(date(2024, 10, 1), BUSINESS_YEAR.last_day)
FIRST_NOVEMBER_MONDAY = date(2024, 11, 4)


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FIRST_NOVEMBER_MONDAY
) -> DataFrame:
    """Return forecast and actual weekly units per product for the four weeks starting at the cutoff."""
    return forecast_demand(Silver.over(spark, data_dir).sales, cutoff)


def unit_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a unit cost for every product sold, to replace the fallback ratio for products with no purchases."""
    silver = Silver.over(spark, data_dir)
    return predict_unit_costs(silver.sales, median_costs(silver.costed_receipts))


def lead_time_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER.first_day
) -> DataFrame:
    """Return predicted and actual days to first delivery for orders placed on or after the cutoff."""
    return forecast_lead_times(Silver.over(spark, data_dir).purchase_lines, cutoff)


def loss_maker_risk(
    spark: SparkSession, data_dir: str, period: Period = LAST_QUARTER
) -> DataFrame:
    """Predict each product's probability of a loss in the period from its earlier sales."""
    return score_loss_risk(costed_sales(Silver.over(spark, data_dir)), period)


def price_elasticity(
    spark: SparkSession, data_dir: str, period: Period = BUSINESS_YEAR
) -> DataFrame:
    """Estimate each product's price elasticity of demand."""
    return fit_elasticities(Silver.over(spark, data_dir).sales_in(period))


def store_margin_mix_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's margin, both unadjusted and adjusted to the chain-wide brand mix."""
    return mix_adjusted_margins(costed_sales(Silver.over(spark, data_dir)))


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by bottle size mix."""
    return segment_stores(Silver.over(spark, data_dir).sales)
