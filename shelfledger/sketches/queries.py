"""Approximate queries over a folder of silver or raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.gold.costing import costed_sales
from shelfledger.silver.tables import Silver
from shelfledger.sketches import estimates
from shelfledger.sources.stores import FolderStore, write_and_reload_table


def cost_lookup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's median unit cost, with a relative rank error of at most 0.0001."""
    return estimates.approximate_median_costs(
        Silver.over(spark, data_dir).costed_receipts
    )


def assortment_counts_approx(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Estimate distinct brands and SKUs sold by store, month and overall, writing the sketches to ``summary_dir``."""
    sketches_df = estimates.build_assortment_sketches(
        Silver.over(spark, data_dir).sales
    )
    return estimates.estimate_assortment_counts(
        write_and_reload_table(
            FolderStore.at(spark, summary_dir), "range_summaries", sketches_df
        )
    )


def margin_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales margin quantiles per classification and size, to show the spread that a mean hides."""
    return estimates.approximate_margin_percentiles(
        costed_sales(Silver.over(spark, data_dir))
    )


def frequent_brands_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which brands account for at least 2% of each store's transactions."""
    return estimates.frequent_brands(Silver.over(spark, data_dir).sales)
