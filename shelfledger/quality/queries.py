"""Data quality reports over a directory of raw tables. Reports that do not need raw values also accept silver tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfledger.gold.costing import costed_sales
from shelfledger.gold.tables import Gold
from shelfledger.operators.columns import union_by_name
from shelfledger.quality.bad_values import validate_types
from shelfledger.quality.consistency import (
    find_conflicting_purchases,
    find_coverage_gaps,
)
from shelfledger.quality.distortions import find_suspected_resends, volume_errors
from shelfledger.quality.exposure import fallback_cost_exposure
from shelfledger.quality.profiling import profile_columns
from shelfledger.quality.reconciliation import reconcile_all
from shelfledger.silver.tables import Silver
from shelfledger.sources.extracts import EXTRACTS, RawTables
from shelfledger.sources.stores import FolderStore


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, cardinality, length and skew for every column of the six extracts."""
    raw = RawTables(spark, data_dir)
    return union_by_name(
        profile_columns(raw.read(name)).select(
            lit(extract.raw_name).alias("table_name"), "*"
        )
        for name, extract in EXTRACTS.items()
    )


def raw_type_validation(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Count unparseable values per column and write the affected rows to ``quarantine_dir``."""
    return validate_types(
        RawTables(spark, data_dir), FolderStore.at(spark, quarantine_dir)
    )


def purchase_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate purchase keys with conflicting values."""
    return find_conflicting_purchases(RawTables(spark, data_dir).read("purchases"))


def product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products that are sold, purchased, listed or stocked but missing from another extract."""
    return find_coverage_gaps(Silver.over(spark, data_dir))


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each gold table's profit against source sales and report how much the table excludes."""
    gold = Gold.over(spark, data_dir, share_subtotals=True)
    return reconcile_all(published=gold, source=gold)


def cost_fallback_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue and profit of sales costed with the flat fallback instead of purchase records."""
    return fallback_cost_exposure(costed_sales(Silver.over(spark, data_dir)))


def sales_resend_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each store's monthly sales may come from resent duplicate lines."""
    return find_suspected_resends(Silver.over(spark, data_dir).sales)


def volume_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dashboard's estimated volumes with those parsed from size labels."""
    return volume_errors(Silver.over(spark, data_dir).sales)
