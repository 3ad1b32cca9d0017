"""Consistency checks within and across extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit

from shelfledger.operators.columns import union_by_name
from shelfledger.silver.rules import PRODUCT_KEY, PURCHASES, drop_null_product_keys
from shelfledger.sources.stores import TableSource

# Maps each silver table that a product should appear in to its output row count column.
_COVERAGE_COLUMNS = {
    "sales": "sales_rows",
    "purchases": "purchase_rows",
    "purchase_prices": "price_rows",
    "beg_inventory": "beg_rows",
    "end_inventory": "end_rows",
}


def find_conflicting_purchases(bronze_purchases: DataFrame) -> DataFrame:
    """Return purchase keys with conflicting versions, of which silver deduplication keeps only one."""
    versions = (
        PURCHASES.usable(bronze_purchases)
        .groupBy(*PURCHASES.key, *PURCHASES.preference)
        .count()
    )
    key_stats = versions.groupBy(*PURCHASES.key).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("version_count"),
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"),
        F.min("purchase_price").alias("min_price"),
        F.max("purchase_price").alias("max_price"),
    )
    return key_stats.filter("version_count > 1")


def find_coverage_gaps(silver: TableSource) -> DataFrame:
    """Return products missing from sales, purchases, the price list or either inventory snapshot."""
    product_rows = union_by_name(
        drop_null_product_keys(silver.read(table_name)).select(
            *PRODUCT_KEY, lit(index).alias("source")
        )
        for index, table_name in enumerate(_COVERAGE_COLUMNS)
    )
    count_cols = list(_COVERAGE_COLUMNS.values())
    count_exprs = [
        count_if(col("source") == index).alias(name)
        for index, name in enumerate(count_cols)
    ]
    return (
        product_rows.groupBy(*PRODUCT_KEY)
        .agg(*count_exprs)
        .filter(least(*count_cols) == 0)
    )
