"""Identify product lines that span multiple brand numbers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, trim, when

from shelfledger.functions.money import Exact, exact_sum, reported
from shelfledger.operators.columns import union_by_name
from shelfledger.operators.components import connected_components_by_key
from shelfledger.operators.joins import lookup_join
from shelfledger.silver.rules import PRODUCT_KEY
from shelfledger.sources.scratch import materialize


def brand_families(sales: DataFrame, *other_tables: DataFrame) -> DataFrame:
    """Assign each brand to a family: the connected component of brands linked by shared descriptions.

    The relationship is many-to-many: relabelling gives a brand several descriptions, and different bottle sizes
    give a description several brands. ``other_tables`` supply additional product keys. Blank descriptions
    do not link brands.
    """
    product_rows = union_by_name(
        [
            sales.select(*PRODUCT_KEY, "sales_dollars"),
            *(df.select(*PRODUCT_KEY) for df in other_tables),
        ]
    )
    label = when(trim("description") != "", col("description")).alias("label")
    grouped = product_rows.filter("brand IS NOT NULL").groupBy("brand", label)
    brand_labels = materialize(grouped.agg(exact_sum("sales_dollars").alias("revenue")))

    brand_revenue = brand_labels.groupBy("brand").agg(
        Exact.stored("revenue").total().alias("revenue")
    )
    members = brand_revenue.join(
        connected_components_by_key(brand_labels, "brand", "label", "family_id"),
        "brand",
        "left",
    )
    members = members.withColumn("family_id", coalesce("family_id", "brand"))
    families = members.groupBy("family_id").agg(
        count("*").alias("family_brands"),
        reported(Exact.stored("revenue").total()).alias("family_revenue"),
    )
    return lookup_join(
        members.select("brand", "family_id"), families, ["family_id"], "inner"
    )
