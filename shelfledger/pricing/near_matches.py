"""Fuzzy matching of unlisted sold products to price-list entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lower, regexp_replace, trim

from shelfledger.operators.dedup import keep_least
from shelfledger.operators.fuzzy import HOT_BLOCK_THRESHOLD, fuzzy_join
from shelfledger.silver.rules import PRODUCT_KEY, drop_null_product_keys
from shelfledger.sources.scratch import materialize


def _normalize_description(description_col: str) -> Column:
    return regexp_replace(trim(lower(description_col)), " +", " ")


def suggest_price_list_matches(
    sales: DataFrame,
    price_list: DataFrame,
    hot_block_threshold: int = HOT_BLOCK_THRESHOLD,
) -> DataFrame:
    """Match each unlisted sold product to the closest same-brand entry within an edit distance of two.

    Case and extra spaces are ignored. Ties are broken by description in ascending order.
    """
    sold_products = (
        drop_null_product_keys(sales)
        .groupBy(*PRODUCT_KEY)
        .agg(count("*").alias("sales_rows"))
    )
    unlisted = materialize(
        sold_products.join(price_list, list(PRODUCT_KEY), "anti").withColumn(
            "probe", _normalize_description("description")
        )
    )
    listed = price_list.select(
        "brand",
        _normalize_description("description").alias("entry"),
        col("description").alias("listed_description"),
        "price",
    )
    entries = materialize(
        keep_least(listed, ["brand", "entry"], ["listed_description"])
    )

    candidates = fuzzy_join(
        unlisted.select("brand", "probe").distinct(),
        entries,
        "brand",
        hot_block_threshold,
    )
    priced_candidates = candidates.join(entries, ["brand", "entry"])
    best_matches = keep_least(
        priced_candidates, ["brand", "probe"], ["distance", "listed_description"]
    )
    matched = unlisted.join(best_matches, ["brand", "probe"])
    return matched.select(
        *PRODUCT_KEY, "listed_description", "distance", "price", "sales_rows"
    )
