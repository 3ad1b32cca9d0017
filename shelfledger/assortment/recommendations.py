"""Find products that are profitable in a store's peer group but that the store does not carry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    floor,
    lit,
    sequence,
    stack,
)

from shelfledger.operators.columns import union_by_name
from shelfledger.operators.joins import Lookup, lookup_join, prepare_lookup
from shelfledger.operators.ranking import top_n_per_group, with_running_totals
from shelfledger.silver.rules import PRODUCT_KEY, drop_null_product_keys
from shelfledger.sources.scratch import materialize

RECOMMENDATIONS_PER_STORE = 10


def top_unstocked_products(
    subtotals: DataFrame,
    end_inventory: DataFrame,
    store_segments: DataFrame,
    count: int,
) -> DataFrame:
    """Return, per store and segment, the segment's top ``count`` products by profit that the store does not carry.

    A store carries a product if it has sold it or has it in stock.

    Args:
        subtotals: sales subtotals with one row per store and product.
        end_inventory: the ending inventory snapshot.
        store_segments: one row for each ``store`` and ``segment`` it belongs to.
    """
    segment_lookup = prepare_lookup(
        store_segments.groupBy("store").agg(collect_list("segment").alias("segments"))
    )

    def explode_segments(df: DataFrame) -> DataFrame:
        return lookup_join(df, segment_lookup, ["store"], "inner").withColumn(
            "segment", explode("segments")
        )

    sales = drop_null_product_keys(subtotals)
    ranked = _rank_products(explode_segments(sales))
    carried = union_by_name(
        [
            sales.select("store", *PRODUCT_KEY),
            end_inventory.filter("on_hand > 0").select("store", *PRODUCT_KEY),
        ]
    )
    carried_ranks = lookup_join(
        explode_segments(carried), ranked, ["segment", *PRODUCT_KEY], "inner"
    )
    candidates = lookup_join(
        materialize(_first_available_ranks(store_segments, carried_ranks, count)),
        ranked,
        ["segment", "place"],
        "inner",
    )
    top_candidates = top_n_per_group(
        candidates, ["store", "segment"], ["place"], count, "rank_in_group"
    )
    return top_candidates.select(
        "store", "segment", "rank_in_group", *PRODUCT_KEY, "profit"
    )


def _rank_products(sales: DataFrame) -> Lookup:
    """Rank each segment's profitable products by profit, storing the 1-based rank in ``place``."""
    profitable_products = (
        sales.groupBy("segment", *PRODUCT_KEY)
        .agg(F.sum("profit_cents").alias("profit"))
        .filter("profit > 0")
    )
    order_by = [desc("profit"), *PRODUCT_KEY]
    return prepare_lookup(
        with_running_totals(
            profitable_products, order_by, within=["segment"], place=lit(1)
        )
    )


def _first_available_ranks(
    store_segments: DataFrame, carried_ranks: DataFrame, count: int
) -> DataFrame:
    """Return at least the first ``count`` ranks missing from ``carried_ranks`` for each store and segment.

    The ranking is paginated to avoid a cross join of stores and products. The first available ranks must be
    on the first page, on a page containing a product the store carries, or on the page right after one.
    """
    page_size = max(count, 64)
    page = floor((col("place") - 1) / page_size)
    page_entries = carried_ranks.select(
        "store",
        "segment",
        stack(lit(2), page, "place", page + 1, lit(None)).alias("page", "place"),
    )
    pages = union_by_name(
        [page_entries, store_segments.withColumn("page", lit(0))]
    ).groupBy("store", "segment", "page")
    available_pages = pages.agg(collect_set("place").alias("taken")).filter(
        array_size("taken") < page_size
    )
    first_pages = top_n_per_group(
        available_pages, ["store", "segment"], ["page"], count, "page_rank"
    )
    ranks_on_page = sequence(col("page") * page_size + 1, (col("page") + 1) * page_size)
    return first_pages.select(
        "store", "segment", explode(array_except(ranks_on_page, "taken")).alias("place")
    )
