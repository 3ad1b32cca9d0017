"""Per-store product recommendations using collaborative filtering on sales.

Implicit-feedback ALS (Hu, Koren and Volinsky, 2008) learns a latent factor vector for each store and product.
A store's initial candidates are the most profitable products chain-wide and among stores sharing its dominant factor.
Products are then scanned in pages, ordered by upper bounds on their score, until no remaining product can
enter the top N. The result is equivalent to scoring every product for every store.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_prepend,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    posexplode,
    sequence,
    transform,
    zip_with,
)

from shelfledger.assortment.recommendations import (
    RECOMMENDATIONS_PER_STORE,
    top_unstocked_products,
)
from shelfledger.functions.money import from_hundredths, or_zero
from shelfledger.operators.joins import lookup_join, prepare_lookup
from shelfledger.operators.ranking import (
    top_n_per_group,
    with_row_number,
    with_running_totals,
)
from shelfledger.operators.sizes import get_shuffle_partitions
from shelfledger.parallel import parallel_map
from shelfledger.silver.rules import PRODUCT_KEY, drop_null_product_keys
from shelfledger.sources.scratch import MaterializedStep, materialize

NUM_LATENT_FACTORS = 6

_ALL_STORES = -1
_STORE_PRODUCTS_PER_BLOCK = 2_000_000

# Affinity floor, so that cold-start stores fall back to the chain's most profitable products.
_MIN_AFFINITY = 0.01

# Exceeds the maximum rounding error of an affinity.
_AFFINITY_TOLERANCE = 0.0001

# Ranks per ranking on the first page, and the factor by which the scan depth grows with each further page.
_INITIAL_PAGE_SIZE = 64
_PAGE_GROWTH_FACTOR = 4

# Approximate block size when cross joining a page of products with the stores.
_STORES_PER_BLOCK = 1024


def recommend_products(
    subtotals: DataFrame,
    end_inventory: DataFrame,
    count: int = RECOMMENDATIONS_PER_STORE,
) -> DataFrame:
    """Recommend each store the top ``count`` profitable products it neither sells nor stocks, by expected profit.

    ``affinity``, from 0 to 1, measures how well a product matches the store's sales. ``expected_profit`` is the
    affinity times the product's mean profit per selling store (total profit divided by ``stores_selling``).

    Args:
        subtotals: materialized sales subtotals with one row per store and product.
        end_inventory: the ending inventory snapshot.
    """
    sales = drop_null_product_keys(subtotals).filter("store IS NOT NULL")
    stores_selling = count_if(col("units") > 0).alias("stores_selling")
    dimensions = {
        "store": (
            sales.select("store")
            .union(end_inventory.select("store").dropna())
            .distinct(),
            ["store"],
        ),
        "product": (
            sales.groupBy(*PRODUCT_KEY).agg(
                stores_selling, F.sum("profit_cents").alias("profit")
            ),
            PRODUCT_KEY,
        ),
    }
    stores, products = parallel_map(
        sales.sparkSession,
        lambda name: with_row_number(*dimensions[name], f"{name}_no"),
        dimensions,
    )
    store_factors, product_factors = _learn_tastes(sales, stores, products)
    stores = prepare_lookup(stores.join(store_factors, "store_no", "left"))

    dominant_factor = array_position("store_taste", array_max("store_taste"))
    store_segments = stores.frame.select(
        "store", explode(array(lit(_ALL_STORES), dominant_factor)).alias("segment")
    ).dropna()
    segment_candidates = top_unstocked_products(
        sales, end_inventory, store_segments, count
    )
    candidates = lookup_join(
        materialize(segment_candidates.select("store", *PRODUCT_KEY).distinct()),
        stores,
        ["store"],
        "inner",
    )
    profitable_products = prepare_lookup(
        products.filter("profit > 0").join(product_factors, "product_no")
    )

    top_candidates = _top_n_per_store(
        _score_candidates(
            lookup_join(candidates, profitable_products, PRODUCT_KEY, "inner")
        ),
        count,
    )
    carried = sales.select("store", *PRODUCT_KEY).union(
        end_inventory.filter("on_hand > 0").select("store", *PRODUCT_KEY)
    )
    top_candidates = _refine_top_n(
        top_candidates, stores.frame, profitable_products.frame, carried, count
    )
    return top_candidates.select(
        "store",
        "rank_in_store",
        *PRODUCT_KEY,
        "affinity",
        "stores_selling",
        "expected_profit",
    )


def _dot_store_factors(vector: Column | str) -> Column:
    return or_zero(
        aggregate(
            zip_with("store_taste", vector, lambda x, y: x * y),
            lit(0.0),
            lambda acc, x: acc + x,
        )
    )


def _score_candidates(candidates: DataFrame, *extra_cols: str) -> DataFrame:
    affinity = F.round(
        least(
            greatest(_dot_store_factors("product_taste"), lit(_MIN_AFFINITY)), lit(1.0)
        ),
        4,
    )
    expected_profit = from_hundredths(
        F.round(col("affinity") * col("profit") / col("stores_selling"))
    )
    scored = candidates.withColumn("affinity", affinity).withColumn(
        "expected_profit", expected_profit
    )
    return scored.select(
        "store",
        *PRODUCT_KEY,
        "affinity",
        "stores_selling",
        "expected_profit",
        *extra_cols,
    )


def _top_n_per_store(scored: DataFrame, count: int) -> DataFrame:
    order_by = [desc("expected_profit"), *PRODUCT_KEY]
    return materialize(
        top_n_per_group(scored, ["store"], order_by, count, "rank_in_store")
    )


def _refine_top_n(
    top_candidates: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    carried: DataFrame,
    count: int,
) -> DataFrame:
    """Refine the initial candidates into the exact top ``count`` over all products.

    The scan stops early for a store once its Nth-best score exceeds the upper bound on all remaining products.
    """
    ranked = _rank_by_score_bounds(products)
    scan_depth = 0
    while True:
        remaining = ranked.filter(col("place") > scan_depth)
        max_mean_profit, *factor_bounds = remaining.agg(
            *(F.max(col("bounds")[i]) for i in range(1 + NUM_LATENT_FACTORS))
        ).first()
        if max_mean_profit is None:
            return top_candidates
        # Factors are non-negative, so the dot product with the per-factor maxima is an upper bound.
        bound_cents = greatest(
            _dot_store_factors(lit(factor_bounds)), lit(_MIN_AFFINITY * max_mean_profit)
        )
        upper_bound = from_hundredths(
            F.round(
                least(bound_cents, lit(max_mean_profit))
                + _AFFINITY_TOLERANCE * max_mean_profit
            )
        )
        thresholds = top_candidates.filter(col("rank_in_store") == count).select(
            "store", col("expected_profit").alias("to_beat")
        )
        stores_with_threshold = stores.select("store", "store_taste").join(
            thresholds, "store", "left"
        )
        pending_stores = MaterializedStep(
            stores_with_threshold.filter(upper_bound >= or_zero("to_beat")),
            rows=F.count("*"),
        )
        if not pending_stores.figures["rows"]:
            return top_candidates
        stores = pending_stores.frame
        scan_depth = max(_INITIAL_PAGE_SIZE, scan_depth * _PAGE_GROWTH_FACTOR)
        page = remaining.filter(col("place") <= scan_depth)
        scored = _score_candidates(
            _cross_join_stores(page, stores, pending_stores.figures["rows"]), "to_beat"
        )
        qualifying = scored.filter(col("expected_profit") >= or_zero("to_beat")).drop(
            "to_beat"
        )
        new_candidates = qualifying.join(carried, ["store", *PRODUCT_KEY], "anti")
        top_candidates = _top_n_per_store(
            top_candidates.drop("rank_in_store").unionByName(new_candidates).distinct(),
            count,
        )


def _cross_join_stores(
    products: DataFrame, stores: DataFrame, store_count: int
) -> DataFrame:
    """Cross join products with stores in blocks. Stores are broadcast only if their measured size is small enough."""
    num_blocks = 1 + store_count // _STORES_PER_BLOCK
    replicated = products.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    stores_with_block = stores.withColumn(
        "block", pmod(F.hash("store"), lit(num_blocks))
    )
    repartitioned = replicated.repartition(
        get_shuffle_partitions(products.sparkSession)
    )
    return lookup_join(
        repartitioned, stores_with_block, ["block"], "inner", skewed_like=replicated
    )


def _rank_by_score_bounds(products: DataFrame) -> DataFrame:
    """Add ``bounds`` (mean profit, then mean profit times each factor) and ``place`` (best rank by any bound)."""
    mean_profit = (col("profit") / col("stores_selling")).cast("double")
    with_bounds = products.withColumn(
        "bounds",
        array_prepend(
            transform("product_taste", lambda x: x * mean_profit), mean_profit
        ),
    )
    exploded = with_bounds.select(
        "product_no", posexplode("bounds").alias("ranking", "bound")
    )
    ranked = with_running_totals(
        exploded, [desc("bound"), "product_no"], within=["ranking"], place=lit(1)
    )
    return materialize(
        with_bounds.join(
            ranked.groupBy("product_no").agg(F.min("place").alias("place")),
            "product_no",
        )
    )


def _learn_tastes(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> list[DataFrame]:
    """Fit ALS and return the latent factors of each ``store_no`` and ``product_no`` with units sold.

    Observations with more units sold get a higher confidence weight.
    """
    indexed_sales = lookup_join(sales.filter("units > 0"), stores, ["store"])
    interactions = lookup_join(
        indexed_sales,
        products.select(*PRODUCT_KEY, "product_no"),
        PRODUCT_KEY,
        skewed_like=sales,
    )
    ratings = MaterializedStep(
        interactions.select("store_no", "product_no", log1p("units").alias("rating")),
        rows=F.count("*"),
    )
    if ratings.figures["rows"]:
        als = ALS(
            userCol="store_no",
            itemCol="product_no",
            implicitPrefs=True,
            nonnegative=True,
            seed=0,
        )
        als.setParams(
            rank=NUM_LATENT_FACTORS, maxIter=8, regParam=0.1, checkpointInterval=-1
        )
        model = als.setNumBlocks(
            1 + ratings.figures["rows"] // _STORE_PRODUCTS_PER_BLOCK
        ).fit(ratings.frame)
        factors = model.userFactors, model.itemFactors
    else:
        factors = [ratings.frame.select("store_no", array().cast("array<float>"))] * 2
    return [
        materialize(df.toDF(f"{name}_no", f"{name}_taste"))
        for name, df in zip(("store", "product"), factors)
    ]
