"""Store margins adjusted for brand mix."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from shelfledger.operators.joins import lookup_join
from shelfledger.sources.scratch import MaterializedStep, materialize, only_the_result

NUM_ITERATIONS = 10


def mix_adjusted_margins(
    costed_df: DataFrame, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Return each store's unadjusted mean margin and its mix-adjusted margin (overall mean plus store effect).

    Store and brand fixed effects are fitted by backfitting: each iteration sets the brand effects to the mean
    residual given the store effects, and then vice versa. This needs only a count and sum per (store, brand)
    cell, so sales are scanned once and each brand has at most one row per store.
    """
    by_store_brand = costed_df.dropna(subset=["store", "brand"]).groupBy(
        "store", "brand"
    )
    cells = by_store_brand.agg(
        count("margin_points").alias("rows"),
        (F.sum("margin_points") / 100).alias("margin_sum"),
    )
    # Cache partitioned and sorted by brand, so each iteration shuffles only one partial aggregate per store and task.
    cells = (
        materialize(cells.filter("rows > 0"))
        .repartition("brand")
        .sortWithinPartitions("brand")
        .persist()
    )
    try:
        overall = lit(
            cells.agg(try_divide(F.sum("margin_sum"), F.sum("rows"))).first()[0]
        ).cast("double")
        step = MaterializedStep(_update_store_effects(cells, overall))
        for _ in range(num_iterations - 1):
            previous_step, step = step, only_the_result(
                cells.sparkSession, _update_store_effects, cells, overall, step.frame
            )
            previous_step.discard()
    finally:
        cells.unpersist()
    adjusted_margin = (overall + col("store_effect")).alias("adjusted_margin_pct")
    return step.frame.select("store", "row_count", "plain_margin_pct", adjusted_margin)


def _update_store_effects(
    cells: DataFrame, overall: Column, stores: DataFrame | None = None
) -> DataFrame:
    """Run one backfitting iteration from the previous store effects, which default to 0."""
    if stores is None:
        cells = cells.withColumn("store_effect", lit(0.0))
    else:
        cells = lookup_join(cells, stores.select("store", "store_effect"), ["store"])

    def sum_residuals(effect_col: str) -> Column:
        return F.sum(col("margin_sum") - col("rows") * (overall + col(effect_col)))

    window = Window.partitionBy("brand")
    row_count = F.sum("rows")
    effects_df = cells.withColumn(
        "brand_effect",
        sum_residuals("store_effect").over(window) / row_count.over(window),
    )
    return effects_df.groupBy("store").agg(
        row_count.alias("row_count"),
        (F.sum("margin_sum") / row_count).alias("plain_margin_pct"),
        (sum_residuals("brand_effect") / row_count).alias("store_effect"),
    )
