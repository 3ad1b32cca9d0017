"""ABC analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfledger.functions.money import (
    to_exact,
    exact_sum,
    round_to_double,
    to_hundredths,
)
from shelfledger.gold.sales_tables import ITEM, ranking_order
from shelfledger.operators.ranking import with_running_totals


def classify_abc(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each item an ABC class based on cumulative revenue share.

    In descending revenue order, items are class A until they cover ``a_percent`` of revenue, class B until
    ``b_percent``, and class C after that. Only items with positive net units and revenue are included.
    """
    items = sales.groupBy(*ITEM).agg(
        F.sum("sales_quantity").alias("units"),
        to_hundredths(round_to_double(exact_sum("sales_dollars"))).alias("cents"),
    )
    eligible_items = items.filter("units > 0 AND cents > 0").drop("units")
    ranked = with_running_totals(
        eligible_items,
        ranking_order("cents", ITEM),
        rank_by_revenue=lit(1),
        through=col("cents"),
    )
    with_total = ranked.withColumn("overall", ranked.agg(F.sum("cents")).scalar())

    preceding_scaled = to_exact(col("through") - col("cents")) * 100
    total = to_exact("overall")
    abc_class = (
        when(total * a_percent > preceding_scaled, "A")
        .when(total * b_percent > preceding_scaled, "B")
        .otherwise("C")
    )
    return with_total.select(
        *ITEM,
        (col("cents") / 100).alias("total_revenue"),
        "rank_by_revenue",
        (col("through") / col("overall")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
