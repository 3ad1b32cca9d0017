"""Reconciliation of gold table profit against source sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_date, when

from shelfledger.functions.money import (
    from_hundredths,
    or_zero,
    to_hundredths,
    sum_integral_doubles,
)
from shelfledger.gold.sales_tables import PRODUCT_SIZE, ITEM, ITEM_STORE
from shelfledger.gold.tables import CONTROL_COLUMNS, SALES_TABLES, Gold
from shelfledger.operators.columns import union_by_name
from shelfledger.parallel import parallel_map
from shelfledger.sources.stores import TableSource

# The grain of each table: the key columns that map a sale to a row.
_ROW_KEYS = {
    "sales_enriched": ITEM_STORE,
    "product_profitability": ITEM,
    "brand_profitability": ("brand",),
    "loss_makers": PRODUCT_SIZE,
    "sales_by_store": ("store",),
    "sales_time_series": ("month_start",),
    "size_analysis": ("size",),
    "classification_performance": ("classification",),
}

# Above about 22 trillion dollars, a double may be off by a cent. Only amounts this large get a tolerance.
_FIRST_INEXACT_CENTS = 2.0**51


def reconcile(table_name: str, gold_df: DataFrame, subtotals: DataFrame) -> DataFrame:
    """Return one row showing whether a gold table's profit plus excluded profit equals source profit.

    A sale is excluded if the table has no row for its key. The table's own filters are not
    reapplied, so an incorrect, stale or duplicate row shows up as an imbalance.
    """
    keys = _ROW_KEYS[table_name]
    if table_name == "sales_time_series":
        gold_df = gold_df.withColumn(
            "month_start", make_date("sale_year", "sale_month", lit(1))
        )
    gold_cents = to_hundredths(CONTROL_COLUMNS[table_name])
    gold_rows = gold_df.select(
        *keys, gold_cents.alias("shown_cents"), lit(1).alias("shown_rows")
    )
    combined = union_by_name(
        [gold_rows, subtotals.select(*keys, "lines", "profit_cents")]
    )
    abs_cents = F.abs(coalesce("shown_cents", "profit_cents"))
    key_totals = combined.groupBy(*keys).agg(
        *(F.sum(count_col).alias(count_col) for count_col in ("shown_rows", "lines")),
        *(
            sum_integral_doubles(cents_col).alias(cents_col)
            for cents_col in ("shown_cents", "profit_cents")
        ),
        F.sum(
            when(abs_cents >= _FIRST_INEXACT_CENTS, abs_cents / _FIRST_INEXACT_CENTS)
        ).alias("slack"),
    )

    is_excluded = col("shown_rows").isNull()
    gold_profit = or_zero(sum_integral_doubles("shown_cents"))
    source_profit = or_zero(sum_integral_doubles("profit_cents"))
    excluded_profit = or_zero(
        sum_integral_doubles(when(is_excluded, col("profit_cents")))
    )
    return key_totals.agg(
        lit(table_name).alias("table_name"),
        from_hundredths(gold_profit).alias("gold_profit"),
        from_hundredths(source_profit).alias("source_profit"),
        or_zero(F.sum(when(is_excluded, col("lines")))).alias("excluded_rows"),
        from_hundredths(excluded_profit).alias("excluded_profit"),
        (
            F.abs(gold_profit + excluded_profit - source_profit)
            <= or_zero(F.sum("slack"))
        ).alias("balanced"),
    )


def reconcile_all(published: TableSource, source: Gold) -> DataFrame:
    """Reconcile the eight sales tables in ``published`` against the sales subtotals from ``source``."""

    def reconcile_table(table_name: str) -> DataFrame:
        return reconcile(
            table_name, published.read(table_name), source.subtotals_behind(table_name)
        )

    return union_by_name(parallel_map(source.spark, reconcile_table, SALES_TABLES))
