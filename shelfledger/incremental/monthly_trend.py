"""The incrementally maintained monthly sales trend."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_date,
    map_from_arrays,
    try_element_at,
    when,
)

from shelfledger.gold.sales_tables import (
    BRAND_MONTH,
    STORE_MONTH,
    time_series_subtotals,
    sales_time_series,
)
from shelfledger.gold.subtotals import (
    HEADLINE_MEASURES,
    measures_schema,
    roll_up,
    roll_up_grains,
    to_line_subtotals,
)
from shelfledger.sources import files
from shelfledger.sources.keyed import StagedBatch, KeyedTable
from shelfledger.sources.scratch import scratch_scope

_GRAIN = ("month_start", "brand", "store")
_SUBTOTALS_SCHEMA = f"month_start date, brand bigint, store bigint, {measures_schema('lines', *HEADLINE_MEASURES)}"
_TREND_SCHEMA = (
    "sale_year int, sale_month int, sale_month_name string, monthly_revenue double, monthly_profit double, "
    "avg_margin_pct double, total_units_sold bigint, active_brands bigint, active_stores bigint, "
    "transaction_count bigint"
)


class StoredMonthlyTrend:
    """The gold monthly trend, refreshed only for months affected by new or late-arriving sales.

    Distinct counts and averages are not additive, so each month's store subtotals and brands are
    persisted alongside the trend. Affected months are recomputed from these without rereading sales.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.subtotals = KeyedTable(
            spark,
            files.join(folder, "subtotals"),
            _SUBTOTALS_SCHEMA,
            _GRAIN,
            day="month_start",
        )
        self.trend = KeyedTable(
            spark,
            files.join(folder, "sales_time_series"),
            _TREND_SCHEMA,
            ["sale_year", "sale_month"],
        )

    def add(self, costed_sales: DataFrame, batch_id: int) -> dict[date, int]:
        """Merge a batch of costed sales. IDs may arrive in any order; reusing one for different sales is rejected.

        Returns the batch's row count for each affected month.
        """
        with scratch_scope(self.spark):
            sales = to_line_subtotals(costed_sales).select(*self.subtotals.schema.names)
            batch = self.checked(
                *roll_up_grains(sales, STORE_MONTH, BRAND_MONTH), batch_id
            )
            self.add_checked(batch)
            return dict(batch.rows.groupBy("month_start").agg(F.sum("lines")).collect())

    def checked(
        self, store_months: DataFrame, brand_months: DataFrame, batch_id: int
    ) -> StagedBatch:
        """Stage a batch of subtotals, raising an error if its ID was already used for different data."""
        dated_subtotals = time_series_subtotals(store_months, brand_months).filter(
            "month_start IS NOT NULL"
        )
        return self.subtotals.checked(dated_subtotals, batch_id)

    def add_checked(self, batch: StagedBatch) -> None:
        self.subtotals.merge_checked(batch, lambda df: roll_up(df, _GRAIN))
        self.trend.upsert(
            sales_time_series(self.subtotals.matching(batch.rows, ["month_start"]))
        )

    def read(self) -> DataFrame:
        return self.trend.read()

    def refresh_report(self, added_rows: dict[date, int]) -> DataFrame:
        """Return the trend with each month's added row count and refresh action, given the last :meth:`add` result."""
        months = lit(list(added_rows))
        counts = lit(list(added_rows.values()))
        counts_by_month = map_from_arrays(
            months.cast("array<date>"), counts.cast("array<bigint>")
        )
        added_count = coalesce(
            try_element_at(
                counts_by_month, make_date("sale_year", "sale_month", lit(1))
            ),
            lit(0),
        )
        action = (
            when(added_count == 0, "kept")
            .when(added_count == col("transaction_count"), "inserted")
            .otherwise("replaced")
        )
        return self.read().withColumns(
            {"added_rows": added_count, "refresh_action": action}
        )
