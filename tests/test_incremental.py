"""Tests that incrementally updated tables match a full rebuild."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from shelfledger.gold.costing import costed_sales
from shelfledger.incremental.batches import quarterly_batches
from shelfledger.incremental.monthly_trend import StoredMonthlyTrend
from shelfledger.incremental.price_list import StoredPriceList
from shelfledger.incremental.purchases import StoredPurchases
from shelfledger.incremental.queries import time_series_late_refresh
from shelfledger.incremental.sales_subtotals import StoredSalesSubtotals
from shelfledger.silver.tables import Silver
from shelfledger.sources.extracts import RawTables
from shelfledger.sources.keyed import BatchConflictError
from tests.support import (
    assert_matches_definition,
    list_parquet_files,
    make_raw_df,
    rows,
)


def test_price_merge_handles_out_of_order_and_duplicate_batches(
    spark, awkward_dir, tmp_path
):
    price_list = StoredPriceList(spark, str(tmp_path))
    price_list.start_from(Silver.over(spark, awkward_dir).purchase_prices)
    batches = quarterly_batches(RawTables(spark, awkward_dir).read("price_updates"))
    for batch_df in [*reversed(batches), batches[1]]:
        price_list.merge(batch_df)
    assert_matches_definition(price_list.read(), awkward_dir, "updated_price_list")


def test_stale_update_does_not_restore_deleted_price(spark, tmp_path):
    price_list = StoredPriceList(spark, str(tmp_path))
    price_list.merge(make_raw_df(spark, "price_updates", {"change_type": "delete"}))
    price_list.merge(
        make_raw_df(
            spark, "price_updates", {"update_id": 2, "effective_date": "2024-05-31"}
        )
    )
    assert price_list.read().isEmpty()


def test_merged_purchases_match_full_rebuild_when_keys_span_batches(
    spark, awkward_dir, tmp_path
):
    raw_df = RawTables(spark, awkward_dir).read("purchases")
    price_list_df = Silver.over(spark, awkward_dir).purchase_prices
    purchases = StoredPurchases(spark, str(tmp_path))
    for bucket in (0, 1, 0):
        purchases.merge(
            raw_df.filter(pmod(F.hash(*raw_df.columns), lit(2)) == bucket),
            price_list_df,
        )
    assert_matches_definition(purchases.read(), awkward_dir, "silver_purchases")


def test_late_arriving_sales_rewrite_only_affected_months(spark, raw_dir, tmp_path):
    def make_costed_sales(*sales: dict):
        return costed_sales(Silver.over(spark, raw_dir(sales=sales)))

    trend = StoredMonthlyTrend(spark, str(tmp_path))
    trend.add(make_costed_sales({"sales_date": "2024-02-01"}, {}), batch_id=0)
    files_before = list_parquet_files(tmp_path / "sales_time_series")
    late_sales_df = make_costed_sales(
        {}, {"brand": 2}, {"sales_date": "2024-04-01"}, {"sales_date": None}
    )
    trend.add(late_sales_df, batch_id=1)
    report_df = trend.refresh_report(trend.add(late_sales_df, batch_id=1))

    assert rows(
        report_df,
        "sale_month",
        "transaction_count",
        "active_brands",
        "added_rows",
        "refresh_action",
    ) == [
        (2, 1, 1, 0, "kept"),
        (3, 3, 2, 2, "replaced"),
        (4, 1, 1, 1, "inserted"),
    ]
    files_after = list_parquet_files(tmp_path / "sales_time_series")
    assert files_before < files_after and set(
        rows(spark.read.parquet(*map(str, files_after - files_before)), "sale_month")
    ) == {(3,), (4,)}


def test_sales_batches_are_idempotent_in_any_order_and_conflicting_id_is_rejected(
    spark, raw_dir, tmp_path
):
    small_batch_df, large_batch_df, conflicting_batch_df = (
        costed_sales(Silver.over(spark, raw_dir(sales=sales)))
        for sales in ([{}], [{}] * 100, [{"sales_date": "2024-05-01"}])
    )
    subtotals = StoredSalesSubtotals(spark, str(tmp_path))
    for batch_df, batch_id in (
        (small_batch_df, 2),
        (large_batch_df, 1),
        (small_batch_df, 2),
    ):
        subtotals.add(batch_df, batch_id)
    files_before = list_parquet_files(tmp_path)
    with pytest.raises(BatchConflictError):
        subtotals.add(conflicting_batch_df, 2)
    assert list_parquet_files(tmp_path) == files_before
    for name in ("sales_by_store", "sales_time_series"):
        assert rows(subtotals.read(name), "transaction_count") == [(101,)]


def test_backfill_rejects_target_built_from_different_sales(spark, raw_dir, tmp_path):
    time_series_late_refresh(spark, raw_dir(sales=[{}] * 2), str(tmp_path))
    with pytest.raises(BatchConflictError):
        time_series_late_refresh(spark, raw_dir(sales=[{}] * 5), str(tmp_path))
