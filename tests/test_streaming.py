"""Test each streaming job against its SQL definition with out-of-order rows, a crash and a restart."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfledger.gold.costing import build_cost_lookup
from shelfledger.silver.tables import Silver
from shelfledger.streaming.invoices import InvoiceMatcher, InvoiceDeduplicator
from shelfledger.streaming.job import StreamJob
from shelfledger.streaming.sales import LossMakerMonitor, SalesIngest, StoreDailyProfit
from shelfledger.streaming.stock import StockPosition
from tests.support import (
    assert_matches_definition,
    list_parquet_files,
    make_raw_df,
    rows,
)

NUM_INPUT_BATCHES = 3

# Merge jobs, keyed by the name of the SQL definition their output must match.
MERGING_JOBS = {
    "store_daily_profit": StoreDailyProfit,
    "watched_loss_makers": LossMakerMonitor,
    "first_invoice_copies": InvoiceDeduplicator,
    "delivery_invoice_pairs": InvoiceMatcher,
    "stock_position": StockPosition,
}


def write_input_batch(
    job: StreamJob, data_dir: str, landing_dir: Path, batch_index: int
) -> None:
    """Write one random split of each of the job's source tables to the landing directory."""
    for source in job.sources:
        table = pq.read_table(f"{data_dir}/{source.raw_name}.parquet")
        shuffled_indices = random.Random(0).sample(range(len(table)), len(table))
        (landing_dir / source.name).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(shuffled_indices[batch_index::NUM_INPUT_BATCHES]),
            landing_dir / source.name / f"{batch_index}.parquet",
        )


def crash_after(method):
    def wrapper(*args):
        method(*args)
        raise InterruptedError

    return wrapper


@pytest.mark.parametrize("name", MERGING_JOBS)
def test_batch_replay_after_crash_is_idempotent(
    name, spark, awkward_dir, tmp_path, side_by_side
):
    def create_job(name: str) -> StreamJob:
        job_class = MERGING_JOBS[name]
        silver = Silver.over(spark, awkward_dir)
        if job_class in (StoreDailyProfit, LossMakerMonitor):
            return job_class(spark, str(tmp_path / name), build_cost_lookup(silver))
        job = job_class(spark, str(tmp_path / name))
        if job_class is StockPosition:
            job.open_with(silver.beg_inventory)
        return job

    def check_recovery(name: str) -> None:
        job = create_job(name)
        landing_dir = tmp_path / f"{name}_landing"
        for batch_index in range(NUM_INPUT_BATCHES):
            write_input_batch(job, awkward_dir, landing_dir, batch_index)
        job.apply = crash_after(job.apply)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            job.catch_up(*job.landed(str(landing_dir), files_per_batch=1))
        job = create_job(name)
        job.catch_up(*job.landed(str(landing_dir), files_per_batch=1))
        assert_matches_definition(job.read(), awkward_dir, name)

    side_by_side(check_recovery)


@pytest.mark.parametrize("by_day", [False, True])
def test_ingest_appends_each_sale_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path, by_day
):
    for batch_index in range(NUM_INPUT_BATCHES):
        job = SalesIngest(spark, str(tmp_path / "job"), by_day)
        write_input_batch(job, awkward_dir, tmp_path, batch_index)
        job.catch_up(*job.landed(str(tmp_path)))
    assert_matches_definition(job.read(), awkward_dir, "silver_sales")
    assert_matches_definition(job.arrival_report(), awkward_dir, "sales_arrivals")


def feed(job: StreamJob, **tables: list[dict]) -> None:
    """Append the given rows to a landing directory under the job's folder and process all pending input."""
    for source in job.sources:
        input_df = make_raw_df(job.spark, source.name, *tables.get(source.name, ()))
        input_df.write.parquet(f"{job.folder}/landing/{source.name}", "append")
    job.catch_up(*job.landed(f"{job.folder}/landing"))


def test_newly_profitable_product_is_removed_from_loss_makers_with_single_row_write(
    large_spark, empty_dir, tmp_path
):
    job = LossMakerMonitor(
        large_spark,
        str(tmp_path),
        build_cost_lookup(Silver.over(large_spark, empty_dir)),
    )
    feed(
        job,
        sales=[{"sales_dollars": 2.0}, *({"brand": brand} for brand in range(2, 500))],
    )
    assert rows(job.read(), "total_profit_dollars") == [(-4.0,)]
    files_before = list_parquet_files(tmp_path / "loss_makers")
    feed(job, sales=[{}])
    assert job.read().isEmpty()
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_parquet_files(tmp_path / "loss_makers") - files_before
        )
        == 1
    )


def test_late_invoice_updates_unmatched_delivery(spark, tmp_path):
    job = InvoiceMatcher(spark, str(tmp_path))
    feed(job, purchases=[{"receiving_date": "01/31/2023"}])
    assert rows(job.read(), "days_to_invoice") == [(None,)]
    feed(job, invoices=[{"invoice_date": "03/02/2023"}, {"invoice_date": "03/03/2023"}])
    assert rows(job.read(), "days_to_invoice") == [(30,)]


def test_line_correction_is_applied_once_after_crash_between_table_writes(
    spark, tmp_path
):
    job = StockPosition(spark, str(tmp_path))
    feed(job, purchases=[{}])
    job.positions.merge = crash_after(job.positions.merge)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        feed(job, purchases=[{"quantity": "4"}])
    feed(StockPosition(spark, str(tmp_path)))
    assert rows(job.read(), "received_units", "book_units") == [(4, 4)]
