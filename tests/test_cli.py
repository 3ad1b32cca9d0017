"""End-to-end tests that run the CLI commands in the order of a typical workflow."""

from datetime import date

import pytest

from shelfledger.cli import main
from shelfledger.cli.feeds import STREAM_JOBS
from shelfledger.incremental.price_list import StoredPriceList
from shelfledger.incremental.purchases import StoredPurchases
from shelfledger.parallel import parallel_map
from shelfledger.registry import REPORTS
from tests.support import (
    list_parquet_files,
    make_raw_df,
    rows,
    write_csv_extracts,
    write_raw_tables,
)


def run(command: str) -> None:
    main(command.split())


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("lake")
    parquet_dir = write_raw_tables(
        folder,
        sales=[{}, {"store": 77}],
        purchases=[{}],
        prices=[{}],
        end_inventory=[{}],
    )
    csv_dir = write_csv_extracts(folder / "raw", parquet_dir)
    run(
        f"load --raw {csv_dir} --bronze {folder}/bronze --silver {folder}/silver --database shop --live --sales-by-day"
    )
    return folder


def test_list_shows_every_report_with_description(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(REPORTS)
    assert all(len(line.split()) > 4 for line in lines)


def test_published_tables_can_be_summarized_sliced_and_compacted(lake, capsys):
    run("summary --database shop")
    assert capsys.readouterr().out.count(" ok|") == 11
    run("show sales_by_store --database shop --slice store=77")
    output = capsys.readouterr().out
    assert "|   77|" in output and "\n|    1|" not in output
    run("compact sales_by_store --database shop")
    assert "1 files before, 1 after" in capsys.readouterr().out
    run(f"compact sales --folder {lake}/silver --into {lake}/copy")
    run("retire --database shop --keep 0")
    assert capsys.readouterr().out == "sales: 1 files before, 1 after\n"


def test_check_fails_when_gold_is_stale(spark, lake, tmp_path):
    run(f"check --database shop --silver {lake}/silver")
    sales_df = spark.read.parquet(f"{lake}/silver/sales")
    sales_df.union(sales_df).write.parquet(f"{tmp_path}/sales")
    spark.read.parquet(f"{lake}/silver/purchases").write.parquet(
        f"{tmp_path}/purchases"
    )
    with pytest.raises(SystemExit, match="does not tie back .* sales_by_store"):
        run(f"check --database shop --silver {tmp_path}")


def test_report_accepts_options_and_writes_output(spark, lake, tmp_path):
    run(
        f"report dead_stock {lake}/silver --set period=2024-01-01..2024-05-30 --output {tmp_path}/dead"
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/dead"), "last_sale_date", "idle_days"
    ) == [(date(2024, 3, 1), 90)]
    run(
        f"report kpi_totals_sliced {lake}/silver --set store=77,78 --set size= --output {tmp_path}/kpi"
    )
    assert rows(spark.read.parquet(f"{tmp_path}/kpi"), "rows_selected") == [(1,)]
    with pytest.raises(SystemExit, match="no option year"):
        run(f"report dead_stock {lake}/silver --set year=2024")


def test_merge_applies_price_updates_to_price_list(spark, lake, raw_dir, tmp_path):
    batch_path = f"{raw_dir(price_updates=[{'brand': 2}])}/raw_price_updates.parquet"
    run(f"merge price_updates {batch_path} --table {tmp_path} --silver {lake}/silver")
    assert rows(StoredPriceList(spark, str(tmp_path)).read(), "brand", "price") == [
        (1, 6.5),
        (2, 8.0),
    ]


def test_batch_of_purchases_is_costed_and_merged(spark, lake, tmp_path):
    run(
        f"merge purchases {lake}/raw_purchases.parquet --table {tmp_path} --silver {lake}/silver"
    )
    assert rows(
        StoredPurchases(spark, str(tmp_path)).read(), "quantity", "total_cost"
    ) == [(10, 65.0)]


def test_refresh_updates_gold_from_silver_then_raw_batch(spark, lake, tmp_path):
    for batch_id, batch_path in enumerate(["silver/sales", "raw_sales.parquet"]):
        run(
            f"refresh {lake}/{batch_path} --batch-id {batch_id} --table {tmp_path} --silver {lake}/silver --database daily"
        )
    assert rows(
        spark.table("daily.sales_by_store"), "store", "total_profit_dollars"
    ) == [(1, 7.0), (77, 7.0)]


def test_cost_dependent_stream_requires_silver_option(spark, tmp_path):
    with pytest.raises(SystemExit, match="needs --silver"):
        run(f"stream loss_makers {tmp_path} --table {tmp_path}/job")


def test_every_stream_processes_available_files(spark, lake, tmp_path, capsys):
    for name, overrides in {
        "sales": {"sales_dollars": 1.0},
        "purchases": {},
        "invoices": {},
    }.items():
        make_raw_df(spark, name, overrides).write.parquet(f"{tmp_path}/{name}")
    commands = [
        f"stream {job} {tmp_path} --table {tmp_path}/{job} --silver {lake}/silver"
        for job in STREAM_JOBS
    ]
    parallel_map(spark, run, commands)
    assert all(list_parquet_files(tmp_path / job) for job in STREAM_JOBS)
    assert capsys.readouterr().out.count("-5.5|") == 2
