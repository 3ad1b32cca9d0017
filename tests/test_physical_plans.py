"""Check physical plans for the optimizations that keep jobs fast on large tables."""

import re
from collections import Counter

import pytest

from shelfledger.gold.costing import costed_sales
from shelfledger.gold.sales_tables import ITEM_STORE
from shelfledger.gold.subtotals import roll_up, to_line_subtotals
from shelfledger.gold.tables import Gold
from shelfledger.incremental.batches import quarterly_batches
from shelfledger.operators.dedup import keep_least_sifted
from shelfledger.registry import REPORTS
from shelfledger.silver.tables import Silver
from shelfledger.sources.extracts import RawTables
from shelfledger.sources.stores import FolderStore
from tests.support import get_physical_plan, rows, settings

# The JVM does not JIT-compile methods larger than this.
MAX_JIT_METHOD_BYTES = 8000


def find_sales_scan(plan: str) -> str:
    [scan] = [node for node in plan.split("\n\n") if "raw_sales.parquet" in node]
    return scan


def test_slicer_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, sample_dir
):
    scan = find_sales_scan(
        get_physical_plan(REPORTS["kpi_totals_sliced"](spark, sample_dir))
    )
    assert "In(size" in scan and "In(classification" in scan
    assert "sales_date" not in scan and "loaded_at" not in scan


def test_batch_bounds_are_pushed_down(spark, sample_dir):
    scan = find_sales_scan(
        get_physical_plan(
            quarterly_batches(RawTables(spark, sample_dir).read("sales"))[0]
        )
    )
    assert "GreaterThanOrEqual(loaded_at" in scan and "LessThan(loaded_at" in scan


def test_period_filter_prunes_sales_partitions(spark, raw_dir, tmp_path):
    silver = FolderStore(spark, str(tmp_path), partition_by={"sales": ["sales_date"]})
    silver.write(
        "sales", Silver.over(spark, raw_dir(sales=[{}, {"sales_date": None}])).sales
    )
    plan = get_physical_plan(REPORTS["price_elasticity"](spark, silver.folder))
    assert re.search(r"PartitionFilters: .*>= 2024-01-01.*<= 2024-12-31", plan)


def test_sales_are_not_shuffled_when_costs_are_broadcast(spark, sample_dir):
    plan = get_physical_plan(REPORTS["sales_enriched_rows"](spark, sample_dir))
    exchanges = [
        node for node in plan.split("\n\n") if re.match(r"\s*\(\d+\) \w*Exchange", node)
    ]
    assert (
        "median_cost_per_unit" in exchanges[-1] and "BroadcastExchange" in exchanges[-1]
    )
    assert not [node for node in exchanges if "sales_dollars" in node]


def test_dedup_uses_partial_aggregation_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(Silver.over(spark, sample_dir).purchase_lines)
    assert "partial_min" in plan and plan.count("hashpartitioning") == 1


@pytest.mark.parametrize(
    ("name", "operator"),
    [
        ("top_products_by_profit", "TakeOrderedAndProject"),
        ("top_products_per_store", "row_number(), 10, Partial"),
    ],
)
def test_top_n_reports_limit_rows_per_partition(spark, sample_dir, name, operator):
    assert operator in get_physical_plan(REPORTS[name](spark, sample_dir))


def test_costing_codegen_stays_below_jit_method_size_limit(spark, sample_dir):
    subtotals = roll_up(
        to_line_subtotals(costed_sales(Silver.over(spark, sample_dir))),
        [*ITEM_STORE, "month_start"],
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_physical_plan(subtotals, "codegen")
        )
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_shared_subtotals_avoid_reshuffle_and_omit_unused_aggregates(spark, raw_dir):
    gold = Gold.over(spark, raw_dir(sales=[{}, {}, {"brand": 2}]), share_subtotals=True)
    assert "Exchange" not in get_physical_plan(gold.read("sales_enriched"))
    subtotals = spark.read.parquet(
        *gold.subtotals_behind("sales_time_series").inputFiles()
    )
    [line_count_col] = [
        column for column in subtotals.columns if column.endswith("lines")
    ]
    assert rows(subtotals.filter("store IS NULL"), "brand", line_count_col) == [
        (1, None),
        (2, None),
    ]


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_prefiltered_dedup_handles_hash_collisions(request, session):
    input_rows = [
        (1, None, 5),
        (None, 1, 6),
        (None, None, 8),
        (None, None, 7),
        (2, 2, 1),
        (2, 2, None),
        (3, 3, 3),
    ]
    df = request.getfixturevalue(session).createDataFrame(
        input_rows, "a int, b int, value int"
    )
    actual = keep_least_sifted(df, ["a", "b"]).collect()
    assert Counter(map(tuple, actual)) == Counter(
        [(1, None, 5), (None, 1, 6), (None, None, 7), (2, 2, None), (3, 3, 3)]
    )
