"""Test the generic operators against brute-force references on data with hot keys, ties and nulls."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    repeat,
    row_number,
    spark_partition_id,
)

from shelfledger.operators.columns import (
    SchemaError,
    require_columns,
    snake_case_columns,
)
from shelfledger.operators.components import connected_components_by_key
from shelfledger.operators.dedup import keep_least
from shelfledger.operators.fuzzy import fuzzy_join
from shelfledger.operators.joins import (
    BROADCAST_BYTES_CONF,
    as_of_join,
    lookup_join,
    prepare_lookup,
)
from shelfledger.operators.medians import median_by
from shelfledger.operators.ranking import with_row_number, with_running_totals
from shelfledger.operators.sizes import estimate_size_bytes
from tests.support import frame, get_physical_plan, rows, settings


@pytest.fixture(scope="module")
def scores(large_spark):
    rng = random.Random(1)
    values = [
        (row_id, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, *range(-5, 20)]))
        for row_id in range(900)
    ]
    return frame(large_spark, "id int, team int, score int", values)


def test_snake_case_columns_rejects_name_collisions(spark):
    with pytest.raises(SchemaError, match=r"on_hand \(onHand, OnHand\)"):
        snake_case_columns(spark.range(1).selectExpr("id AS onHand", "id AS OnHand"))


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(
        SchemaError, match="prices lacks required columns: brand, price"
    ):
        require_columns(spark.range(1), ["brand", "id", "price"], "prices")


def test_dedup_keeps_minimum_row_regardless_of_input_order(spark):
    values = [
        (1, "b", 1),
        (1, "a", 2),
        (1, "a", 1),
        (None, "x", 5),
        (None, "x", None),
        (2, "😀", 0),
        (2, "ｚ", 0),
    ]
    for input_rows in (values, values[::-1] * 2):
        deduplicated = keep_least(
            frame(spark, "key int, name string, units int", input_rows),
            ["key"],
            ["units"],
        )
        assert rows(deduplicated) == [(None, "x", None), (1, "a", 1), (2, "ｚ", 0)]


def test_dedup_orders_nulls_first_with_single_value_column(spark):
    prices = frame(
        spark, "price double, key int", [(2.0, 1), (1.0, 1), (3.0, 2), (None, 2)]
    )
    assert rows(keep_least(prices, ["key"], copies=F.count("*"))) == [
        (None, 2, 2),
        (1.0, 1, 2),
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_join_matches_plain_join(large_spark, how):
    skewed_key_expr = "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE int(id) END AS key"
    sales = large_spark.range(20_000).selectExpr("id", skewed_key_expr)
    names = frame(
        large_spark,
        "key bigint, name string",
        [(1, "hot"), (3, "rare"), (2**40, "unused"), (None, "none")],
    )
    joined = lookup_join(sales, names, ["key"], how)
    plan = get_physical_plan(joined, "simple")
    assert (
        "_salt" in plan and plan.count("Range (") == 1 and plan.count("Exchange") == 2
    )
    assert rows(joined) == rows(sales.join(names, "key", how), *joined.columns)


def test_lookup_join_spreads_identical_hot_key_rows_across_partitions(large_spark):
    sales = large_spark.range(300_000, numPartitions=10).selectExpr(
        "if(id % 10 = 0, id, 1) AS key"
    )
    costs = large_spark.range(300_000).selectExpr("id AS key", "id AS cost")
    by_partition = lookup_join(sales, costs, ["key"]).groupBy(spark_partition_id())
    partition_sizes = [size for _, size in by_partition.agg(F.count("cost")).collect()]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) <= 30_000


def test_lookup_that_is_small_only_on_disk_is_not_broadcast(spark, tmp_path):
    spark.range(100_000).select(
        "id", repeat(lit("x"), 2000).alias("text")
    ).write.parquet(str(tmp_path), "overwrite")
    lookup = spark.read.parquet(str(tmp_path))
    assert (
        estimate_size_bytes(lookup) < 2_000_000
        and not prepare_lookup(lookup).fits_broadcast
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(spark.range(10**7), lookup, ["id"])
    )


def test_prepared_lookup_is_unaffected_by_source_overwrite(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path), "overwrite")
    lookup = prepare_lookup(spark.read.parquet(str(tmp_path)))
    spark.range(0).write.parquet(str(tmp_path), "overwrite")
    assert lookup_join(spark.range(5), lookup, ["id"], "inner").count() == 3


def test_lookup_is_broadcast_only_if_measured_size_is_within_limit(spark):
    # Identical strings compress to almost nothing on disk but take 2 MB in memory.
    lookup = spark.range(2000, numPartitions=1).select(
        "id", repeat(lit("x"), 1000).alias("text")
    )
    for limit, should_fit in (("3000000", True), ("1000000", False)):
        with settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "100",
                BROADCAST_BYTES_CONF: limit,
            },
        ):
            assert prepare_lookup(lookup).fits_broadcast == should_fit


def test_as_of_join_uses_latest_change_on_or_before_date(spark):
    march = date(2024, 3, 1)
    june = date(2024, 6, 1)
    july = date(2024, 7, 1)
    prices = [(1, None, 5.0), (1, june, 6.0), (1, july, None), (2, june, 9.0)]
    expected = [
        (None, june, None),
        (1, None, None),
        (1, march, 5.0),
        (1, june, 6.0),
        (1, july, None),
        (2, march, None),
    ]
    lines = frame(spark, "key int, day date", expected)
    changes = frame(spark, "key int, since date, price double", prices)
    assert rows(as_of_join(lines, changes, ["key"], "day", "since")) == expected


def test_median_by_returns_lower_median(scores):
    grouped = scores.withColumn("team", col("team") * 100 + col("id") % 40)
    scores_by_team = defaultdict(list)
    for _, team, score in grouped.dropna(subset="score").collect():
        scores_by_team[team].append(score)
    expected = {
        team: statistics.median_low(team_scores)
        for team, team_scores in scores_by_team.items()
    }
    assert dict(median_by(grouped, ["team"], "score", "median").collect()) == expected


def test_distributed_row_numbers_match_global_window(scores):
    order = [desc_nulls_last("score"), "id"]
    numbered = with_row_number(scores, order, "place")
    assert rows(numbered) == rows(
        scores.withColumn("place", row_number().over(Window.orderBy(*order)))
    )
    assert "SinglePartition" not in get_physical_plan(numbered)


@pytest.mark.parametrize("within", [[], ["team"]])
def test_distributed_running_totals_match_window_sum(scores, within):
    window = Window.partitionBy(*within).orderBy("score", "id")
    expected = scores.withColumn("total", F.sum(coalesce("score", lit(0))).over(window))
    assert rows(
        with_running_totals(scores, ["score", "id"], within, total=col("score"))
    ) == rows(expected)


def test_connected_components_handle_long_chains_and_hot_keys(spark):
    chain = random.Random(2).sample(range(100, 300), 200)
    edges = [
        (node, f"link {index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(node, "crowded") for node in range(1000, 1500)] + [
        (1, None),
        (2, None),
        (3, "alone"),
    ]
    components = connected_components_by_key(
        frame(spark, "node int, link string", edges * 2), "node", "link", "least"
    )
    assert rows(components) == [(node, 100) for node in range(101, 300)] + [
        (node, 1000) for node in range(1001, 1500)
    ]


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                    prev_costs[column] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("crowded_above", [4, 1000])
def test_fuzzy_join_returns_all_pairs_within_edit_distance_two(spark, crowded_above):
    rng = random.Random(3)

    def generate_keyed_strings(count: int) -> set[tuple]:
        suffixes = (
            "".join(rng.choices("ab😀", k=rng.randint(0, 7))) for _ in range(count)
        )
        return {
            (rng.choice([1, 1, 2]), rng.choice(["", "dry gin "]) + suffix)
            for suffix in suffixes
        }

    probes = generate_keyed_strings(80)
    entries = generate_keyed_strings(200)
    distances = (
        (key, probe, entry, edit_distance(probe, entry))
        for key, probe in probes
        for entry_key, entry in entries
        if key == entry_key
    )
    join_inputs = frame(spark, "key int, probe string", probes), frame(
        spark, "key int, entry string", entries
    )
    actual = rows(fuzzy_join(*join_inputs, "key", crowded_above))
    assert Counter(actual) == Counter(pair for pair in distances if pair[-1] <= 2)
