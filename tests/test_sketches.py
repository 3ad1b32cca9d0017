"""Test sketch estimates against exact results on groups large enough to make the sketches lossy."""

import math

import numpy as np
import pytest

from shelfledger.sketches import estimates, queries
from tests.support import assert_same_rows, rows, fetch_sql_rows


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def quantile_rank_error(
    sorted_values: list[float], value: float, quantile: float
) -> int:
    """Return the distance between the quantile's target rank and the nearest rank of `value`."""
    ranks = np.flatnonzero(np.array(sorted_values) == value) + 1
    return np.abs(ranks - math.ceil(quantile * len(sorted_values))).min()


def test_approximate_medians_of_small_groups_are_exact(spark, awkward_dir):
    medians = queries.cost_lookup_approx(spark, awkward_dir).drop("line_count")
    assert_same_rows(
        medians.collect(), fetch_sql_rows(awkward_dir, "SELECT * FROM cost_lookup")
    )


def test_approximate_median_of_large_group_is_within_rank_error_bound(spark):
    cost_expr = "double(id * 7919 % 500000 + 1) AS cost_per_unit"
    lines = spark.range(500_000, numPartitions=16).selectExpr(
        "1 AS brand", "'Gin' AS description", cost_expr
    )
    [(line_count, median)] = rows(
        estimates.approximate_median_costs(lines), "line_count", "median_cost_per_unit"
    )
    assert line_count == 500_000 and abs(median - 250_000) <= 50


def test_margin_quantiles_are_within_one_percentile(spark, data_dir):
    query = """
        SELECT classification, size, list(margin_pct ORDER BY margin_pct)
        FROM sales_enriched_rows WHERE margin_pct IS NOT NULL GROUP BY ALL"""
    exact = {
        (classification, size): margins
        for classification, size, margins in fetch_sql_rows(data_dir, query)
    }
    estimated = {
        row[:2]: row[2:]
        for row in rows(queries.margin_quantiles_approx(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for group, (count, *values) in estimated.items():
        assert count == len(exact[group])
        for quantile, value in zip((0.05, 0.5, 0.95), values):
            assert quantile_rank_error(exact[group], value, quantile) <= math.ceil(
                count / 100
            )


def test_all_frequent_brands_are_found_with_counts_within_error_bound(spark, data_dir):
    query = """
        SELECT store, brand, count(*), sum(count(*)) OVER (PARTITION BY store)
        FROM silver_sales WHERE store IS NOT NULL AND brand IS NOT NULL GROUP BY store, brand"""
    exact = {row[:2]: row[2:] for row in fetch_sql_rows(data_dir, query)}
    estimated = {
        row[:2]: row[2:]
        for row in rows(queries.frequent_brands_approx(spark, data_dir))
    }
    assert estimated.keys() >= {
        key for key, (count, total) in exact.items() if count >= 0.02 * total
    }
    for key, (store_rows, approx_count) in estimated.items():
        count, total = exact[key]
        assert (
            store_rows == total
            and count >= 0.015 * total
            and abs(approx_count - count) <= 0.005 * total
        )


def test_frequent_brand_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    brand = (
        "CASE WHEN id % 50 = 0 THEN -1 WHEN id % 70 = 1 THEN -2 ELSE id END AS brand"
    )
    sales = spark.range(700_000, numPartitions=16).selectExpr("1 AS store", brand)
    [(brand, approx_count)] = rows(
        estimates.frequent_brands(sales), "brand", "approx_rows"
    )
    assert brand == -1 and abs(approx_count - 14_000) <= 0.0025 * 700_000


def test_assortment_counts_are_within_tolerance_at_every_grain(spark, data_dir):
    query = """
        SELECT store, date_trunc('month', sales_date)::DATE AS month,
            count(*), count(DISTINCT brand), count(DISTINCT description)
        FROM silver_sales WHERE store IS NOT NULL AND sales_date IS NOT NULL GROUP BY CUBE (store, month)"""
    exact = {row[:2]: row[2:] for row in fetch_sql_rows(data_dir, query)}
    estimated = {
        row[1:3]: row[3:]
        for row in rows(queries.assortment_counts_approx(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for key, (transactions, *distinct_counts) in estimated.items():
        assert transactions == exact[key][0]
        assert distinct_counts == pytest.approx(exact[key][1:], rel=0.05, abs=2)
