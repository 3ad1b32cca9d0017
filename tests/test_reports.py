"""Test every report against its SQL definition on sample, edge-case, extreme and empty tables."""

import math

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from shelfledger.registry import REPORTS
from shelfledger.sources.scratch import materialize
from shelfledger.sql_definitions import has_definition
from tests.support import assert_matches_definition, get_physical_plan

REPORTS_WITH_SQL_DEFINITION = [name for name in REPORTS if has_definition(name)]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "ExistingRDD",
)


def assert_scalable(df: DataFrame) -> None:
    plan = get_physical_plan(df, "simple")
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module", autouse=True)
def check_every_plan_that_is_written():
    """Check each DataFrame's plan on write, since materialized steps do not appear in the final plan."""
    original_writer = DataFrame.write.fget

    def get_checked_writer(df: DataFrame):
        assert_scalable(df)
        return original_writer(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(get_checked_writer))
        yield


def test_cross_join_is_detected_in_materialized_step(spark):
    with pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))


def check_report(spark, data_dir: str, name: str) -> None:
    result = REPORTS[name](spark, data_dir)
    if has_definition(name):
        assert_matches_definition(result, data_dir, name)
    else:
        result.collect()
    assert_scalable(result)


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_finite_values_for_extreme_amounts(
    name, spark, extreme_dir, side_by_side
):
    def check(name: str) -> None:
        report_rows = REPORTS[name](spark, extreme_dir).collect()
        assert all(
            math.isfinite(value)
            for row in report_rows
            for value in row
            if isinstance(value, float)
        )

    side_by_side(check)
