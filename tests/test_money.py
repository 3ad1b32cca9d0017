"""Test money arithmetic against exact fractions."""

import math
import random
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from shelfledger.functions import money
from shelfledger.gold.costing import margin_points, profit_cents, unit_cost
from shelfledger.registry import REPORTS
from tests.support import EXTREME_AMOUNTS, frame, rows


def spelled(amount: float) -> Fraction:
    return Fraction(repr(amount))


def round_half_up(value: Fraction) -> int:
    return int(math.copysign(math.floor(abs(value) + Fraction(1, 2)), value))


def generate_amounts(count: int, seed: int) -> list[float]:
    """Generate random amounts with up to six decimal places. Many end in 5 to exercise rounding ties."""
    rng = random.Random(seed)
    return [
        rng.randint(-2000, 20_000) * rng.choice([1, 5]) / 10 ** rng.randint(0, 6)
        for _ in range(count)
    ]


def test_line_totals_and_unit_costs_round_half_away_from_zero(spark):
    lines = [
        (price, units)
        for price in [1.005, -1.005, 2.00005, 1e9 + 0.125, *generate_amounts(1500, 1)]
        for units in (1, -3)
    ]
    df = frame(spark, "price double, units int", lines)
    result = df.select(
        "*", money.line_total("price", "units"), money.round_amount(col("price"), 4)
    )
    for price, units, total, rounded in result.collect():
        assert total == round_half_up(spelled(price) * units * 100) / 100
        assert rounded == round_half_up(spelled(price) * 10_000) / 10_000


def test_profit_and_margin_match_exact_arithmetic(spark):
    rng = random.Random(2)
    sales = [
        (
            rng.choice([dollars, 8.0, 16.0, 0.0]),
            rng.randint(-2, 9),
            price,
            rng.choice([cost, None]),
        )
        for dollars, price, cost in zip(
            generate_amounts(6000, 3),
            generate_amounts(6000, 4),
            generate_amounts(6000, 5),
        )
    ]
    df = frame(
        spark,
        "sales_dollars double, sales_quantity int, sales_price double, known double",
        sales,
    )
    result = df.withColumn("cost", unit_cost("known")).select(
        "*", profit_cents("cost"), margin_points("cost")
    )
    for (
        dollars,
        quantity,
        price,
        known_cost,
        cost,
        cents,
        basis_points,
    ) in result.collect():
        exact_cost = (
            spelled(price) * Fraction(3, 5)
            if known_cost is None
            else spelled(known_cost)
        )
        exact_profit = spelled(dollars) - exact_cost * quantity
        assert cost == float(exact_cost)
        assert cents == round_half_up(exact_profit * 100)
        assert basis_points == (
            round_half_up(exact_profit / spelled(dollars) * 10_000) if dollars else None
        )


def test_sum_is_exact_regardless_of_partitioning(spark):
    values = [
        0.1,
        0.2,
        -0.3,
        1e12,
        -1e12,
        1e18,
        1.24e13,
        *generate_amounts(3000, 6),
        -1e18,
    ]
    df = frame(spark, "amount double", [(value,) for value in [None, *values]])
    for num_partitions in (1, 7):
        total = (
            df.repartition(num_partitions)
            .agg(money.exact_sum("amount").fixed)
            .first()[0]
        )
        assert Fraction(total) / 10**12 == sum(map(spelled, values))


def test_sum_of_nulls_is_null_and_reported_as_zero(spark):
    total = money.exact_sum("amount")
    sums = frame(spark, "amount double", [(None,)]).agg(
        total.to_double(), money.reported(total)
    )
    assert tuple(sums.first()) == (None, 0.0)


def test_means_are_rounded_once_half_away_from_zero(spark):
    pairs = [
        (total, count) for total in range(-45, 46) for count in (0, 1, 2, 3, 8, 200)
    ]
    df = frame(spark, "total bigint, count bigint", pairs)
    mean = money.rounded_mean(money.to_exact("total"), "count")
    result = df.select("*", money.rounded_quotient("total", "count"), mean)
    for total, count, quotient, mean in result.collect():
        assert quotient == (round_half_up(Fraction(total, count)) if count else None)
        assert mean == (
            round_half_up(Fraction(total * 100, count)) / 100 if count else None
        )


def round_to_cents(value: Fraction):
    """Round to two decimal places and wrap in `pytest.approx` with a double-precision tolerance."""
    return pytest.approx(round_half_up(value * 100) / 100, rel=1e-15, abs=0)


def test_sale_metrics_handle_extreme_magnitude_and_precision(spark):
    sales = list(product([7.0, *EXTREME_AMOUNTS], (1, -3), [7.0, *EXTREME_AMOUNTS]))
    df = frame(spark, "sales_dollars double, sales_quantity int, cost double", sales)
    metrics = (
        profit_cents("cost") / 100,
        margin_points("cost") / 100,
        money.line_total("cost", "sales_quantity"),
    )
    for dollars, quantity, cost, profit, margin, total in df.select(
        "*", *metrics
    ).collect():
        exact_profit = spelled(dollars) - spelled(cost) * quantity
        assert profit == round_to_cents(exact_profit)
        assert margin == round_to_cents(100 * exact_profit / spelled(dollars))
        assert total == round_to_cents(spelled(cost) * quantity)


def test_fallback_cost_is_not_rounded(spark):
    prices = frame(
        spark,
        "sales_price double, known double",
        [(price, None) for price in EXTREME_AMOUNTS],
    )
    for price, fallback_cost in prices.select(
        "sales_price", unit_cost("known")
    ).collect():
        assert fallback_cost == pytest.approx(
            float(spelled(price) * Fraction(3, 5)), rel=3e-16, abs=1e-18
        )


def test_sum_falls_back_to_double_on_decimal_overflow(spark):
    df = frame(spark, "amount double", [(9e19,), (9e19,), (1.5,), (None,)])
    totals = (
        money.exact_sum("amount"),
        money.to_exact("amount").total(),
        (money.to_exact("amount") * 10).total() / lit(10),
    )
    assert tuple(df.agg(*map(money.reported, totals)).first()) == (1.8e20,) * 3


HUGE_COST = {"purchase_price": "1.24E+13"}
HUGE_SALE_TABLES = {"sales": [{"sales_dollars": 1e13}], "purchases": [{}]}
HUGE_PURCHASE_TABLES = {"sales": [{}], "purchases": [HUGE_COST]}

# Report name -> (raw input tables, expected values for selected columns).
LARGE_AMOUNT_CASES = {
    "silver_beg_inventory": (
        {
            "begin_inventory": [
                {"price": "1.240E+13"},
                {"inventory_id": "2", "on_hand": "1", "price": "1.00499999999"},
            ]
        },
        {"total_cost": [1.0, 1.24e14]},
    ),
    "silver_purchases": (HUGE_PURCHASE_TABLES, {"total_cost": [1.24e14]}),
    "gold_sales_by_store": (
        HUGE_SALE_TABLES,
        {"total_revenue": [1e13], "total_profit_dollars": [1e13 - 7]},
    ),
    "kpi_totals": (
        HUGE_SALE_TABLES,
        {"total_revenue": [1e13], "total_profit": [1e13 - 7]},
    ),
    "gold_vendor_performance": (
        {"purchases": [{}, HUGE_COST | {"po_number": 2}]},
        {"avg_cost_per_unit": [6.2e12 + 3.5], "total_purchase_spend": [1.24e14 + 70]},
    ),
    "fifo_cost_of_sales": (HUGE_PURCHASE_TABLES, {"fifo_cost": [1.24e13]}),
    "purchase_price_variance": (
        HUGE_PURCHASE_TABLES | {"prices": [{}]},
        {"variance_dollars": [1.24e14 - 65]},
    ),
    "vendor_identities": (HUGE_PURCHASE_TABLES, {"total_purchase_spend": [1.24e14]}),
    "inventory_shrinkage": (HUGE_PURCHASE_TABLES, {"missing_value": [9 * 1.24e13]}),
    "inventory_turnover": (HUGE_PURCHASE_TABLES, {"cost_of_goods_sold": [1.24e13]}),
}


@pytest.mark.parametrize("name", LARGE_AMOUNT_CASES)
def test_report_preserves_large_amounts(name, spark, raw_dir, side_by_side):
    def check(name: str) -> None:
        tables, expected = LARGE_AMOUNT_CASES[name]
        assert rows(REPORTS[name](spark, raw_dir(**tables)), *expected) == list(
            zip(*expected.values())
        )

    side_by_side(check)
