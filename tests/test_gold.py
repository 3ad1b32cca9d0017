"""Edge-case tests for the gold table and dashboard business rules, with hand-calculated expected values."""

import pytest

from shelfledger.dashboard import measures
from shelfledger.dashboard.display import prepare_for_display
from shelfledger.gold.costing import median_costs
from shelfledger.gold.sales_tables import ADVICE_DROP, ADVICE_MONITOR, ADVICE_REVIEW
from shelfledger.gold.tables import Gold
from tests.support import frame, rows


@pytest.fixture
def gold(spark, raw_dir):
    return lambda **tables: Gold.over(spark, raw_dir(**tables))


def test_median_cost_uses_unweighted_lower_median(spark):
    purchases = [(1, "Gin", cost) for cost in (4.0, 1.0, 3.0, 2.0, 0.0, None)] + [
        (1, None, 9.0),
        (2, "Rum", -1.0),
    ]
    purchases_df = frame(
        spark, "brand bigint, description string, cost_per_unit double", purchases
    )
    assert rows(median_costs(purchases_df)) == [(1, None, 9.0), (1, "Gin", 2.0)]


def test_ranks_break_ties_by_key_and_sort_null_metrics_last(gold):
    sales = [
        {"brand": 2},
        {"brand": None},
        {"brand": 3, "sales_dollars": None},
        {"brand": 4, "sales_dollars": 5.0},
    ]
    brands_df = gold(sales=[*sales, {"brand": 5, "sales_quantity": 0}]).read(
        "brand_profitability"
    )
    expected = [
        (1, 1, None, False),
        (2, 2, 2, False),
        (3, 3, 4, True),
        (4, 4, 3, False),
    ]
    assert (
        rows(brands_df, "rank_by_profit", "rank_by_margin", "brand", "is_loss_maker")
        == expected
    )


def test_recommendation_uses_rounded_margin(gold):
    costs = {1: "11.001", 2: "11.0004", 3: "10.01", 4: "10", 5: "1"}
    sales = [
        {"brand": brand, "sales_dollars": 0.0 if brand == 5 else 10.0}
        for brand in costs
    ]
    gold_tables = gold(
        sales=sales,
        purchases=[
            {"brand": brand, "purchase_price": cost} for brand, cost in costs.items()
        ],
    )
    expected = [
        (1, ADVICE_DROP),
        (2, ADVICE_REVIEW),
        (3, ADVICE_REVIEW),
        (5, ADVICE_MONITOR),
    ]
    assert rows(gold_tables.read("loss_makers"), "brand", "recommendation") == expected


def test_loss_makers_excludes_break_even_product(gold):
    sales = [{"sales_dollars": dollars} for dollars in (6.9, 6.8, 7.3)]
    assert gold(sales=sales, purchases=[{}]).read("loss_makers").isEmpty()


def test_stock_status_for_matched_and_unmatched_inventory(gold):
    def make_inventory(units_by_brand: dict[int, int]) -> list[dict]:
        complete_rows = [
            {"inventory_id": str(brand), "brand": brand, "on_hand": str(on_hand)}
            for brand, on_hand in units_by_brand.items()
        ]
        return [*complete_rows, {"brand": 9, "size": None}]

    opening = make_inventory({1: 10, 2: 10, 3: 10, 5: 0})
    closing = make_inventory({2: 12, 3: 13, 4: 1, 5: 0})
    delta_df = gold(
        begin_inventory=opening, end_inventory=closing, purchases=[{}]
    ).read("inventory_delta")
    assert rows(
        delta_df, "brand", "vendor_name", "inventory_value_change", "stock_status"
    ) == [
        (1, "ACME", -60.0, "DEPLETED"),
        (2, "Unknown", 12.0, "STABLE"),
        (3, "Unknown", 18.0, "OVERSTOCKED"),
        (4, "Unknown", 6.0, "OVERSTOCKED"),
        (9, "Unknown", -60.0, "DEPLETED"),
        (9, "Unknown", 60.0, "OVERSTOCKED"),
    ]


def test_vendor_lead_time_ignores_null_dates_and_includes_negative_values(gold):
    purchases = [
        {},
        {"receiving_date": "01/30/2024"},
        {"brand": 2, "po_date": None},
        {"brand": 3, "vendor_name": None},
    ]
    assert rows(gold(purchases=purchases).read("vendor_performance")) == [
        ("ACME", 2, 1, 210.0, 7.0, 2.5, 3)
    ]


def test_slicer_filters_to_selected_values_and_keeps_nulls_when_unset(gold):
    sales_df = gold(sales=[{}, {"size": "750ML"}, {"size": None, "store": None}]).read(
        "sales_enriched"
    )
    assert rows(measures.totals(sales_df, size=None)) == [(3, 30.0, 12.0, 3, 2.25)]
    assert rows(measures.totals(sales_df, size=["750mL"], store=[1, 2])) == [
        (1, 10.0, 4.0, 1, 0.75)
    ]
    assert rows(measures.totals(sales_df, store=[])) == [(0, None, None, None, None)]
    with pytest.raises(TypeError, match="list of values"):
        measures.totals(sales_df, size="750mL")


def test_months_are_displayed_in_calendar_order(gold):
    sales = [
        {"sales_date": sales_date}
        for sales_date in ("2024-10-01", "2025-01-02", "2/1/2024", None)
    ]
    months = prepare_for_display(gold(sales=sales), "sales_time_series").collect()
    assert [month[:3] for month in months] == [
        (2024, 2, "February"),
        (2024, 10, "October"),
        (2025, 1, "January"),
    ]
