"""Test the more complex reports on small inputs against hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from shelfledger.registry import REPORTS
from tests.support import assert_same_rows, rows


@pytest.fixture
def report(spark, raw_dir):
    """Return a function that runs a report on the given rows. Examples use a single product unless specified."""
    return lambda name, **tables: REPORTS[name](spark, raw_dir(**tables))


def day(month: int, day_of_month: int = 1) -> date:
    return date(2024, month, day_of_month)


def make_sale(
    sales_date: date, units: int = 1, price: float = 10.0, **overrides
) -> dict:
    amounts = {
        "sales_quantity": units,
        "sales_price": price,
        "sales_dollars": units * price,
    }
    return {"sales_date": str(sales_date), **amounts, **overrides}


def make_delivery(receiving_date: date, units: int, cost: int = 7, **overrides) -> dict:
    return {
        "receiving_date": f"{receiving_date:%m/%d/%Y}",
        "quantity": str(units),
        "purchase_price": str(cost),
        **overrides,
    }


def test_fifo_consumes_opening_stock_then_deliveries_by_date_and_cost_until_exhausted(
    report,
):
    costs_df = report(
        "fifo_cost_of_sales",
        begin_inventory=[{"on_hand": "2", "price": "9"}],
        purchases=[
            make_delivery(day(6), 3, cost=5),
            make_delivery(day(6), 2, cost=4, po_number=2),
            make_delivery(day(7), 1, cost=1),
        ],
        sales=[
            make_sale(day(1), 2),
            make_sale(day(2), 3),
            make_sale(day(2), -1),
            make_sale(day(3), 5),
            make_sale(day(4)),
        ],
    )
    assert rows(costs_df, "month_start", "units_sold", "units_costed", "fifo_cost") == [
        (day(1), 2, 2, 2 * 9),
        (day(2), 3, 3, 2 * 4 + 5),
        (day(3), 5, 3, 2 * 5 + 1),
        (day(4), 1, 0, 0),
    ]


def test_moving_average_cost_resets_after_negative_stock(report):
    averages_df = report(
        "moving_average_cost",
        begin_inventory=[{"on_hand": "10", "price": "6"}],
        purchases=[make_delivery(day(2), 5, cost=8), make_delivery(day(3), 4, cost=3)],
        sales=[make_sale(day(1), 5), make_sale(day(2), 12)],
    )
    assert rows(averages_df, "receiving_date", "stock_before", "average_cost") == [
        (day(2), 5, 7.0),
        (day(3), -2, 3.0),
    ]


def test_stockouts_begin_at_year_start_and_span_days_without_movements(report):
    stockouts_df = report(
        "stockout_spells",
        purchases=[
            make_delivery(date(2023, 12, 31), 50),
            make_delivery(day(1, 11), 2),
            make_delivery(day(12, 30), 1),
        ],
        sales=[make_sale(day(12, 1), 2), make_sale(day(12, 5), 3)],
    )
    assert rows(stockouts_df.drop("brand", "description")) == [
        (day(1), day(1, 10), 10, 0),
        (day(12), day(12, 31), 31, -3),
    ]


def test_transfers_allocate_largest_surplus_to_largest_shortfall_first(report):
    stock_by_store = {1: "7", 2: "20", 3: "1"}
    transfers_df = report(
        "stock_transfers",
        end_inventory=[
            {"inventory_id": on_hand, "store": store, "on_hand": on_hand}
            for store, on_hand in stock_by_store.items()
        ],
        sales=[make_sale(day(12), 75, store=3), make_sale(day(12), 30, store=4)],
    )
    assert rows(transfers_df, "from_store", "to_store", "units") == [
        (1, 3, 4),
        (1, 4, 3),
        (2, 3, 20),
    ]


def test_price_history_merges_equal_prices_and_excludes_unlisted_periods(report):
    changes = [
        (day(2), "set", "6.5"),
        (day(3), "set", "9"),
        (day(3), "delete", None),
        (day(5), "set", "6.5"),
    ]
    updates = [
        {
            "update_id": update_id,
            "effective_date": str(effective_date),
            "change_type": change_type,
            "price": price,
        }
        for update_id, (effective_date, change_type, price) in enumerate(changes)
    ]
    history_df = report("price_list_history", prices=[{}], price_updates=updates)
    assert rows(history_df.drop("brand", "description")) == [
        (None, day(3), 6.5, False),
        (day(5), None, 6.5, True),
    ]


def test_invoice_is_open_until_last_month_end_before_payment(report):
    payables_df = report(
        "open_payables_by_month",
        invoices=[{"invoice_date": "01/01/2024", "pay_date": "04/30/2024"}],
    )
    assert rows(
        payables_df,
        "month_end",
        "oldest_days",
        "dollars_0_30",
        "dollars_31_60",
        "dollars_over_60",
    ) == [
        (day(1, 31), 30, 70.0, 0.0, 0.0),
        (day(2, 29), 59, 0.0, 70.0, 0.0),
        (day(3, 31), 90, 0.0, 0.0, 70.0),
    ]


def test_order_with_split_invoices_reconciles_within_one_cent(report):
    def make_split_invoices(po_number: int, second_amount: str) -> list[dict]:
        first_invoice = {"po_number": po_number, "quantity": "5", "dollars": "35.00"}
        return [
            first_invoice,
            first_invoice | {"invoice_date": "02/11/2024", "dollars": second_amount},
        ]

    invoices = make_split_invoices(1, "35.01") + make_split_invoices(2, "35.02")
    orders_df = report(
        "invoice_receipt_reconciliation",
        purchases=[{}, {"po_number": 2}],
        invoices=invoices,
    )
    assert rows(orders_df, "po_number", "line_count", "status") == [
        (1, 1, "matched"),
        (2, 1, "dollars_differ"),
    ]


def test_abc_class_changes_when_preceding_cumulative_share_equals_threshold(report):
    sales = [
        make_sale(day(1), price=price, brand=brand)
        for brand, price in enumerate([0.7, 0.1, 0.1, 0.05, 0.05])
    ]
    assert rows(
        report("product_abc_classes", sales=sales), "brand", "abc_class"
    ) == list(enumerate("AABBC"))


def test_tied_brands_share_rank_and_growth_is_null_after_missing_month(report):
    monthly_sales = [
        (1, day(1), 2),
        (2, day(1), 2),
        (3, day(1), 1),
        (3, day(2), 3),
        (1, day(3), 1),
    ]
    growth_df = report(
        "brand_monthly_growth",
        sales=[
            make_sale(sales_date, units, brand=brand)
            for brand, sales_date, units in monthly_sales
        ],
    )
    assert rows(
        growth_df, "month_start", "brand", "month_rank", "previous_rank", "growth_pct"
    ) == [
        (day(1), 1, 1, None, None),
        (day(1), 2, 1, None, None),
        (day(1), 3, 3, None, None),
        (day(2), 3, 1, 3, 200.0),
        (day(3), 1, 1, None, None),
    ]


def test_profit_bridge_effects_sum_to_profit_change(report):
    sales = [
        make_sale(day(1), 10),
        make_sale(day(2), 12, price=11.0),
        make_sale(day(1), brand=2),
    ]
    bridge_df = report("monthly_profit_bridge", sales=sales)
    assert_same_rows(
        bridge_df.collect(), [(day(2), 44.0, 2 * 4.0, 12 * 1.0, 12 * -0.6, -4.0, 52.8)]
    )


def test_giveaway_loss_is_not_attributed_to_shelf_price(report):
    sales = [
        make_sale(day(1)),
        make_sale(day(1), sales_dollars=6.0),
        make_sale(day(1), sales_dollars=0.0),
    ]
    causes_df = report("loss_maker_causes", sales=sales, purchases=[{}]).drop(
        "brand", "description", "size"
    )
    assert rows(causes_df) == [(-5.0, 3.0, -1.0, -7.0, 0.0, "giveaway", 100 * 5 / 16)]


def test_elasticity_is_estimated_only_when_prices_vary_by_over_one_percent(report):
    elastic_sales = [
        make_sale(day(month), 3600 // month**2, price=float(month))
        for month in range(1, 7)
    ]
    stable_price_sales = [
        make_sale(day(month), price=10.1 if month == 1 else 10.0, brand=2)
        for month in range(1, 7)
    ]
    elasticity_df = report("price_elasticity", sales=elastic_sales + stable_price_sales)
    assert_same_rows(
        rows(elasticity_df, "brand", "month_count", "elasticity"), [(1, 6, -2.0)]
    )


def test_only_duplicates_loaded_on_a_later_day_are_suspected_resends(report):
    late_load = {"loaded_at": datetime(2024, 3, 9)}
    sales = (
        [make_sale(day(3), 2)] * 2
        + [make_sale(day(3), 2, **late_load)] * 3
        + [make_sale(day(3), 5, **late_load)]
    )
    assert rows(report("sales_resend_exposure", sales=sales)) == [
        (1, day(3), 6, 3, 6, 60.0)
    ]


def test_volume_heuristic_counts_miniature_as_full_bottle(report):
    audit_df = report(
        "volume_rule_audit",
        sales=[
            make_sale(day(3), 10, size="50mL"),
            make_sale(day(3), 2, size="750mL 2 Pk"),
        ],
    )
    assert rows(audit_df) == [
        ("50mL", 10, 0.75, 0.05, 7.5, 7.0),
        ("750mL 2 Pk", 2, 0.75, 1.5, 1.5, -1.5),
    ]


def test_closing_stock_is_attributed_to_latest_deliveries(report):
    purchases = [
        make_delivery(day(12, 20), 2),
        make_delivery(day(11), 3),
        make_delivery(day(8), 1),
        make_delivery(day(2), 50),
    ]
    ageing_df = report("closing_stock_ageing", purchases=purchases, end_inventory=[{}])
    assert rows(ageing_df) == [(1, "Gin", 10, 60.0, 2, 3, 1, 4, 24.0)]


def test_return_on_inventory_is_profit_over_average_inventory_value(report):
    inventory_tables = {"begin_inventory": [{}], "end_inventory": [{"on_hand": "5"}]}
    inventory_return_df = report(
        "store_inventory_return",
        sales=[make_sale(day(3), 30)],
        purchases=[{}],
        **inventory_tables,
    )
    assert_same_rows(
        inventory_return_df.collect(),
        [(1, 300.0, 90.0, 60.0, 30.0, 2.0, 366 * 30 / 210)],
    )


def test_vendor_is_scored_on_lead_time_billing_freight_and_payment(report):
    purchases = [{}, make_delivery(day(2, 12), 10, po_number=2)]
    invoices = [
        {},
        {
            "po_number": 2,
            "dollars": "130.00",
            "freight": "3.00",
            "pay_date": "02/21/2024",
        },
    ]
    scores_df = report("vendor_scorecard", purchases=purchases, invoices=invoices)
    assert_same_rows(scores_df.collect(), [(1, 2, 50.0, 9.0, 2.0, 2.0, 20.0)])


def test_cube_distinguishes_all_stores_total_from_null_store(report):
    cube_df = report(
        "kpi_slicer_cube",
        sales=[make_sale(day(3), 2), make_sale(day(3), 1, store=None, brand=2)],
    )
    assert cube_df.count() == 12
    assert rows(
        cube_df.filter("NOT by_size AND NOT by_classification").drop(
            "by_size", "by_classification"
        )
    ) == [
        (False, None, None, None, 30.0, 12.0, 3, 2.25, 2),
        (True, None, None, None, 10.0, 4.0, 1, 0.75, 1),
        (True, 1, None, None, 20.0, 8.0, 2, 1.5, 1),
    ]


def test_reorder_point_is_lead_time_demand_plus_safety_stock_using_all_calendar_days(
    report,
):
    reorder_points_df = report(
        "reorder_points",
        sales=[make_sale(day(3), 366)],
        purchases=[make_delivery(day(2, 5), 1)],
        end_inventory=[{}],
    )
    assert_same_rows(
        reorder_points_df.collect(),
        [(1, "Gin", 1.0, math.sqrt(365), 4.0, 4 + 1.65 * math.sqrt(365) * 2, 10)],
    )


def test_rolling_sales_zero_fill_missing_days_and_reset_ytd_each_year(report):
    daily_rows = rows(
        report(
            "store_rolling_sales",
            sales=[make_sale(date(2023, 12, 31)), make_sale(day(1, 7), 2)],
        )
    )
    assert len(daily_rows) == 8
    assert daily_rows[-2:] == [
        (1, day(1, 6), 0, 0, 10, 10, 4, 0),
        (1, day(1, 7), 20, 8, 20, 30, 12, 8),
    ]


def test_day_is_anomalous_only_beyond_five_mads_from_weekday_median(report):
    fridays = [day(3), day(3, 8), day(3, 15), day(3, 22), day(3, 29)]
    sales = [
        make_sale(sales_date, price=price)
        for sales_date, price in zip(fridays, [9.5, 9.9, 10.0, 10.1, 10.51])
    ]
    assert rows(report("store_sales_anomalies", sales=sales)) == [
        (1, day(3, 29), 10.51, 10.0, 0.1, "high")
    ]


def test_freight_from_multiple_invoices_is_allocated_by_quantity(report):
    purchases = [
        make_delivery(day(2), 1),
        make_delivery(day(3), 3),
        make_delivery(day(4), 5, po_number=None),
    ]
    landed_cost_df = report(
        "freight_landed_cost",
        purchases=purchases,
        invoices=[{}, {"invoice_date": "03/10/2024"}],
    )
    assert rows(
        landed_cost_df, "quantity", "freight_share", "landed_cost_per_unit"
    ) == [(1, 0.5, 7.5), (3, 1.5, 7.5), (5, 0, 7)]


def test_restated_profit_uses_updated_price_and_falls_back_after_deletion(report):
    brand_rows = [{}, {"brand": 2}]
    updates = [
        {"price": "11.00"},
        {"update_id": 2, "brand": 2, "change_type": "delete"},
    ]
    restated_df = report(
        "profit_restatement",
        sales=brand_rows,
        purchases=brand_rows,
        prices=brand_rows,
        price_updates=updates,
    )
    assert rows(restated_df) == [
        (1, 3.5, -1.0, -4.5, 1, True),
        (2, 3.5, 3.0, -0.5, 1, False),
    ]


def test_turnover_is_cost_of_sales_over_average_inventory_value(report):
    inventory_tables = {"begin_inventory": [{}], "end_inventory": [{"on_hand": "4"}]}
    turnover_df = report(
        "inventory_turnover",
        sales=[make_sale(day(3), 12), make_sale(day(3), brand=2)],
        purchases=[{}],
        **inventory_tables,
    )
    assert rows(turnover_df) == [
        (1, "Gin", 84.0, 60.0, 24.0, 2.0),
        (2, "Gin", 6.0, 0.0, 0.0, None),
    ]


def test_delisting_drops_only_severe_loss_makers_and_counts_unsold_stock(report):
    sales = [{"sales_dollars": 2.0}, {"brand": 2, "sales_dollars": 5.9}, {"brand": 3}]
    impact_df = report("delisting_impact", sales=sales, end_inventory=[{"store": 2}])
    assert rows(impact_df) == [
        (1, 1, 2.0, -0.1, 3.9, 0, 0.0),
        (2, 1, 0.0, 0.0, 0.0, 10, 60.0),
    ]
