"""Model tests: holdout accuracy, data leakage checks, and comparisons with reference implementations."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_add, when

from shelfledger.gold.costing import costed_sales, median_costs
from shelfledger.models import queries
from shelfledger.models.demand import forecast_demand
from shelfledger.models.lead_time import forecast_lead_times
from shelfledger.models.loss_risk import score_loss_risk
from shelfledger.models.segments import segment_stores
from shelfledger.models.unit_cost import predict_unit_costs
from shelfledger.silver.tables import Silver
from tests.support import assert_same_rows, to_pandas, make_raw_df, rows, fetch_sql_rows


@pytest.fixture(scope="module")
def silver(spark, sample_dir) -> Silver:
    return Silver.over(spark, sample_dir)


def error_ratio(
    pdf: pd.DataFrame, model_col: str, baseline_col: str, actual_col: str
) -> float:
    return (pdf[model_col] - pdf[actual_col]).abs().sum() / (
        pdf[baseline_col] - pdf[actual_col]
    ).abs().sum()


def test_demand_forecast_beats_last_week_baseline(spark, large_sample_dir):
    forecast = to_pandas(queries.demand_forecast(spark, large_sample_dir))
    assert (forecast.forecast_units >= 0).all()
    assert (
        error_ratio(forecast, "forecast_units", "last_week_units", "actual_units")
        < 0.95
    )


def test_demand_forecast_reports_actual_units_sold(spark, awkward_dir):
    expected_sql = """
        SELECT brand, description, week_start,
            coalesce(sum(sales_quantity) FILTER (sales_date - week_start BETWEEN 0 AND 6), 0),
            coalesce(sum(sales_quantity) FILTER (sales_date BETWEEN '2024-10-28' AND '2024-11-03'), 0)
        FROM silver_sales, (SELECT DATE '2024-11-04' + unnest([0, 7, 14, 21]) AS week_start)
        WHERE sales_quantity > 0 AND brand IS NOT NULL AND description IS NOT NULL
        GROUP BY ALL HAVING min(sales_date) < '2024-11-04'"""
    forecast = queries.demand_forecast(spark, awkward_dir).drop("forecast_units")
    assert_same_rows(forecast.collect(), fetch_sql_rows(awkward_dir, expected_sql))


def test_demand_forecast_does_not_leak_future_sales(silver):
    cutoff = queries.FIRST_NOVEMBER_MONDAY
    histories = silver.sales, silver.sales.where(col("sales_date") < cutoff)
    assert_same_rows(
        *(
            forecast_demand(sales, cutoff).drop("actual_units").collect()
            for sales in histories
        )
    )


def test_unit_cost_model_beats_fixed_ratio_baseline(spark, sample_dir):
    products = to_pandas(queries.unit_cost_model(spark, sample_dir))
    assert (products.predicted_cost > 0).all()
    known = products.dropna()
    costs = pd.DataFrame(
        {
            "model": known.predicted_cost,
            "guess": 0.6 * known.mean_price,
            "true": known.known_cost,
        }
    )
    assert (
        error_ratio(costs.div(known.known_cost, axis=0), "model", "guess", "true") < 0.7
    )


def test_unit_cost_model_has_no_target_leakage(silver):
    costs = median_costs(silver.costed_receipts)
    original = predict_unit_costs(silver.sales, costs).dropna().first()
    is_same_product = (col("brand") == original.brand) & (
        col("description") == original.description
    )
    cost = col("median_cost_per_unit")
    perturbed_costs = costs.withColumn(
        "median_cost_per_unit", when(is_same_product, cost * 2).otherwise(cost)
    )
    perturbed = (
        predict_unit_costs(silver.sales, perturbed_costs).where(is_same_product).first()
    )
    assert perturbed.known_cost == 2 * original.known_cost
    assert perturbed.predicted_cost == pytest.approx(original.predicted_cost, rel=1e-12)


def test_unit_cost_model_falls_back_to_fixed_ratio_without_training_data(
    spark, raw_dir
):
    products = queries.unit_cost_model(
        spark, raw_dir(sales=[{}, {"sales_price": 20.0}], purchases=[{}])
    )
    assert rows(products) == [(1, "Gin", 15.0, 7.0, 9.0)]


def test_lead_time_forecast_beats_mean_baseline(spark, sample_dir):
    orders = to_pandas(queries.lead_time_forecast(spark, sample_dir))
    assert (orders.predicted_days >= 0).all()
    assert error_ratio(orders, "predicted_days", "baseline_days", "actual_days") < 0.7


def test_lead_time_forecast_does_not_leak_future_deliveries(silver):
    cutoff = date(2024, 10, 1)
    receiving_date = col("receiving_date")
    delayed_date = when(
        receiving_date >= cutoff, date_add(receiving_date, 40)
    ).otherwise(receiving_date)
    purchase_lines = silver.purchase_lines.where("receiving_date >= po_date")
    histories = purchase_lines, purchase_lines.withColumn(
        "receiving_date", delayed_date
    )
    assert_same_rows(
        *(
            forecast_lead_times(history, cutoff).drop("actual_days").collect()
            for history in histories
        )
    )


def test_unseen_vendor_falls_back_to_global_lead_time(spark, raw_dir):
    new_order = {
        "vendor_number": 2,
        "po_date": "10/01/2024",
        "receiving_date": "10/21/2024",
    }
    orders = queries.lead_time_forecast(
        spark, raw_dir(purchases=[{}, {"receiving_date": "03/01/2024"}, new_order])
    )
    assert rows(orders) == [(2, 1, date(2024, 10, 1), 20, 7.0, 7.0)]


def test_loss_risk_has_high_auc_and_does_not_leak_future_sales(silver):
    sales = costed_sales(silver)
    period = queries.LAST_QUARTER
    scores = score_loss_risk(sales, period)
    products = to_pandas(scores.dropna())
    positives, negatives = (
        products.loss_probability[products.made_loss == loss].to_numpy()
        for loss in (True, False)
    )
    assert products.loss_probability.between(0, 1).all()
    assert (positives[:, None] > negatives).mean() > 0.85

    past_only_scores = score_loss_risk(
        sales.where(col("sales_date") < period.first_day), period
    )
    assert_same_rows(
        scores.drop("made_loss").collect(),
        past_only_scores.drop("made_loss").collect(),
        tolerance=1e-9,
    )


def test_adjusted_margins_match_row_level_backfitting(spark, awkward_dir):
    margin_rows = fetch_sql_rows(
        awkward_dir, "SELECT store, brand, margin_pct FROM sales_enriched_rows"
    )
    sales = (
        pd.DataFrame(margin_rows, columns=["store", "brand", "margin"])
        .dropna()
        .assign(effect=0.0)
    )
    centred = sales.margin - sales.margin.mean()
    for _ in range(10):
        brand_effect = (centred - sales.effect).groupby(sales.brand).transform("mean")
        sales["effect"] = (
            (centred - brand_effect).groupby(sales.store).transform("mean")
        )
    expected = [
        (
            store,
            len(store_sales),
            store_sales.margin.mean(),
            sales.margin.mean() + store_sales.effect.mean(),
        )
        for store, store_sales in sales.groupby("store")
    ]
    assert_same_rows(
        queries.store_margin_mix_adjusted(spark, awkward_dir).collect(),
        expected,
        tolerance=1e-9,
    )


def test_segments_converge_with_inertia_no_worse_than_quantile_split(
    spark, large_sample_dir
):
    units_sql = "SELECT store, size, sum(sales_quantity) FROM silver_sales WHERE sales_quantity > 0 GROUP BY ALL"
    units = (
        pd.DataFrame(fetch_sql_rows(large_sample_dir, units_sql))
        .dropna()
        .pivot(index=0, columns=1, values=2)
        .fillna(0)
    )
    profiles = units.div(units.sum(axis=1), axis=0).to_numpy()
    stores = to_pandas(queries.store_segments(spark, large_sample_dir))
    assert list(stores.total_units) == list(units.sum(axis=1))
    assert list(stores.segment.unique()) == [1, 2, 3, 4]

    centroids = np.array(
        [profiles[stores.segment == segment].mean(axis=0) for segment in range(1, 5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert stores.distance.to_numpy() == pytest.approx(
        distances[stores.index, stores.segment - 1], rel=1e-9
    )
    assert (distances.argmin(axis=1) + 1 == stores.segment).mean() >= 0.95

    sorted_profiles = profiles[profiles[:, units.sum().argmax()].argsort(kind="stable")]
    baseline_inertia = sum(
        ((group - group.mean(axis=0)) ** 2).sum()
        for group in np.array_split(sorted_profiles, 4)
    )
    assert (stores.distance**2).sum() <= baseline_inertia


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [("aaabbbb", [1, 1, 1, 2, 2, 2, 2]), ("aaaaaabcd", [1, 1, 1, 1, 1, 1, 2, 3, 4])],
)
def test_stores_with_equal_profiles_share_a_segment(spark, sizes, expected):
    sales = [
        {"store": store, "size": size, "sales_quantity": store}
        for store, size in enumerate(sizes, 1)
    ]
    stores = to_pandas(
        segment_stores(
            make_raw_df(spark, "sales", *sales, {"store": None}, {"size": None})
        )
    )
    assert list(stores.segment) == expected and not stores.distance.any()


def test_unit_cost_model_learns_typical_ratio_despite_outlier(spark, raw_dir):
    sales = [{"brand": brand, "sales_price": 100.0} for brand in range(300)]
    purchases = [
        {"brand": brand, "purchase_price": "1000" if brand else "1.24E+13"}
        for brand in range(300)
    ]
    products = to_pandas(
        queries.unit_cost_model(spark, raw_dir(sales=sales, purchases=purchases))
    )
    assert products.predicted_cost.between(999, 1001).all()


def test_loss_risk_learns_from_small_training_set(spark, raw_dir):
    def risk(later_dollars: float) -> float:
        later_sale = {"sales_date": "2024-08-01", "sales_dollars": later_dollars}
        sales = [
            {"brand": brand} | sale for brand in (2, 3, 4) for sale in ({}, later_sale)
        ]
        return (
            queries.loss_maker_risk(spark, raw_dir(sales=[{}, *sales]))
            .where("brand = 1")
            .first()
            .loss_probability
        )

    assert risk(later_dollars=1.0) > 0.5 > risk(later_dollars=10.0)
