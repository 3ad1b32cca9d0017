"""Test edge cases of the silver cleaning rules. The malformed values are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from shelfledger.operators.columns import SchemaError
from shelfledger.silver import rules
from shelfledger.silver.tables import Silver
from tests.support import make_raw_df, rows


def test_sales_cleaning_preserves_all_rows(spark):
    raw = make_raw_df(
        spark,
        "sales",
        {},
        {},
        {"sales_date": "3/2/2024"},
        {"sales_date": "TBD", "sales_dollars": 1e999},
    )
    march_1 = date(2024, 3, 1)
    march_2 = date(2024, 3, 2)
    expected = [(None, None), (march_1, 10.0), (march_1, 10.0), (march_2, 10.0)]
    assert rows(rules.SALES.clean(raw), "sales_date", "sales_dollars") == expected


def test_price_list_keeps_the_lowest_positive_price(spark):
    prices = [{"price": text} for text in ("10", "9.5", "0", "-1", "$2")] + [
        {"brand": None},
        {"description": "GIN"},
    ]
    assert rows(rules.PURCHASE_PRICES.clean(make_raw_df(spark, "prices", *prices))) == [
        (1, "GIN", 6.5),
        (1, "Gin", 9.5),
    ]


def test_invoices_with_unparseable_dates_share_a_dedup_key(spark):
    invoices = (
        {"invoice_date": "TBD", "dollars": "9"},
        {"invoice_date": "2/10/2024"},
        {"po_number": None},
    )
    cleaned = rules.INVOICES.clean(make_raw_df(spark, "invoices", *invoices))
    assert rows(cleaned, "invoice_date", "dollars") == [(None, 9.0)]


def test_list_price_overrides_purchase_price(spark, raw_dir):
    lines = [
        {},
        {"brand": 2, "purchase_price": "7.33665"},
        {"brand": 3, "purchase_price": "N/A"},
        {"quantity": "0"},
    ]
    purchases = Silver.over(spark, raw_dir(purchases=lines, prices=[{}])).purchases
    expected = [(1, 6.5, 65.0), (2, 7.3367, 73.37), (3, None, None)]
    assert rows(purchases, "brand", "cost_per_unit", "total_cost") == expected


def test_costed_receipts_match_projection_of_purchases(spark, awkward_dir):
    silver = Silver.over(spark, awkward_dir)
    assert rows(silver.costed_receipts) == rows(
        silver.purchases, *silver.costed_receipts.columns
    )


def test_inventory_is_filtered_before_deduplication(spark, raw_dir):
    counts = [
        {"on_hand": "1", "price": "0"},
        {"on_hand": "3", "price": "1.005"},
        {"inventory_id": "B", "on_hand": "?"},
    ]
    inventory = Silver.over(spark, raw_dir(begin_inventory=counts)).beg_inventory
    assert rows(inventory, "on_hand", "total_cost", "inventory_value") == [
        (None, None, None),
        (3, 3.02, 3.02),
    ]


def test_cleaning_handles_inferred_types_and_extra_columns(spark):
    bronze = spark.range(2).selectExpr(
        "7 AS Brand", "'Gin' AS Description", "2 + int(id) AS Price", "id AS `Vol.`"
    )
    cleaned = rules.PURCHASE_PRICES.clean(bronze)
    assert cleaned.dtypes == [
        ("brand", "bigint"),
        ("description", "string"),
        ("price", "double"),
        ("vol.", "bigint"),
    ]
    assert rows(cleaned) == [(7, "Gin", 2.0, 0)]


def test_cleaning_handles_counts_inferred_as_double_and_dates_as_timestamp(spark):
    counts = [
        {"inventory_id": text, "on_hand": text} for text in ("12", "12.5", "3e9", "NaN")
    ]
    inferred = {
        "on_hand": col("on_hand").cast("double"),
        "end_date": col("end_date").cast("timestamp"),
    }
    cleaned = rules.END_INVENTORY.clean(
        make_raw_df(spark, "end_inventory", *counts).withColumns(inferred)
    )
    assert dict(rows(cleaned, "inventory_id", "on_hand")) == {
        "12": 12,
        "12.5": None,
        "3e9": None,
        "NaN": None,
    }
    assert set(rows(cleaned, "end_date")) == {(date(2024, 12, 31),)}


def test_missing_required_columns_raise_schema_error(spark):
    with pytest.raises(SchemaError, match="description, price"):
        rules.PURCHASE_PRICES.clean(spark.range(1).select(col("id").alias("Brand")))
