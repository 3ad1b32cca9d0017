"""Tests for CSV delivery ingestion and quarantine tables. All malformed files and values are synthetic."""

import json
from datetime import date, datetime

from shelfledger.deliveries.inspection import infer_schemas, validation_report
from shelfledger.deliveries.loading import load_deliveries
from shelfledger.incremental.redelivery import StoredSalesDeliveries
from shelfledger.quality.bad_values import QUARANTINE_TABLE
from shelfledger.quality.queries import raw_type_validation
from shelfledger.sources.extracts import SALES
from shelfledger.sources.stores import FolderStore
from tests.support import make_raw_df, rows

HEADER = "SalesDollars,Store,Brand,Description,Size,Classification,SalesQuantity,SalesPrice,SalesDate"


def make_sales_csv(*amounts: str) -> str:
    return "\r\n".join(
        [
            HEADER,
            *(f'{amount},1,2,"Gin, ""Dry""",,1,1,10,3/1/2024' for amount in amounts),
        ]
    )


def test_validation_assigns_first_matching_status_per_file(spark):
    csv_texts = [
        None,
        'Brand,"Price',
        "Brand,brand",
        "Description",
        'Price,Brand,Description\n\n1,2,3\n1,2\n1,2,3"\n',
    ]
    files = [
        {"file_id": file_id, "feed": "prices", "csv_text": csv_text}
        for file_id, csv_text in enumerate(csv_texts)
    ]
    report_df = validation_report(
        make_raw_df(spark, "csv_files", *files, {"file_id": 5, "feed": "Sales"})
    )
    assert rows(report_df.drop("feed")) == [
        (0, "no_header", None, None, None),
        (1, "no_header", None, None, None),
        (2, "name_collision", "description,price", 0, 0),
        (3, "missing_columns", "brand,price", 0, 0),
        (4, "ok", None, 1, 2),
        (5, "unknown_feed", None, None, None),
    ]


def test_infers_narrowest_common_type_across_files(spark):
    header = "Brand,Description,Price,Day,Mixed,Padded,Blank\n"
    bodies = ['1,2,3,2024-01-01,1,1,""', "3000000000,-2,1e2,,2024-01-01, 1,"]
    files = [
        {"file_id": file_id, "feed": "prices", "csv_text": header + body}
        for file_id, body in enumerate(bodies)
    ]
    inferred_types = dict(
        rows(
            infer_schemas(make_raw_df(spark, "csv_files", *files)),
            "column_name",
            "inferred_type",
        )
    )
    assert inferred_types == {
        "brand": "bigint",
        "description": "int",
        "price": "double",
        "day": "date",
    } | dict.fromkeys(["mixed", "padded", "blank"], "string")


def test_malformed_lines_and_invalid_files_are_quarantined(spark, tmp_path):
    files = {"csv_text": make_sales_csv("$5") + "\n\nEND"}, {
        "file_id": 2,
        "csv_text": "Store,Store",
    }
    store = FolderStore(spark, str(tmp_path))
    loaded_df = load_deliveries(
        make_raw_df(spark, "csv_files", *files, {"file_id": 3, "feed": "prices"}),
        SALES,
        store,
    )
    assert rows(loaded_df) == [
        (1, 2, 1, 2, 'Gin, "Dry"', None, 1, 1, None, 10.0, date(2024, 3, 1))
    ]
    assert rows(store.read("sales_bad_lines")) == [(1, "sales/a.csv", 4, "END")]
    assert rows(store.read("sales_rejected_files"), "file_id", "status") == [
        (2, "name_collision")
    ]


def test_bad_values_are_quarantined_with_full_row(spark, raw_dir, tmp_path):
    raw_type_validation(
        spark, raw_dir(prices=[{}, {"price": "12,40"}, {"price": None}]), str(tmp_path)
    )
    [(table, column, value, row_json)] = rows(
        FolderStore(spark, str(tmp_path)).read(QUARANTINE_TABLE)
    )
    assert (table, column, value) == ("raw_prices", "price", "12,40")
    assert json.loads(row_json) == {"brand": 1, "description": "Gin", "price": "12,40"}


def test_only_newer_valid_delivery_replaces_file(spark, tmp_path):
    deliveries = StoredSalesDeliveries(spark, str(tmp_path))

    def load_delivery(file_id: int, month: int, csv_text: str) -> list[tuple]:
        delivery = {
            "file_id": file_id,
            "loaded_at": datetime(2024, month, 1),
            "csv_text": csv_text,
        }
        deliveries.load(make_raw_df(spark, "csv_files", delivery))
        return rows(deliveries.rows.read(), "file_id", "sales_dollars")

    assert load_delivery(9, 3, make_sales_csv("1", "1")) == [(9, 1.0), (9, 1.0)]
    assert load_delivery(8, 5, make_sales_csv("2")) == [(8, 2.0)]
    assert load_delivery(7, 6, "Store") == [(8, 2.0)]
    assert load_delivery(9, 3, make_sales_csv("1", "1")) == [(8, 2.0)]
    assert load_delivery(10, 5, make_sales_csv()) == []
    assert rows(deliveries.summary()) == [("sales/a.csv", 10, 4, 0, 0.0)]
