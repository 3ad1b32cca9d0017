"""Schemas of the retail chain's source extracts: column names, raw types and logical value types."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfledger.functions.parsing import (
    AMOUNT,
    COUNT,
    ID,
    ISO_DATE,
    TEXT,
    POS_DATE,
    US_DATE,
    ValueType,
)
from shelfledger.sources import files


class Field(NamedTuple):
    name: str
    raw_type: str
    kind: ValueType


@dataclass(frozen=True)
class Extract:
    """Schema of a source extract. If ``stamped``, it includes the ingestion timestamp ``loaded_at``."""

    name: str
    fields: tuple[Field, ...]
    stamped: bool = False

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def kinds(self) -> dict[str, ValueType]:
        return {field.name: field.kind for field in self.fields}

    @property
    def raw_types(self) -> dict[str, str]:
        metadata_types = {"loaded_at": "timestamp_ntz"} if self.stamped else {}
        return {field.name: field.raw_type for field in self.fields} | metadata_types

    @property
    def raw_schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.raw_types.items()
        )

    @property
    def clean_schema(self) -> str:
        types = self.raw_types | {
            field.name: field.kind.data_type for field in self.fields
        }
        return ", ".join(f"{name} {data_type}" for name, data_type in types.items())

    @property
    def raw_name(self) -> str:
        return f"raw_{self.name}"


_PRODUCT_FIELDS = (Field("brand", "bigint", ID), Field("description", "string", TEXT))

_INVENTORY_FIELDS = (
    Field("inventory_id", "string", TEXT),
    Field("store", "bigint", ID),
    *_PRODUCT_FIELDS,
    Field("size", "string", TEXT),
    Field("on_hand", "string", COUNT),
    Field("price", "string", AMOUNT),
)

SALES = Extract(
    "sales",
    (
        Field("store", "bigint", ID),
        *_PRODUCT_FIELDS,
        Field("size", "string", TEXT),
        Field("classification", "int", COUNT),
        Field("sales_quantity", "int", COUNT),
        Field("sales_dollars", "double", AMOUNT),
        Field("sales_price", "double", AMOUNT),
        Field("sales_date", "string", POS_DATE),
    ),
    stamped=True,
)

PURCHASES = Extract(
    "purchases",
    (
        Field("vendor_number", "bigint", ID),
        Field("vendor_name", "string", TEXT),
        Field("po_number", "bigint", ID),
        *_PRODUCT_FIELDS,
        Field("quantity", "string", COUNT),
        Field("purchase_price", "string", AMOUNT),
        Field("dollars", "string", AMOUNT),
        Field("po_date", "string", US_DATE),
        Field("receiving_date", "string", US_DATE),
        Field("invoice_date", "string", US_DATE),
    ),
    stamped=True,
)

INVOICES = Extract(
    "invoices",
    (
        Field("vendor_number", "bigint", ID),
        Field("po_number", "bigint", ID),
        Field("invoice_date", "string", US_DATE),
        Field("pay_date", "string", US_DATE),
        Field("quantity", "string", COUNT),
        Field("dollars", "string", AMOUNT),
        Field("freight", "string", AMOUNT),
    ),
    stamped=True,
)

PRICES = Extract("prices", (*_PRODUCT_FIELDS, Field("price", "string", AMOUNT)))
BEGIN_INVENTORY = Extract(
    "begin_inventory", (*_INVENTORY_FIELDS, Field("start_date", "string", ISO_DATE))
)
END_INVENTORY = Extract(
    "end_inventory", (*_INVENTORY_FIELDS, Field("end_date", "string", ISO_DATE))
)

PRICE_UPDATES = Extract(
    "price_updates",
    (
        Field("update_id", "bigint", ID),
        *_PRODUCT_FIELDS,
        Field("change_type", "string", TEXT),
        Field("price", "string", AMOUNT),
        Field("effective_date", "string", ISO_DATE),
    ),
    stamped=True,
)

CSV_FILES = Extract(
    "csv_files",
    (
        Field("file_id", "bigint", ID),
        Field("feed", "string", TEXT),
        Field("file_name", "string", TEXT),
        Field("csv_text", "string", TEXT),
    ),
    stamped=True,
)

# The six full-load extracts and the two incremental feeds that arrive between loads.
EXTRACTS = {
    extract.name: extract
    for extract in (SALES, PURCHASES, PRICES, BEGIN_INVENTORY, END_INVENTORY, INVOICES)
}
FEEDS = {feed.name: feed for feed in (PRICE_UPDATES, CSV_FILES)}


class RawTables:
    """A folder of ``raw_<name>.parquet`` tables that can be used in place of the bronze layer."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        extract = (EXTRACTS | FEEDS)[name]
        path = files.join(self.folder, f"{extract.raw_name}.parquet")
        return self.spark.read.schema(extract.raw_schema).parquet(path)
