"""Validation and deduplication rules for each extract."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfledger.operators.columns import (
    convert_columns,
    require_columns,
    snake_case_columns,
)
from shelfledger.operators.dedup import keep_least, keep_least_sifted
from shelfledger.sources import extracts
from shelfledger.sources.extracts import Extract

PRODUCT_KEY = ("brand", "description")
ORDER_KEY = ("vendor_number", "po_number")


def drop_null_product_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null brand or description."""
    return df.filter("brand IS NOT NULL AND description IS NOT NULL")


@dataclass(frozen=True)
class CleaningRule:
    """Cleaning configuration for one extract. Columns that the extract does not declare pass through.

    Attributes:
        condition: SQL predicate that valid rows satisfy, evaluated on parsed values.
        key: business key columns; empty if duplicate rows are legitimate.
        preference: ascending sort columns for deduplication; the first row per key is kept.
    """

    extract: Extract
    condition: str = "true"
    key: tuple[str, ...] = ()
    preference: tuple[str, ...] = ()

    def typed(self, bronze_df: DataFrame) -> DataFrame:
        """Return all rows with snake_case column names and parsed values."""
        renamed_df = require_columns(
            snake_case_columns(bronze_df), self.extract.required, self.extract.name
        )
        return convert_columns(renamed_df, self.extract.kinds)

    def usable(self, bronze_df: DataFrame) -> DataFrame:
        """Return the typed rows that satisfy the condition, including duplicates."""
        return self.typed(bronze_df).filter(self.condition)

    def deduplicate(self, valid_df: DataFrame, prefilter: bool = False) -> DataFrame:
        """Keep the preferred row per key. With ``prefilter``, only rows with duplicate keys are shuffled."""
        dedup_fn = keep_least_sifted if prefilter else keep_least
        return dedup_fn(valid_df, self.key, self.preference) if self.key else valid_df

    def clean(self, bronze_df: DataFrame) -> DataFrame:
        """Return the valid rows, deduplicated by key."""
        return self.deduplicate(self.usable(bronze_df))

    def preference_through(self, last_column: str) -> tuple[str, ...]:
        """Return the preference columns up to and including ``last_column``."""
        return self.preference[: self.preference.index(last_column) + 1]

    def deduplicate_through(self, valid_df: DataFrame, last_column: str) -> DataFrame:
        """Deduplicate by key, selecting only the key and the preference columns through ``last_column``.

        Later columns only break ties between rows that match on these, so they can be pruned.
        """
        order_cols = self.preference_through(last_column)
        return keep_least(valid_df.select(*self.key, *order_cols), self.key, order_cols)


def _stock_count_rule(extract: Extract, date_col: str) -> CleaningRule:
    return CleaningRule(
        extract,
        condition="inventory_id IS NOT NULL AND brand IS NOT NULL AND price > 0",
        key=("inventory_id",),
        preference=("store", *PRODUCT_KEY, "size", "on_hand", "price", date_col),
    )


SALES = CleaningRule(extracts.SALES)

PURCHASES = CleaningRule(
    extracts.PURCHASES,
    condition="brand IS NOT NULL AND quantity > 0",
    key=(*ORDER_KEY, *PRODUCT_KEY, "receiving_date"),
    preference=(
        "vendor_name",
        "quantity",
        "purchase_price",
        "dollars",
        "po_date",
        "invoice_date",
    ),
)

PURCHASE_PRICES = CleaningRule(
    extracts.PRICES,
    condition="brand IS NOT NULL AND description IS NOT NULL AND price > 0",
    key=PRODUCT_KEY,
    preference=("price",),
)

INVOICES = CleaningRule(
    extracts.INVOICES,
    condition="po_number IS NOT NULL",
    key=(*ORDER_KEY, "invoice_date"),
    preference=("pay_date", "quantity", "dollars", "freight"),
)

BEG_INVENTORY = _stock_count_rule(extracts.BEGIN_INVENTORY, "start_date")
END_INVENTORY = _stock_count_rule(extracts.END_INVENTORY, "end_date")

# Cleaning rules by silver table name.
RULES = {
    "sales": SALES,
    "purchases": PURCHASES,
    "purchase_prices": PURCHASE_PRICES,
    "invoice_purchases": INVOICES,
    "beg_inventory": BEG_INVENTORY,
    "end_inventory": END_INVENTORY,
}
