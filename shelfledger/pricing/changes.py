"""Apply price changes to the price list. Results are independent of arrival order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, struct, when

from shelfledger.operators.columns import union_by_name
from shelfledger.operators.joins import as_of_join
from shelfledger.silver.rules import PRODUCT_KEY, PURCHASES, CleaningRule
from shelfledger.silver.tables import with_line_cost
from shelfledger.sources.extracts import PRICE_UPDATES

PRICE_CHANGE_SCHEMA = "brand bigint, description string, price double, effective_date date, update_id bigint"

_VALID_UPDATE = CleaningRule(
    PRICE_UPDATES,
    condition="brand IS NOT NULL AND description IS NOT NULL AND effective_date IS NOT NULL"
    " AND (change_type = 'delete' OR change_type = 'set' AND price > 0)",
)


def filter_valid_changes(raw_updates_df: DataFrame) -> DataFrame:
    """Return the valid price updates, representing deletes as a null price."""
    new_price = when(col("change_type") == "set", col("price")).alias("price")
    return _VALID_UPDATE.usable(raw_updates_df).select(
        *PRODUCT_KEY, new_price, "effective_date", "update_id"
    )


def initial_prices(price_list_df: DataFrame) -> DataFrame:
    """Convert the silver price list to changes with a null effective date, which sort before all others."""
    return price_list_df.selectExpr(
        *PRODUCT_KEY,
        "price",
        "date(NULL) AS effective_date",
        "bigint(NULL) AS update_id"
    )


def build_change_log(price_list_df: DataFrame, raw_updates_df: DataFrame) -> DataFrame:
    return union_by_name(
        [initial_prices(price_list_df), filter_valid_changes(raw_updates_df)]
    )


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per product by effective date and then update ID, including deletes."""
    latest_df = changes.groupBy(*PRODUCT_KEY).agg(
        F.max(struct("effective_date", "update_id", "price")).alias("last")
    )
    return latest_df.select(
        *PRODUCT_KEY, "last.price", "last.effective_date", "last.update_id"
    )


def current_prices(changes: DataFrame) -> DataFrame:
    """Return the price list with all changes applied."""
    return deciding_changes(changes).filter("price IS NOT NULL")


def _latest_price_per_day(changes: DataFrame) -> DataFrame:
    """Deduplicate to one price per product and effective date, keeping the one with the highest update ID."""
    by_day = changes.groupBy(*PRODUCT_KEY, "effective_date")
    return by_day.agg(F.max(struct("update_id", "price"))["price"].alias("price"))


def build_price_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per product and period of unchanged price. ``valid_to`` is exclusive."""
    window = Window.partitionBy(*PRODUCT_KEY).orderBy("valid_from")
    daily_df = _latest_price_per_day(changes).withColumnRenamed(
        "effective_date", "valid_from"
    )
    changed_df = daily_df.withColumn("before", lag("price").over(window)).filter(
        "price IS DISTINCT FROM before"
    )
    history_df = changed_df.withColumn(
        "valid_to", lead("valid_from").over(window)
    ).filter("price IS NOT NULL")
    return history_df.select(
        *PRODUCT_KEY,
        "valid_from",
        "valid_to",
        "price",
        col("valid_to").isNull().alias("is_current")
    )


def cost_as_of_receipt(purchases_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute purchase line costs using the list price effective on the receiving date."""
    prices_df = _latest_price_per_day(changes).withColumnRenamed("price", "list_price")
    joined_df = as_of_join(
        purchases_df,
        prices_df,
        PRODUCT_KEY,
        day="receiving_date",
        effective_day="effective_date",
    )
    return with_line_cost(joined_df).select(
        *PURCHASES.key, "quantity", "list_price", "cost_per_unit", "total_cost"
    )
