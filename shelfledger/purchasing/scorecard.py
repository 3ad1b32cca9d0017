"""Vendor performance metrics for purchasing negotiations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    stddev_pop,
    try_divide,
    when,
)

from shelfledger.functions.money import exact_sum, reported
from shelfledger.purchasing.orders import reconcile_orders
from shelfledger.silver.rules import ORDER_KEY


def score_vendors(purchase_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compute metrics per vendor number, excluding lines and invoices with a null in the order key.

    ``matched_order_pct`` is the percentage of orders whose invoices match their receipts, among orders
    with complete data on both sides. Negative durations are treated as data entry errors and ignored.
    """
    purchase_lines = purchase_lines.dropna(subset=ORDER_KEY)
    invoices = invoices.dropna(subset=ORDER_KEY)
    metrics = _billing_metrics(purchase_lines, invoices).join(
        _delivery_metrics(purchase_lines), "vendor_number", "left"
    )
    return metrics.join(_invoice_terms_metrics(invoices), "vendor_number", "left")


def _days_between(start_col: str, end_col: str) -> Column:
    return when(col(end_col) >= col(start_col), datediff(end_col, start_col))


def _billing_metrics(purchase_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    status = col("status")
    comparable_count = count_if(
        status.isin("matched", "units_differ", "dollars_differ")
    )
    by_vendor = reconcile_orders(purchase_lines, invoices).groupBy("vendor_number")
    return by_vendor.agg(
        count("*").alias("order_count"),
        try_divide(100 * count_if(status == "matched"), comparable_count).alias(
            "matched_order_pct"
        ),
    )


def _delivery_metrics(purchase_lines: DataFrame) -> DataFrame:
    lead_days = _days_between("po_date", "receiving_date")
    return purchase_lines.groupBy("vendor_number").agg(
        avg(lead_days).alias("mean_lead_days"),
        stddev_pop(lead_days).alias("sd_lead_days"),
    )


def _invoice_terms_metrics(invoices: DataFrame) -> DataFrame:
    def sum_valid_amounts(amount_col: str) -> Column:
        return reported(
            exact_sum(when(expr("dollars > 0 AND freight >= 0"), col(amount_col)))
        )

    return invoices.groupBy("vendor_number").agg(
        try_divide(
            100 * sum_valid_amounts("freight"), sum_valid_amounts("dollars")
        ).alias("freight_pct"),
        avg(_days_between("invoice_date", "pay_date")).alias("mean_days_to_pay"),
    )
