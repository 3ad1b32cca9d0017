"""Order reconciliation and landed costs. Both sides are aggregated per order first to avoid join fan-out."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, when

from shelfledger.functions.money import (
    CENT,
    Exact,
    to_exact,
    exact_sum,
    or_zero,
    reported,
)
from shelfledger.operators.joins import lookup_join
from shelfledger.silver.rules import ORDER_KEY, PURCHASES


def _order_totals(df: DataFrame, prefix: str) -> DataFrame:
    by_order = df.dropna(subset=ORDER_KEY).groupBy(*ORDER_KEY)
    return by_order.agg(
        count("*").alias(f"{prefix}_rows"),
        F.sum("quantity").alias(f"{prefix}_units"),
        exact_sum("dollars").alias(f"{prefix}_dollars"),
        bool_or(expr("quantity IS NULL OR dollars IS NULL")).alias(
            f"{prefix}_has_gaps"
        ),
    )


def reconcile_orders(
    purchase_lines: DataFrame, invoices: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Compare received and invoiced totals per order, reporting the first failed check as the status."""
    received = Exact.stored("received_dollars")
    invoiced = Exact.stored("invoiced_dollars")
    status = (
        when(col("invoiced_rows").isNull(), "not_invoiced")
        .when(col("received_rows").isNull(), "not_received")
        .when(col("received_has_gaps") | col("invoiced_has_gaps"), "incomplete")
        .when(col("received_units") != col("invoiced_units"), "units_differ")
        .when(abs(received - invoiced) > to_exact(lit(tolerance)), "dollars_differ")
        .otherwise("matched")
    )
    orders = _order_totals(purchase_lines, "received").join(
        _order_totals(invoices, "invoiced"), list(ORDER_KEY), "full"
    )
    return orders.select(
        *ORDER_KEY,
        or_zero("received_rows").alias("line_count"),
        or_zero("invoiced_rows").alias("invoice_count"),
        "received_units",
        "invoiced_units",
        received.to_double().alias("received_dollars"),
        invoiced.to_double().alias("invoiced_dollars"),
        status.alias("status"),
    )


def landed_costs(purchases: DataFrame, invoices: DataFrame) -> DataFrame:
    """Allocate each order's freight to its purchase lines by quantity and compute the landed unit cost."""
    order_units = purchases.groupBy(*ORDER_KEY).agg(F.sum("quantity").alias("units"))
    order_freight = invoices.groupBy(*ORDER_KEY).agg(
        reported(exact_sum("freight")).alias("freight")
    )
    freight_rates = order_units.join(order_freight, list(ORDER_KEY)).selectExpr(
        *ORDER_KEY, "freight / units AS freight_per_unit"
    )
    purchase_lines = purchases.select(*PURCHASES.key, "quantity", "cost_per_unit")
    freight_per_unit = or_zero("freight_per_unit")
    return lookup_join(purchase_lines, freight_rates, ORDER_KEY).select(
        *purchase_lines.columns,
        (freight_per_unit * col("quantity")).alias("freight_share"),
        (col("cost_per_unit") + freight_per_unit).alias("landed_cost_per_unit"),
    )
