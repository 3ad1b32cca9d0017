"""Compute product unit costs and the profit and margin of each sale.

Profit and margin are computed as doubles and recomputed as decimals only for the few rows near a
rounding tie. This matches exact arithmetic at a fraction of the compute cost. Keep these expressions
short: whole-stage codegen puts them in the same method as the scan and the join, and the JVM does not
JIT-compile methods larger than 8,000 bytes.
"""

from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, try_divide, when

from shelfledger.functions.money import (
    Exact,
    to_exact,
    extended_amount,
    from_hundredths,
    round_with_exact_fallback,
    round_to_cents,
    multiply_by_ratio,
    unscaled_quotient,
)
from shelfledger.operators.joins import Lookup, lookup_join, prepare_lookup
from shelfledger.operators.medians import median_by
from shelfledger.silver.rules import PRODUCT_KEY
from shelfledger.silver.tables import Silver
from shelfledger.sources.extracts import SALES

# Products with no purchase history are assumed to cost this fraction of their sales price.
FALLBACK_COST_RATIO = Decimal("0.60")

# Below this line total, profit computed with doubles is accurate to a thousandth of a cent.
_DOUBLE_SAFE_DOLLARS = 1e9

# Margins are stored in basis points (hundredths of a percent).
_MARGIN_PLACES = 4


def median_costs(purchases_df: DataFrame) -> DataFrame:
    """Compute the exact median of each product's positive unit costs, without weighting by quantity.

    Costs have four decimal places, so the sort size is bounded by a product's price range, not its row count.
    """
    return median_by(
        purchases_df.filter("cost_per_unit > 0"),
        PRODUCT_KEY,
        "cost_per_unit",
        "median_cost_per_unit",
    )


def build_cost_lookup(silver: Silver) -> Lookup:
    """Build a :func:`median_costs` lookup and identify its hot keys (best sellers), for reuse across sales batches."""
    return prepare_lookup(median_costs(silver.costed_receipts)).for_rows_like(
        silver.sales, PRODUCT_KEY
    )


@cache
def unit_cost(known_cost: str, fallback_ratio: Decimal = FALLBACK_COST_RATIO) -> Column:
    """Return the product's known unit cost, falling back to a fraction of the sales price."""
    return coalesce(known_cost, multiply_by_ratio("sales_price", fallback_ratio))


def _profit(cost: str) -> Exact:
    return to_exact("sales_dollars") - extended_amount(cost, "sales_quantity")


def _is_double_safe() -> Column:
    return F.abs("sales_dollars") < _DOUBLE_SAFE_DOLLARS


@cache
def profit_cents(cost: str) -> Column:
    """Compute a sale's profit in whole cents. ``cost`` is the name of the unit cost column."""
    profit = _profit(cost)
    return round_with_exact_fallback(
        profit.rough * 100, round_to_cents(profit), _is_double_safe()
    )


@cache
def margin_points(cost: str) -> Column:
    """Compute a sale's margin as unrounded profit divided by line total, rounded to whole basis points.

    Line totals that exceed the decimal scale, such as floating-point residue from a subtraction, fall back to doubles.
    """
    revenue = col("sales_dollars")
    profit = _profit(cost)
    fits_decimal = revenue.try_cast("decimal(38,18)") == revenue
    exact_bps = when(
        fits_decimal, unscaled_quotient(profit, to_exact(revenue), _MARGIN_PLACES)
    )
    return round_with_exact_fallback(
        try_divide(profit.rough * 10**_MARGIN_PLACES, revenue),
        exact_bps,
        _is_double_safe(),
    )


def with_cost_and_profit(
    sales_df: DataFrame,
    costs: DataFrame | Lookup,
    fallback_ratio: Decimal = FALLBACK_COST_RATIO,
) -> DataFrame:
    """Add cost, profit and margin to silver sales, using the output of :func:`median_costs`.

    ``median_cost_per_unit`` is null where ``cost_per_unit`` is a fallback estimate. ``profit_cents`` and
    ``margin_points`` are whole numbers, so they can be summed exactly and efficiently.
    """
    cost = "cost_per_unit"
    costed_df = lookup_join(sales_df, costs, PRODUCT_KEY).withColumn(
        cost, unit_cost("median_cost_per_unit", fallback_ratio)
    )
    return costed_df.withColumns(
        {"profit_cents": profit_cents(cost), "margin_points": margin_points(cost)}
    )


def costed_sales(silver: Silver) -> DataFrame:
    """Apply :func:`with_cost_and_profit` to silver sales, using median costs from silver purchases."""
    return with_cost_and_profit(silver.sales, median_costs(silver.costed_receipts))


def format_costed_sales(costed_df: DataFrame) -> DataFrame:
    """Format costed sales for reporting, with profit in dollars and margin in percent."""
    return costed_df.select(
        *SALES.required,
        "cost_per_unit",
        from_hundredths("profit_cents").alias("profit_dollars"),
        from_hundredths("margin_points").alias("margin_pct"),
    )
