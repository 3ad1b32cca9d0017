"""Exact arithmetic on monetary amounts stored as doubles.

Each double is interpreted as its shortest decimal representation, so 17.99 is exactly 17.99, and ties
round away from zero. Totals are therefore independent of row order and partitioning, and a product
that breaks even never shows a loss of 1e-12.

Casting a double to a decimal goes through a string and is slow. Per-row calculations therefore use
whole cents and fall back to decimals only for the rows that need them.

No finite amount is dropped. Whole cents are stored as doubles, which are exact up to 90 trillion dollars
(where reported values lose cent precision anyway) and accurate to 16 digits beyond that. Decimals support
20 integer digits and 18 fractional digits; amounts that exceed them fall back to doubles.
"""

from dataclasses import dataclass
from decimal import Decimal
from typing import Self

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    expr,
    lit,
    rint,
    struct,
    try_add,
    try_divide,
    try_multiply,
    try_subtract,
    try_sum,
    when,
)

CENT = Decimal("0.01")

# Spark reduces wide decimals to a scale of 6. Scaling by 1e12 preserves 18 places through any sum or product.
_DECIMAL_SHIFT = 12

# Sub-cent remainders are stored in units of 1e-10, which nearly always makes them integers.
_REMAINDER_SCALE = 10

_LOW_PART_MODULUS = float(1 << 32)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _scale_down_to_double(decimal_value: Column, places: int) -> Column:
    """Return the double nearest to ``decimal_value / 10**places``. Dividing doubles would round twice."""
    return concat(decimal_value.cast("string"), lit(f"E{-places}")).try_cast("double")


@dataclass(frozen=True, eq=False)
class Exact:
    """An amount computed as a scaled decimal (``fixed``), with a double (``rough``) as the fallback on overflow."""

    fixed: Column
    rough: Column

    @classmethod
    def stored(cls, struct_column: Column | str) -> Self:
        """Read an amount from a struct column created by :meth:`alias`."""
        return cls(
            _to_column(struct_column)["fixed"], _to_column(struct_column)["rough"]
        )

    def alias(self, name: str) -> Column:
        return struct(self.fixed.alias("fixed"), self.rough.alias("rough")).alias(name)

    def __add__(self, other: "Exact") -> "Exact":
        return Exact(try_add(self.fixed, other.fixed), self.rough + other.rough)

    def __sub__(self, other: "Exact") -> "Exact":
        return Exact(try_subtract(self.fixed, other.fixed), self.rough - other.rough)

    def __mul__(self, factor: Column | int | Decimal) -> "Exact":
        """Multiply the amount by an integer or a decimal."""
        return Exact(try_multiply(self.fixed, lit(factor)), self.rough * lit(factor))

    def __truediv__(self, count: Column) -> "Exact":
        return Exact(try_divide(self.fixed, count), try_divide(self.rough, count))

    def __abs__(self) -> "Exact":
        return Exact(F.abs(self.fixed), F.abs(self.rough))

    def __gt__(self, other: "Exact") -> Column:
        return coalesce(self.fixed > other.fixed, self.rough > other.rough)

    def only_if(self, condition: Column) -> "Exact":
        """Return the amount where the condition is true, and null otherwise."""
        return Exact(when(condition, self.fixed), when(condition, self.rough))

    def or_zero(self) -> "Exact":
        return Exact(
            when(self.rough.isNull(), 0).otherwise(self.fixed), or_zero(self.rough)
        )

    def total(self, window: WindowSpec | None = None) -> "Exact":
        """Aggregate function: sum over a group or window. Return null if there are no non-null values."""
        aggs = (
            try_sum(self.fixed),
            F.count(self.fixed),
            F.sum(self.rough),
            F.count(self.rough),
        )
        decimal_sum, decimal_count, double_sum, double_count = (
            agg.over(window) if window else agg for agg in aggs
        )
        return Exact(when(decimal_count == double_count, decimal_sum), double_sum)

    def round(self, places: int = 2) -> "Exact":
        return Exact(
            F.round(self.fixed, places - _DECIMAL_SHIFT), F.round(self.rough, places)
        )

    def to_double(self) -> Column:
        return coalesce(_scale_down_to_double(self.fixed, _DECIMAL_SHIFT), self.rough)


def _as_amount(value: Exact | str) -> Exact:
    return Exact.stored(value) if isinstance(value, str) else value


def to_exact(amount: Column | str) -> Exact:
    """Convert a column of any numeric type to an exact amount."""
    number = _to_column(amount)
    return Exact(
        try_multiply(number.try_cast("decimal(38,18)"), lit(10**_DECIMAL_SHIFT)),
        number.cast("double"),
    )


def extended_amount(unit_amount: Column | str, quantity: Column | str) -> Exact:
    """Multiply a unit amount by a quantity without rounding."""
    return to_exact(unit_amount) * _to_column(quantity)


def round_to_double(amount: Exact | str, places: int = 2) -> Column:
    """Round an exact amount and convert it to a double for reporting."""
    return _as_amount(amount).round(places).to_double()


def or_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def reported(amount: Exact | str) -> Column:
    """Convert a total to an unrounded double for reporting, replacing null with 0."""
    return or_zero(_as_amount(amount).to_double())


def from_hundredths(hundredths: Column | str) -> Column:
    """Convert cents to dollars, or basis points to percent, for reporting."""
    return _to_column(hundredths) / 100


def to_hundredths(value: Column | str) -> Column:
    """Convert a value with two decimal places to whole hundredths, which can be summed exactly."""
    return rint(_to_column(value) * 100)


def sum_integral_doubles(
    values: Column | str, window: WindowSpec | None = None
) -> Column:
    """Aggregate function: sum integer-valued doubles. Return null if there are no non-null values.

    High and low parts are summed separately, so small amounts keep their precision when large ones cancel out.
    """
    values = _to_column(values)
    high = rint(values * (1 / _LOW_PART_MODULUS)) * _LOW_PART_MODULUS
    high_sum, low_sum = (
        F.sum(part).over(window) if window else F.sum(part)
        for part in (high, values - high)
    )
    return high_sum + low_sum


def round_with_exact_fallback(
    estimate: Column, exact_result: Column, is_accurate: Column | bool = True
) -> Column:
    """Round a double estimate to a whole number, evaluating the slow exact expression only when needed.

    Where ``is_accurate`` is true, an estimate below 1e11 in magnitude must be within 0.001 of the true value, so
    it rounds correctly unless it is that close to a tie. The estimate is also used where ``exact_result`` is null.
    """
    rounded = rint(estimate)
    can_use_estimate = (
        (F.abs(estimate - rounded) < 0.499) & (F.abs(estimate) < 1e11) & is_accurate
    )
    # Adding zero normalizes -0.0 to 0.0.
    return coalesce(when(~can_use_estimate, exact_result), rounded + 0.0)


def round_to_cents(amount: Exact) -> Column:
    """Return the amount as a rounded number of cents, or null on decimal overflow."""
    return _scale_down_to_double(amount.round().fixed, _DECIMAL_SHIFT - 2)


def round_amount(amount: Column, places: int) -> Column:
    """Round a double to ``places`` decimal places. Most values already fit and pass through unchanged."""
    scale = 10**places
    return when(rint(amount * scale) / scale == amount, amount).otherwise(
        F.round(amount, places)
    )


def multiply_by_ratio(amount: Column | str, ratio: Decimal) -> Column:
    """Multiply an amount by a ratio and return the double nearest to the exact product."""
    amount = _to_column(amount)
    cents = to_hundredths(amount)
    numerator, denominator = (ratio * CENT).as_integer_ratio()
    return when(cents / 100 == amount, cents * numerator / denominator).otherwise(
        (to_exact(amount) * ratio).to_double()
    )


def line_total(unit_amount: Column | str, quantity: Column | str) -> Column:
    """Multiply a double unit amount by a quantity and round to two decimal places."""
    estimate = _to_column(unit_amount) * _to_column(quantity) * 100
    return from_hundredths(
        round_with_exact_fallback(
            estimate, round_to_cents(extended_amount(unit_amount, quantity))
        )
    )


def _from_unscaled(count: Column, places: int) -> Exact:
    """Convert an unscaled double to the exact amount ``count / 10**places``."""
    decimal_value = try_multiply(
        count.try_cast("decimal(38,8)"), lit(10 ** (_DECIMAL_SHIFT - places))
    )
    return Exact(decimal_value, count / 10**places)


def split_amount(amount: Column | str) -> tuple[Column, Column]:
    """Split a double into whole cents and a sub-cent remainder, two doubles that can be summed without rounding.

    The remainder is null in the common case where the amount has no fractional cents.
    """
    amount = _to_column(amount)
    cents = to_hundredths(amount)
    remainder = _scale_down_to_double(
        (to_exact(amount) - _from_unscaled(cents, 2)).fixed,
        _DECIMAL_SHIFT - _REMAINDER_SCALE,
    )
    return cents, when(cents / 100 != amount, remainder)


def combine_amount(cents: Column | str, remainder: Column | str) -> Exact:
    """Reconstruct an exact amount from the parts returned by :func:`split_amount`, or from their sums."""
    return _from_unscaled(_to_column(cents), 2) + _from_unscaled(
        or_zero(remainder), _REMAINDER_SCALE
    )


def exact_sum(amount: Column | str) -> Exact:
    """Aggregate function: sum a double column exactly. Return null if there are no non-null values."""
    cents, remainder = split_amount(amount)
    return combine_amount(sum_integral_doubles(cents), F.sum(remainder))


def extended_sum(unit_amount: str, quantity: str) -> Exact:
    """Aggregate function: sum ``unit_amount * quantity`` exactly. Return null if there are no non-null values."""
    return combine_amount(
        *(
            sum_integral_doubles(part * col(quantity))
            for part in split_amount(unit_amount)
        )
    )


def rounded_quotient(dividend: str, divisor: str) -> Column:
    """Divide two integer-valued columns and round to a whole number. Return null if the divisor is 0."""
    doubled_quotient = f"(try_cast(2 * {dividend} AS bigint) DIV nullif({divisor}, 0))"
    return expr(
        f"coalesce(double({doubled_quotient} - {doubled_quotient} DIV 2), rint(try_divide({dividend}, {divisor})))"
    )


def unscaled_quotient(dividend: Exact, divisor: Exact, places: int) -> Column:
    """Return ``dividend / divisor * 10**places`` rounded to a whole number.

    Decimal division would round twice, first to its own scale. Integer division of the doubled dividend rounds
    once. The result is null if the decimal divisor is 0 or the quotient is too large for a double to hold exactly.
    """
    scale = 10**places
    is_representable = (divisor.fixed != 0) & (
        F.abs(dividend.rough) * scale < F.abs(divisor.rough) * 2.0**52
    )
    doubled_quotient = call_function(
        "div", (dividend * (2 * scale)).fixed, divisor.fixed
    )
    return when(is_representable, F.round(doubled_quotient / 2))


def rounded_mean(total: Exact, count: Column | str, places: int = 2) -> Column:
    """Divide an exact total by a count and round for reporting. Return null if the count is 0."""
    return coalesce(
        unscaled_quotient(total, to_exact(count), places) / 10**places,
        try_divide(total.rough, count),
    )
