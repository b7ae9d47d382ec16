"""Number parsing, rounding and order-independent summation.

Readings have two decimal places, so their means often fall on a rounding tie, where the last bit
of a floating-point sum can change a bill by a cent. Bills must not depend on partitioning or
batching, so readings are summed exactly to ten decimal places, which also represents any
MB / 1024 value losslessly.

A ``DECIMAL`` sum would do that at about seven times the cost. An *exact sum* is instead a struct
of primitive accumulators, which keeps it on Spark's fast hash aggregation path:

* ``whole``: the sum of the values rounded to integers, as a double. It is exact up to 2^53, and
  beyond that loses precision instead of overflowing, so an extreme outlier cannot fail a run.
* ``high`` and ``low``: the first and last five decimal digits of the remainders, as two longs, so
  that neither overflows below 9e13 rows per group.
* ``n``: the number of values.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    lit,
    rint,
    struct,
    try_divide,
    when,
    zeroifnull,
)

_DECIMAL_NUMBER = r"^[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"

_LIMB_BASE = 100_000
_SUM_FIELDS = ("whole", "high", "low", "n")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def parse_number(field: Column) -> Column:
    """Parse a finite decimal number with optional sign and exponent; return null if invalid."""
    return when(field.rlike(_DECIMAL_NUMBER), finite_or_null(field.try_cast("double")))


def div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero. Unlike ``/``, this avoids doubles."""
    return call_function("div", dividend, lit(divisor))


def round2(value: Column) -> Column:
    """Round to two decimal places as NumPy does: scale, round half to even, and scale back.

    Spark's ``round`` and ``bround`` use the decimal representation and differ on values like 1.015.
    """
    return rint(value * 100) / 100


def exact_sum(value: Column, copies: Column | None = None) -> Column:
    """Aggregate finite values into an exact sum, skipping nulls.

    Args:
        value: The double column to sum.
        copies: Number of original rows that each row represents, if the input was deduplicated.
    """
    rounded = rint(value)
    scaled_remainder = rint((value - rounded) * 1e10).cast("long")
    parts = [rounded, div(scaled_remainder, _LIMB_BASE), scaled_remainder % _LIMB_BASE]
    if copies is None:
        return _to_sum_struct([*map(F.sum, parts), count(value)])
    return _to_sum_struct(
        [F.sum(part * copies) for part in (*parts, value.isNotNull().cast("long"))]
    )


def merge_sums(partial: Column, over: WindowSpec | None = None) -> Column:
    """Merge partial exact sums, per group or ``over`` a window."""
    sums = [F.sum(partial[name]) for name in _SUM_FIELDS]
    return _to_sum_struct(
        sums if over is None else [sum_expr.over(over) for sum_expr in sums]
    )


def _to_sum_struct(accumulators: list[Column]) -> Column:
    return struct(
        *(
            value.alias(name)
            for name, value in zip(_SUM_FIELDS, accumulators, strict=True)
        )
    )


def exact_sum_to_double(exact: Column) -> Column:
    """Convert an exact sum to the nearest double, or 0 if empty. Only this step uses decimals."""
    integer_sum = exact["whole"]
    remainder = exact["high"] * Decimal("1e-5") + exact["low"] * Decimal("1e-10")
    total = integer_sum.try_cast("decimal(26,0)") + remainder
    return coalesce(total.cast("double"), integer_sum, lit(0.0))


def mean_of(exact: Column) -> Column:
    """Return the mean of the values in an exact sum, or null if it is empty."""
    return try_divide(exact_sum_to_double(exact), exact["n"])


def exact_mean(value: Column) -> Column:
    """Aggregate values into a mean that does not depend on partitioning."""
    return mean_of(exact_sum(value))


def sum_money(amount: Column) -> Column:
    """Sum amounts as whole cents to avoid floating-point drift; return 0 if there are none."""
    return zeroifnull(F.sum(rint(amount * 100))) / 100
