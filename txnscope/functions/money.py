"""Exact money arithmetic.

Amounts are doubles with two decimals. Summing doubles makes the last bits
depend on row order, so sums run on ``decimal(18,2)`` (exact to the cent, and
the same for any partitioning) and are turned back into double at the end.
Averages that are shown in cents round half away from zero on integer cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_cents(amount) -> Column:
    """An amount as an exact two-decimal number."""
    return _col(amount).cast(CENTS)


def exact_sum(amount) -> Column:
    """Aggregate: sum of non-null amounts as an exact decimal; null when there are none."""
    return F.sum(as_cents(amount))


def to_double(decimal_value) -> Column:
    return _col(decimal_value).cast("double")


def mean_of(total_decimal, count) -> Column:
    """Mean as double: the exact total, converted to double, divided by the count; null if count is 0."""
    return F.try_divide(to_double(total_decimal), _col(count).cast("double"))


def half_up_mean_cents(total_decimal, count) -> Column:
    """Mean of ``count`` amounts whose exact sum is ``total_decimal``, rounded half away from zero to cents.

    Works on integer cents, so no binary rounding enters: |cents| * 2 + n over
    2 * n, floored, with the sign put back.
    """
    cents = (_col(total_decimal) * F.lit(100)).cast("decimal(38,0)")
    n = _col(count).cast("decimal(38,0)")
    numerator = F.abs(cents) * F.lit(2) + n
    denominator = n * F.lit(2)
    # numerator minus its remainder divides exactly, so the decimal quotient is a whole number
    magnitude = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("bigint")
    return F.when(n > 0, F.signum(cents) * magnitude / F.lit(100.0))
