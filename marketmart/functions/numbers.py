"""Numeric expressions for flags, buckets, ratios and monetary amounts."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nullifzero,
    try_divide,
    when,
)

# Use decimals for money: a one-cent tolerance can't be checked reliably on floating-point sums.
MONEY_TOTAL = "decimal(28,2)"


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def bucketize(value: Column, bands: Mapping[float, object]) -> Column:
    """Return the label of the highest lower bound in ``bands`` that is <= ``value``, or null if there is none."""
    return coalesce(
        *(when(value >= bound, bands[bound]) for bound in sorted(bands, reverse=True))
    )


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient as a double, or null if either operand is null or the divisor is zero."""
    return try_divide(dividend.cast("double"), divisor)


def percent(part: Column, whole: Column) -> Column:
    """Return one count as a percentage of another, rounded half up to two decimals, or null if ``whole`` is zero."""
    part = part.cast("decimal(20,0)")
    whole = nullifzero(whole).cast("decimal(20,0)")
    basis_points = call_function("div", part * 20_000 + whole, whole * 2)
    return (basis_points * Decimal("0.01")).cast("decimal(18,2)")


def differs(left: Column, right: Column, tolerance: Decimal) -> Column:
    """Return whether two amounts differ by strictly more than ``tolerance``, or null if either is null."""
    return F.abs(left - right) > tolerance


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)
