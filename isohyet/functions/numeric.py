"""Expressions for missing values, rounding, ratios and bit masks."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, nanvl, rint, try_divide

DECIMALS = 6


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, as Spark sorts NaN above all numbers and propagates it in sums."""
    return nanvl(value, lit(None))


def round_float_noise(value: Column) -> Column:
    """Round off floating-point summation error so that equal readings compare as equal.

    Uses double arithmetic because ``F.round`` allocates a BigDecimal for every value.
    Adding zero normalises -0.0 to 0.0.
    """
    scale = 10.0**DECIMALS
    return rint(value * scale) / scale + 0.0


def bit_mask(position: Column) -> Column:
    """Return a long with only the bit at ``position`` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null if ``denominator`` is zero."""
    return try_divide(numerator * 100.0, denominator)
