"""Lenient number parsing and the rounding rules of the curated tables.

Invalid input becomes null rather than NaN or an error, whether or not ANSI mode is enabled.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from epimart.functions.text import regexp_extract_or_null

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_PLAIN_NUMBER_PATTERN = r"^[0-9]{1,18}+(?:\.[0-9]*+)?+\z"
_ANY_NUMBER_PATTERN = (
    r"(?U)^\s*+([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)\s*+\z"
)


def is_finite(value: Column) -> Column:
    """Check whether a double is neither NaN nor infinite. Null input returns null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range so that outliers cannot dominate a model fit. Nulls are preserved."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal string as a double, ignoring surrounding whitespace; otherwise null.

    A direct cast would also accept `12d`, `0x1p3`, `NaN` and `inf`. Nearly all values are plain
    numbers, which cannot overflow and take a fast path that skips the regex extraction.
    """
    extracted = regexp_extract_or_null(text, _ANY_NUMBER_PATTERN).cast("double")
    # x % inf is x, or NaN if x overflowed. Unlike `finite_or_null`, this references the extraction
    # only once, which keeps the generated code small enough for the JVM to compile.
    fallback = F.nanvl(extracted % math.inf, F.lit(None))
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text.cast("double")).otherwise(
        fallback
    )


def fits_int32(value: Column) -> Column:
    """Check whether a double, rounded half away from zero, fits in a signed 32-bit integer."""
    return (value > INT_MIN - 0.5) & (value < INT_MAX + 0.5)


def to_count(value: Column) -> Column:
    """Round a double half away from zero to an int. Return null on 32-bit overflow."""
    # trunc(2x) - trunc(x) is exact, and avoids the decimal that `round` allocates for every value.
    rounded = (value * 2).cast("bigint") - value.cast("bigint")
    return F.when(fits_int32(value), rounded.cast("int"))


def to_bounded_int(value: Column, low: int, high: int) -> Column:
    """Cast a double to an int if it is a whole number in [`low`, `high`]; otherwise return null."""
    return F.when(
        value.between(low, high) & (value == F.rint(value)), value.cast("int")
    )


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even by scaling, rounding and scaling back, all in double arithmetic.

    This matches NumPy. `round` and `bround` use the decimal representation and differ near ties.
    """
    scale = float(10**decimals)
    return F.rint(value * scale) / scale


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded percentage, or null if the denominator is zero or either input is null."""
    return F.try_divide(numerator * 100.0, denominator)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Round `percent` to two decimals, as stored in the curated tables. The result may exceed 100."""
    return round_half_even(percent(numerator, denominator), 2)


def rounded_mean(value: Column, decimals: int) -> Column:
    """Aggregate values with three decimal places into a mean, rounded half away from zero.

    The sum uses decimal arithmetic because a floating-point sum depends on partitioning and can
    round a tie either way. Falls back to the floating-point mean if a value overflows the decimal.
    """
    decimal_value = value.try_cast("decimal(18,3)")
    exact_mean = F.round(
        F.try_divide(F.sum(decimal_value), F.count(decimal_value)), decimals
    ).cast("double")
    all_fit_decimal = F.count(decimal_value) == F.count(value)
    return F.when(all_fit_decimal, exact_mean).otherwise(
        F.round(F.avg(value), decimals)
    )
