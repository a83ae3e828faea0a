"""Column expressions for parsing, rounding and comparing numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    greatest,
    least,
    lit,
    rint,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from macropanel.functions.text import has_boundary_chars_in

# A signed decimal with an optional exponent, or infinity, optionally padded with ASCII whitespace.
NUMBER_PATTERN = (
    r"\A\s*+[+-]?+"
    r"(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|(?i:inf(?:inity)?))"
    r"\s*+\z"
)


def to_number(text: Column) -> Column:
    """Parse the text as a double, or return null if it is invalid. Never returns NaN or raises.

    A plain cast would also accept ``NaN`` and the Java literals ``1d``, ``1f`` and ``0x1p3``. None
    of those starts with 1-9 and ends with a digit. Most cells do, so they can skip the regex.
    """
    can_skip_regex = has_boundary_chars_in(text, "1-9", "0-9")
    return when(can_skip_regex | text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def positive_or_null(number: Column) -> Column:
    """Return the number if it is positive, and therefore a valid observation, otherwise null."""
    return when(number > 0, number)


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark treats as greater than infinity."""
    return F.abs(number) < math.inf


def round2(number: Column) -> Column:
    """Round to two decimals in floating point: multiply by 100, round half to even, divide by 100.

    ``round`` and ``bround`` use the decimal representation and turn 1.015 into 1.02, not 1.01.
    Adding zero normalizes negative zero.
    """
    return rint(number * 100) / 100 + 0.0


def step_pct_change(previous: Column, current: Column) -> Column:
    """Compute the percent change between consecutive values in a series."""
    return (current / previous - 1) * 100


def span_pct_change(start: Column, end: Column) -> Column:
    """Compute start-to-end percent change. May differ from ``step_pct_change`` in the last bit."""
    return (end - start) / start * 100


def clip(number: Column, limit: float) -> Column:
    """Clamp a non-null number to the range ``[-limit, limit]``."""
    return greatest(lit(-limit), least(lit(limit), number))


def hash_to_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in (0, 1], for deterministic sampling."""
    return (shiftrightunsigned(xxhash64(*columns), 11) + 1) / 2.0**53


def sorted_array_median(sorted_values: Column) -> Column:
    """Return the median of a sorted array, averaging the middle two values for even lengths."""
    size = F.size(sorted_values)
    lower_idx = shiftright(size - 1, 1)
    upper_idx = shiftright(size, 1)
    return (get(sorted_values, lower_idx) + get(sorted_values, upper_idx)) / 2
