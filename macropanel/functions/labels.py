"""Labels, arrows and text bars for reports and charts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    format_number,
    lit,
    repeat,
    replace,
    rint,
    try_divide,
    when,
)

# Display symbols and sizes for reports and charts.
DOLLAR_UNITS = {"T": 1e12, "B": 1e9, "M": 1e6}
RISING, FALLING = "▲", "▼"
WINNER_LABEL = "*** FASTEST ***"
BAR_BLOCK = "█"
TREND_BAR_WIDTH = 30
SHARE_BAR_WIDTH = 40
MIN_LABELLED_SHARE_PCT = 2


def _format_two_decimals(number: Column) -> Column:
    """Format a double's exact value to two decimals, rounding half to even, without separators.

    ``format_string`` rounds the shortest decimal representation instead. So does ``format_number``
    when that has fewer than two decimals, so very large numbers are cast to exact decimals first.
    """
    integer_part = when(F.abs(number) >= 2.0**43, number.try_cast("bigint"))
    exact_decimal = integer_part.cast("decimal(19,0)") + (number - integer_part).cast(
        "decimal(10,9)"
    )
    default_formatted = replace(format_number(number, 2), lit(","))
    return coalesce(bround(exact_decimal, 2).cast("string"), default_formatted)


def _unit_suffix(amount: Column) -> Column:
    return coalesce(
        *(when(amount >= scale, unit) for unit, scale in DOLLAR_UNITS.items())
    )


def usd_label(amount: Column) -> Column:
    """Format an amount as a compact dollar label, such as ``$1.23B`` or ``$12,345``.

    The unit is chosen before rounding, so 999,999,999 becomes ``$1000.00M``.
    """
    abs_amount = F.abs(amount)
    scaled = coalesce(
        *(when(abs_amount >= scale, amount / scale) for scale in DOLLAR_UNITS.values())
    )
    abbreviated = concat(_format_two_decimals(scaled), _unit_suffix(abs_amount))
    return concat(lit("$"), coalesce(abbreviated, format_number(amount, 0)))


def size_class(amount: Column) -> Column:
    """Return the amount's unit suffix, ``small`` if below one million, or ``none`` if null."""
    return coalesce(
        _unit_suffix(amount), when(amount.isNull(), "none").otherwise("small")
    )


def percent_label(pct: Column) -> Column:
    """Format a percentage to two decimals, such as ``-3.20%``. Zero is unsigned."""
    return concat(_format_two_decimals(pct + 0.0), lit("%"))


def growth_direction(pct: Column) -> Column:
    """Return an up arrow for a non-negative rate and a down arrow for a negative one."""
    return when(pct >= 0, RISING).when(pct < 0, FALLING)


def _build_bar_columns(fraction: Column, width: int) -> dict[str, Column]:
    length = (fraction * width).try_cast("int")
    return {"bar_length": length, "bar": repeat(lit(BAR_BLOCK), length)}


def build_trend_bar(total: Column, max_total: Column) -> dict[str, Column]:
    """Build the ``bar_length`` and ``bar`` columns for a total, scaled to ``max_total``."""
    return _build_bar_columns(try_divide(total, max_total), TREND_BAR_WIDTH)


def build_share_bar(pct: Column) -> dict[str, Column]:
    """Build the ``bar_length`` and ``bar`` columns for a percentage share."""
    return _build_bar_columns(pct / 100, SHARE_BAR_WIDTH)


def format_share_label(pct: Column, total_pct: Column) -> Column:
    """Format a pie slice label, such as ``20.0%``. Small slices get an empty label.

    Shares rounded to two decimals rarely sum to 100, so the pie chart normalizes them. Working in
    whole basis points keeps the threshold comparison and rounding ties exact.
    """
    share_bps = rint(pct * 100)
    total_bps = rint(total_pct * 100)
    per_mille = rint(try_divide(share_bps * 1000, total_bps))
    label = concat(format_number(per_mille / 10, 1), lit("%"))
    return when(share_bps * 100 > total_bps * MIN_LABELLED_SHARE_PCT, label).otherwise(
        ""
    )
