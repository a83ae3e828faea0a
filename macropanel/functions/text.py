"""Column expressions for stripping whitespace from keys and detecting headers."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, substring, when

# Unicode whitespace plus the separators U+001C to U+001F. U+3000 is the highest such code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_NON_WHITESPACE_PATTERN = r"(?U)[^\s\x1c-\x1f]"


def has_boundary_chars_in(text: Column, first_range: str, last_range: str) -> Column:
    """Check whether the first and last characters are in the given ASCII ranges, e.g. ``"0-9"``.

    This only compares bytes, so it serves as a fast path around more expensive string functions.
    """
    last_byte = substring(text.cast("binary"), -1, 1)
    first_in_range = (text >= first_range[0]) & (text < chr(ord(first_range[-1]) + 1))
    return first_in_range & last_byte.between(
        last_range[0].encode(), last_range[-1].encode()
    )


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace. ``trim`` alone only removes ASCII spaces."""
    is_stripped = has_boundary_chars_in(text, "!-~", "!-~")
    return when(is_stripped, text).otherwise(btrim(text, lit(WHITESPACE)))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or whitespace-only."""
    return text.isNull() | ~text.rlike(_NON_WHITESPACE_PATTERN)


def is_digits(text: Column) -> Column:
    """Check whether the text consists of one or more ASCII digits, as year headers do."""
    return text.rlike(r"\A[0-9]++\z")
