"""Column expressions for parsing CSV text stored in a string column.

``from_csv`` requires one schema for all rows, but each input file has its own header. All regex
quantifiers here are possessive, so matching runs in linear time and cannot overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    when,
)

# Field values treated as null, whether quoted or not.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_BYTE_ORDER_MARK = chr(0xFEFF)

# A quote only starts quoting at the beginning of a field; elsewhere it is a literal character.
_QUOTED_FIELD_PREFIX_PATTERN = r'(?<![^,\r\n])"(?:[^"]++|"")*+'
_LINE_START_PATTERN = r"(?<![^\r\n])(?![ \t]*+(?:[\r\n]|\z))"
_RECORD_PATTERN = (
    rf'{_LINE_START_PATTERN}(?:[^"\r\n]++|{_QUOTED_FIELD_PREFIX_PATTERN}"?+|")++'
)
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:[^"]++|{_QUOTED_FIELD_PREFIX_PATTERN}"|(?<=[^,\r\n])")*+"'
)
_FIELD_PATTERN = rf',((?:{_QUOTED_FIELD_PREFIX_PATTERN}"?+)?+[^,]*+)'
# A quoted field is a run of adjacent "..." segments, with one literal quote between each pair.
_QUOTED_SEGMENT_PATTERN = r'\G"([^"]*+)"(?=("?))'


def strip_bom(text: Column) -> Column:
    """Remove the leading byte order mark (BOM), if present."""
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_records(text: Column) -> Column:
    """Split file contents into records, including the header. Skips blank lines and the BOM."""
    return regexp_extract_all(strip_bom(text), lit(_RECORD_PATTERN), 0)


def extract_header(text: Column) -> Column:
    """Return the first record of ``split_records``, or an empty string if there is none."""
    return regexp_extract(strip_bom(text), _RECORD_PATTERN, 0)


def has_unclosed_quote(text: Column) -> Column:
    """Check whether the text ends inside quotes, making the last record consume the remainder."""
    return text.rlike(_UNCLOSED_QUOTE_PATTERN)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes."""
    unquoted = regexp_replace(field, _QUOTED_SEGMENT_PATTERN, "$1$2")
    return when(field.startswith('"'), unquoted).otherwise(field)


def null_if_missing(text: Column) -> Column:
    """Replace ``NULL_TOKENS`` with null. Tokens padded with whitespace are left as is."""
    return when(~text.isin(*NULL_TOKENS), text)
