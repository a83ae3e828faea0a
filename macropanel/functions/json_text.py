"""Column expressions for strictly parsing JSON text stored in a string column.

Spark's JSON functions stop after the first value and ignore trailing content. To detect this, the
input is wrapped in outer JSON, followed by a random sentinel, and is valid only if the sentinel is
parsed at the expected position. Unquoted ``NaN``, ``Infinity`` and ``-Infinity`` are accepted as
numbers, in exactly these spellings.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    regexp_replace,
    size,
    substr,
    substring_index,
    transform,
    when,
)

# Spark's representation of a numeric NaN that is parsed as a string.
NAN_LITERAL = '"NaN"'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_SENTINEL = f"seal{uuid.uuid4().hex}"
# Spark also parses +INF, -INF and +Infinity as numbers. This matches them outside string literals.
_NONSTANDARD_INFINITY_PATTERN = (
    r'(?s)\A(?:[^"+-]++|"(?:[^"\\]++|\\.)*+"|\+(?!I)|-(?!IN))*+[+-]'
)
_LEADING_QUOTE_PATTERN = r'(?<!\\)"(?=\\"|\\u0022)'


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse a JSON object. The corrupt-record field ``misfit`` is set on a schema mismatch."""
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "misfit"}
    return from_json(text, f"{schema}, misfit string", options)


def has_nonstandard_infinity(text: Column) -> Column:
    """Check whether the text has an unquoted infinity literal that only Spark's parser accepts."""
    is_candidate = text.contains("-INF") | text.contains("+I")
    return when(is_candidate, text.rlike(_NONSTANDARD_INFINITY_PATTERN)).otherwise(
        False
    )


def is_json(text: Column) -> Column:
    """Check that the text is exactly one JSON value, i.e. parses inside both object and array."""

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = concat(
            lit(f'{{"":{prefix}'), text, lit(f'{suffix},"{_SENTINEL}":true}}')
        )
        return from_json(wrapped, f"{_SENTINEL} boolean", _STRICT_JSON_OPTIONS)[
            _SENTINEL
        ].eqNullSafe(True)

    return (
        parses_when_wrapped("", "")
        & parses_when_wrapped("[", "]")
        & ~has_nonstandard_infinity(text)
    )


def parse_json_strict(text: Column, data_type: str, sentinel_template: str) -> Column:
    """Parse the text as ``data_type`` in one pass; return null unless it is exactly one such value.

    ``sentinel_template`` is JSON of that type with a ``%s`` placeholder for the sentinel in one of
    its strings. The caller is responsible for checking ``has_nonstandard_infinity``.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel_template % _SENTINEL}]}}")
    )

    def extract_if_valid(parsed: Column) -> Column:
        values = parsed[_SENTINEL]
        is_valid = parsed["misfit"].isNull() & get(values, 1).cast("string").contains(
            _SENTINEL
        )
        return when(is_valid, get(values, 0))

    parsed = parse_json_object(wrapped, f"{_SENTINEL} array<{data_type}>")
    return transform(array(parsed), extract_if_valid)[0]


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Check whether the text starts with ``bracket``, ignoring leading JSON whitespace."""
    return text.rlike(rf"\A[ \t\r\n]*+\{bracket}")


def resolve_duplicate_key(text: Column, key: str) -> Column:
    """Reduce an object that may repeat ``key`` to that key's last value; leave other text as is."""
    quoted_key = f'"{key}"'
    occurs_once = size(F.filter(json_object_keys(text), lambda k: k == key)).eqNullSafe(
        1
    )
    may_have_duplicates = (substring_index(text, quoted_key, 2) != text) & ~occurs_once
    # When parsed as a string, an array is indistinguishable from a string containing a JSON array.
    is_unambiguous = ~text.rlike(
        rf'{quoted_key}\s*+:\s*+"\s*+[\[{{\\]'
    ) & starts_with_bracket(text, "{")
    deduplicated = concat(
        lit(f"{{{quoted_key}:"), parse_json_object(text, f"{key} string")[key], lit("}")
    )
    return when(
        may_have_duplicates & is_unambiguous & is_json(text), deduplicated
    ).otherwise(text)


def escape_leading_quotes(text: Column) -> Column:
    """Escape a leading quote character in each JSON string by doubling it.

    Spark parses non-finite numbers as quoted strings. Escaping ensures that real string values
    cannot be mistaken for them.
    """
    escaped = regexp_replace(text, _LEADING_QUOTE_PATTERN, r'"\\"')
    return when(text.contains('\\"') | text.contains("\\u0022"), escaped).otherwise(
        text
    )


def string_text(value: Column) -> Column:
    """Restore the original value of a string escaped by ``escape_leading_quotes``."""
    return when(value.startswith('""'), substr(value, lit(2))).otherwise(value)


def number_text(value: Column) -> Column:
    """Remove the quotes Spark adds around infinities in a value parsed from escaped JSON."""
    is_infinite = value.isin('"Infinity"', '"-Infinity"')
    return when(is_infinite, btrim(value, lit('"'))).otherwise(value)
