"""Test column functions against Python's built-in string, number and file handling.

The malformed CSV and JSON inputs are synthetic test data.
"""

import itertools
import json
import math
import sys

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, exists, lit, transform, when

from macropanel.functions import csv_text, json_text, labels, numbers, text
from tests import brute_force
from tests.support import create_df, to_tuples


def apply_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, zip(values), f"given {data_type}")
    return [result for (result,) in to_tuples(df.select(function(col("given"))))]


def generate_all_strings(alphabet, max_length):
    lengths = range(max_length + 1)
    return [
        "".join(tokens)
        for length in lengths
        for tokens in itertools.product(alphabet, repeat=length)
    ]


def test_strip_matches_python_whitespace_handling(spark):
    assert set(text.WHITESPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )
    chars = [*map(chr, range(0x3100)), chr(0xFEFF), chr(0x1F30D)]
    inputs = [*chars, *(f"{char} a{char}b\n{char}" for char in chars), ""]
    assert apply_column_function(spark, text.strip, inputs) == [
        s.strip() for s in inputs
    ]
    assert apply_column_function(spark, text.is_blank, inputs) == [
        not s.strip() for s in inputs
    ]


def test_to_number_matches_reference(spark):
    inputs = generate_all_strings("1.e-+ d", 5) + [
        None,
        "inf",
        "-INFINITY",
        " +Inf\v",
        "infinit",
        "NaN",
        "0x1p3",
        "1f",
        "1,234",
        "1_0",
        "1e999",
        "1e-999",
        "\f5\r\n",
        "5\0",
        "\x1c5",
        chr(0xA0) + "5",
        chr(0x665),
        "9" * 5000,
    ]
    assert apply_column_function(spark, numbers.to_number, inputs) == list(
        map(brute_force.number, inputs)
    )


def test_round2_matches_numpy_on_ties(spark):
    values = np.arange(-20_000, 20_000) / 1000
    assert apply_column_function(spark, numbers.round2, values, "double") == list(
        values.round(2)
    )
    assert apply_column_function(
        spark, numbers.round2, [0.125, 1.015, 0.545], "double"
    ) == [0.12, 1.01, 0.55]
    assert (
        math.copysign(
            1, apply_column_function(spark, numbers.round2, [-0.001], "double")[0]
        )
        == 1
    )


def test_usd_label_formatting(spark):
    cases = {
        1e12: "$1.00T",
        999_999_999: "$1000.00M",
        1_125_000: "$1.12M",
        999_999.5: "$1,000,000",
        1234.5: "$1,234",
        -2.5e9: "$-2.50B",
        4.5e15: "$4500.00T",
        None: None,
    }
    assert apply_column_function(spark, labels.usd_label, cases, "double") == list(
        cases.values()
    )
    values = [
        *np.arange(1e6, 3e7, 5000),
        *10 ** np.random.default_rng(0).uniform(-1, 30, 5000),
    ]
    expected = list(map(brute_force.dollars, values))
    assert apply_column_function(spark, labels.usd_label, values, "double") == expected


def test_percent_label_preserves_precision_for_large_values(spark):
    rates = 10 ** np.random.default_rng(0).uniform(11, 18, 5000) * np.resize(
        [1, -1], 5000
    )
    assert apply_column_function(spark, labels.percent_label, rates, "double") == [
        f"{rate:.2f}%" for rate in rates
    ]


def test_percent_label_growth_direction_and_size_class(spark):
    rates = [-0.0, -0.01, 12345.6, None]
    percentages = ["0.00%", "-0.01%", "12345.60%", None]
    assert (
        apply_column_function(spark, labels.percent_label, rates, "double")
        == percentages
    )
    assert apply_column_function(spark, labels.growth_direction, rates, "double") == [
        "▲",
        "▼",
        "▲",
        None,
    ]
    amounts = [None, 999_999.9, 1e6, 1e9, 1e12]
    assert apply_column_function(spark, labels.size_class, amounts, "double") == [
        "none",
        "small",
        "M",
        "B",
        "T",
    ]


def test_share_label_rounds_ties_to_even_and_applies_threshold(spark):
    cases = {
        98.5: "98.5%",
        2.0: "",
        2.01: "2.0%",
        20.05: "20.0%",
        20.15: "20.2%",
        0.0: "",
    }
    actual = apply_column_function(
        spark,
        lambda share: labels.format_share_label(share, lit(100.0)),
        cases,
        "double",
    )
    assert actual == list(cases.values())


def csv_table(body):
    records = csv_text.split_records(body)
    rows = transform(
        records,
        lambda record: transform(csv_text.split_fields(record), csv_text.unquote),
    )
    return when(~exists(records, csv_text.has_unclosed_quote), rows)


def test_csv_splitting_matches_csv_module_on_all_short_strings(spark):
    inputs = generate_all_strings('a",\n', 7) + generate_all_strings('a",\n\r ', 5)
    expected = [
        rows if quotes_closed else None
        for rows, quotes_closed in map(brute_force.csv_rows, inputs)
    ]
    assert apply_column_function(spark, csv_table, inputs) == expected


def test_csv_splitting_handles_very_long_fields(spark):
    long_field = 'say "hi",\r\n' * 200_000
    body = 'a,"' + long_field.replace('"', '""') + '"\r\n \t\r\n' + "b," * 50_000
    assert apply_column_function(spark, csv_table, [body]) == [
        [["a", long_field], ["b"] * 50_000 + [""]]
    ]


def is_valid_json(candidate):
    try:
        json.loads(candidate)
    except ValueError:
        return False
    return True


def test_is_json_matches_json_module_on_all_short_strings(spark):
    inputs = generate_all_strings(["[", "]", "{", "}", ",", "1", '"a":', '"'], 5)
    assert apply_column_function(spark, json_text.is_json, inputs) == list(
        map(is_valid_json, inputs)
    )


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.floats() | st.text(max_size=5),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
)


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(JSON_VALUES)
def test_is_json_matches_json_module_on_truncated_documents(spark, value):
    document = json.dumps(value)
    inputs = [
        part
        for offset in range(len(document) + 1)
        for part in (document[:offset], document[offset:])
    ]
    assert apply_column_function(spark, json_text.is_json, inputs) == list(
        map(is_valid_json, inputs)
    )
