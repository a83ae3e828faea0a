"""Tests that skew-handling helpers match the built-in Spark operations when groups are split."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    lag,
    lead,
    median,
    row_number,
    spark_partition_id,
)

from macropanel.operators import distribution, identity, joins, ordering
from tests.support import assert_same_rows, create_df, to_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


def create_skewed_panel_df(spark, *order_exprs):
    return spark.range(6000, numPartitions=5).selectExpr(
        *order_exprs,
        "if(id % 3 = 0, 'hot', string(id % 401)) AS country_name",
        "int(2000 + pmod(hash(id), 3) * 2) AS year",
        "double(pmod(hash(id, 1), 4) + 1) AS value",
    )


ROW_ID_EXPRESSIONS = {
    "dense": ["id AS row_id"],
    "random": ["xxhash64(id) AS row_id"],
    "clustered": ["if(id = 0, -9000000000000000000, id) AS row_id"],
    "many files": ["id DIV 7 AS file_id", "int(id % 7 + 1) AS record_no"],
    "two formats": [
        "id DIV 2 AS file_id",
        "1 AS record_no",
        "string(id % 2) AS source_format",
    ],
    "one file": ["5L AS file_id", "int(id + 1) AS record_no"],
    "codes": ["string(id DIV 2) AS country_code", "string(id % 2) AS indicator_code"],
}


@pytest.mark.parametrize("order", ROW_ID_EXPRESSIONS.values(), ids=ROW_ID_EXPRESSIONS)
def test_previous_value_matches_window_lag(spark, order):
    panel_df = create_skewed_panel_df(spark, *order)
    window = Window.partitionBy("country_name").orderBy(
        "year", *panel_df.columns[: len(order)]
    )
    assert_same_rows(
        ordering.with_previous_value(panel_df, ["country_name"]),
        panel_df.withColumn("previous_value", lag("value").over(window)),
    )


@pytest.mark.parametrize("order", ROW_ID_EXPRESSIONS.values(), ids=ROW_ID_EXPRESSIONS)
def test_blocks_are_balanced_for_any_id_distribution(spark, order):
    block_sizes = dict(
        to_tuples(
            ordering.with_source_block(create_skewed_panel_df(spark, *order))
            .groupBy("block")
            .count()
        )
    )
    assert len(block_sizes) >= 8 and max(block_sizes.values()) < 1.3 * 6000 / len(
        block_sizes
    )


def test_positions_match_window_row_number(spark):
    df = create_skewed_panel_df(spark, "id AS row_id")
    order_cols = [desc("value"), "row_id"]
    window = Window.partitionBy("country_name")
    assert_same_rows(
        ordering.with_position(df, ["country_name"], order_cols),
        df.select(
            "*",
            row_number().over(window.orderBy(*order_cols)),
            F.count("*").over(window),
        ),
    )


def test_hot_key_neighbours_match_window_lag_and_lead(spark, monkeypatch):
    monkeypatch.setattr(ordering, "PAGE_ROWS", 7)
    df = create_skewed_panel_df(spark, "id AS row_id")
    order_cols = ["value", "row_id"]
    window = Window.partitionBy("country_name").orderBy(*order_cols)
    neighbours_df = ordering.distinct_with_neighbours(
        df.union(df), ["country_name"], order_cols, ["row_id"]
    )
    window_exprs = (row_number(), lag("row_id"), lead("row_id"))
    assert_same_rows(
        neighbours_df.selectExpr(
            "row_id", "position", "previous.row_id AS before", "next.row_id AS after"
        ),
        df.select("row_id", *(expr.over(window) for expr in window_exprs)),
    )


def test_concentration_sort_distributes_tied_totals_across_tasks(spark, monkeypatch):
    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        max_task_sizes.append(
            max(
                count for _, count in to_tuples(checkpointed_df.groupBy("task").count())
            )
        )
        return checkpointed_df

    max_task_sizes = []
    original_checkpoint = ordering.checkpoint
    monkeypatch.setattr(ordering, "checkpoint", checkpoint_spy)
    totals_df = spark.range(8000).selectExpr(
        "string(id) country_name",
        "'Asia' continent",
        "2000 year",
        "1D + id % 2 * id gdp_usd",
    )
    assert distribution.gdp_concentration(totals_df).first().median_gdp_usd == 1.5
    assert max(max_task_sizes) < 1500


def test_hot_key_condition_matches_only_hot_keys(spark):
    df = create_skewed_panel_df(spark, "id AS row_id")
    is_hot = joins.hot_key_condition(df, ["country_name"])
    assert to_tuples(df.filter(is_hot).groupBy("country_name").count()) == [
        ("hot", 2000)
    ]
    assert joins.hot_key_condition(df, ["row_id"]) is None


@pytest.mark.parametrize("accuracy", [8, 50, 10_000])
def test_medians_are_exact_at_any_sketch_accuracy(spark, monkeypatch, accuracy):
    monkeypatch.setattr(ordering, "MEDIAN_SKETCH_ACCURACY", accuracy)
    df = spark.range(20_000, numPartitions=5).selectExpr(
        "if(id % 3 = 0, 0, int(sqrt(id * 2))) AS year",
        "double(hash(id) % (year % 4 * 3 + 1000 * (1 - year % 2))) AS value",
    )
    assert_same_rows(
        ordering.yearly_medians(df, "value"), df.groupBy("year").agg(median("value"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    df = create_skewed_panel_df(spark, "id AS row_id").replace("7", None)
    lookup_df = create_df(
        spark,
        [("hot", 1), ("5", 2), ("absent", 3), (None, 4)],
        "country_name string, n int",
    )
    assert_same_rows(
        joins.lookup_join(df, lookup_df, ["country_name"], how),
        df.join(lookup_df, "country_name", how),
    )


def test_salted_lookup_distributes_hot_key_across_partitions(spark):
    df = create_skewed_panel_df(spark, "id AS row_id")
    joined_df = joins.lookup_join(
        df, df.select("country_name").distinct(), ["country_name"]
    )
    partition_sizes = dict(to_tuples(joined_df.groupBy(spark_partition_id()).count()))
    assert max(partition_sizes.values()) < 6000 / 3


def test_broadcast_threshold_uses_bytes_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert joins.is_broadcastable(
        create_df(spark, [("x",), (None,)] * 10, "name string")
    )
    assert not joins.is_broadcastable(create_df(spark, [("x" * 2000,)], "name string"))


def test_identity_groups_handle_long_chain_and_hot_key(spark):
    chain_names = [f"Chain {i:03}" for i in random.Random(0).sample(range(300), 300)]
    pairs = [
        (name, f"C{code}") for i, name in enumerate(chain_names) for code in (i, i + 1)
    ]
    shared_code_names = [f"Crowd {i:03}" for i in range(400)]
    pairs += [(name, "SHARED") for name in shared_code_names]
    pairs += [
        ("C1", None),
        ("Lone", None),
        ("Lone", ""),
        ("C1", ""),
        ("", "C1"),
        (None, "SHARED"),
    ]
    groups_df = identity.country_identity_groups(
        create_df(spark, pairs, "country_name string, country_code string")
    )
    expected = [
        (name, min(group), len(group))
        for group in (chain_names, shared_code_names, ["C1"], ["Lone"])
        for name in group
    ]
    assert_same_rows(groups_df, expected)


def test_salting_supports_map_and_variant_columns(spark):
    df = spark.range(300).selectExpr(
        "if(id < 200, 0, id) AS key",
        "struct(map('id', id) AS headers) AS page",
        "parse_json(string(id)) AS extra",
    )
    lookup_df = spark.range(250).selectExpr("id AS key", "id + 1 AS value")
    salted_df, _, _ = joins.salt_hot_keys(df, lookup_df, ["key"])
    assert salted_df.select("salt").distinct().count() == 8
    assert (
        joins.lookup_join(df, lookup_df, ["key"]).filter("value = key + 1").count()
        == 250
    )
