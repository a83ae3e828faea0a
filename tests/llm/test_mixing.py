"""Test source mixing: hand-computed targets, block contents and edge cases."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from macropanel.llm import queries
from macropanel.llm.mixing import mix_sources, permute_index, assign_cyclic_weights
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, create_df, to_tuples

WEIGHT_SCHEMA = "source string, weight double"


def numbered_words(doc_id, num_words):
    return " ".join(f"{doc_id}:{i}" for i in range(num_words))


@pytest.fixture(scope="module")
def docs(spark):
    """Create three sources of 1,000, 6,000 and 3,000 words, with every word globally unique."""
    sizes = [("a", 100)] * 10 + [("b", 3000), *[("b", 75)] * 40] + [(None, 150)] * 20
    rows = [
        (n, numbered_words(n, size), source) for n, (source, size) in enumerate(sizes)
    ]
    return documents(spark, rows, "source string")


def mix_with_small_blocks(docs):
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    return mix_sources(docs, weights, size_ratio=1.3, block_words=16, shard_blocks=200)


@pytest.fixture(scope="module")
def mix(docs):
    return mix_with_small_blocks(docs)


def test_permute_index_is_bijective_for_any_size_and_varies_by_key(spark):
    indices_df = spark.sql("SELECT explode(array(1, 2, 7, 64, 101)) size").selectExpr(
        "size", "explode(sequence(0, size - 1)) number"
    )
    permuted_cols = (
        permute_index(col("number"), col("size"), lit(key)).alias(key) for key in "ab"
    )
    rows = to_tuples(indices_df.select("size", "number", *permuted_cols))
    assert sorted((row[0], row[2]) for row in rows) == sorted(row[:2] for row in rows)
    assert sum(len(set(row[1:])) == 3 for row in rows) > 150


def test_redistributes_excess_from_capped_sources_and_meets_targets(mix):
    # Split 13,000 words 3:1:2. Source a is capped at 2,000, then null at 6,000; b gets the rest.
    usage_by_source = (
        mix.usage().groupBy("source", "source_size", "target").agg(F.sum("taken"))
    )
    expected = [
        ("a", 1000, 2000.0, 2000),
        ("b", 6000, 5000.0, 5000),
        (None, 3000, 6000.0, 6000),
    ]
    assert_same_rows(usage_by_source, expected)


def test_blocks_documents_and_usage_are_consistent(mix):
    blocks = mix.blocks().collect()
    block_words = [
        words_of(" ".join(passage.text for passage in block.passages))
        for block in blocks
    ]
    assert [len(words) for words in block_words] == [block.n_words for block in blocks]
    assert sum(block.n_words != 16 for block in blocks) == 5
    assert sorted(200 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    for shard in range(4):
        assert (
            50
            < sum(block.source == "b" for block in blocks if block.shard == shard)
            < 105
        )

    word_counts = Counter(word for words in block_words for word in words)
    assert word_counts == Counter(
        word for row in mix.documents().collect() for word in words_of(row.text)
    )
    assert {count for word, count in word_counts.items() if word.startswith("10:")} == {
        1
    }
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert max(word_counts.values()) == 2
    assert all(row.taken == words_per_doc[row.doc_id] for row in mix.usage().collect())


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(
    docs, mix, as_if_large
):
    blocks_df = mix_with_small_blocks(docs.repartition(7)).blocks()
    assert_same_rows(blocks_df, mix.blocks())
    assert "Python" not in blocks_df._jdf.queryExecution().executedPlan().toString()


def test_handles_edge_case_rows(spark):
    duplicate_row = (1, " a\tb ", "s")
    long_text = numbered_words(9, 50_000)
    rows = [
        duplicate_row,
        duplicate_row,
        (None, long_text, "s"),
        (2, None, "s"),
        (3, "", "empty"),
        (4, "x", "out"),
    ]
    edge_case_df = with_conflicting_columns(documents(spark, rows, "source string"))
    weights = create_df(
        spark,
        [("s", 1.0), ("empty", 5.0), ("absent", 9.0), ("out", None)],
        WEIGHT_SCHEMA,
    )
    result = mix_sources(edge_case_df, weights, size_ratio=3)
    expected = [
        (1, 2, 4),
        (1, 2, 4),
        (None, 50_000, 100_000),
        (2, 0, 0),
        (3, 0, 0),
        (4, 1, 0),
    ]
    assert_same_rows(result.usage().select("doc_id", "size", "taken"), expected)
    text_counts = Counter(
        row["text"] for row in assert_conflicting_columns_preserved(result.documents())
    )
    assert text_counts == {duplicate_row[1]: 4, long_text: 2}

    empty_mix = queries.build_standard_mix(documents(spark, [], "source string"))
    assert empty_mix.usage().count() == empty_mix.blocks().count() == 0
