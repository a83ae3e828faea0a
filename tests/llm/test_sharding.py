"""Tests for sharding: shard balance, per-shard source distribution, and output files."""

from collections import Counter

import pyarrow.parquet as pq

from macropanel.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SOURCE_ROWS = {"hot": 1201, "middle": 333, None: 70, "tiny": 3}


def make_mixed_source_rows():
    return [
        (n, f"text {n}", source)
        for n, source in enumerate(Counter(SOURCE_ROWS).elements())
    ]


def test_shards_are_stratified_by_source_and_sorted_by_slot(spark, tmp_path):
    rows = make_mixed_source_rows()
    output_dir = tmp_path / "shards"
    written_df = write_shards(
        documents(spark, rows, "source string"), str(output_dir), 7
    )
    assert_same_rows(written_df.select("doc_id", "text", "source"), rows)
    for shard in range(7):
        files = sorted((output_dir / f"shard={shard}").glob("*.parquet"))
        shard_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        assert len(shard_rows) in (len(rows) // 7, len(rows) // 7 + 1)
        counts = Counter(row["source"] for row in shard_rows)
        assert all(
            abs(counts[source] - size / 7) < 2.5 for source, size in SOURCE_ROWS.items()
        )


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark, as_if_large):
    docs_df = documents(spark, make_mixed_source_rows(), "source string")
    sharded_df = assign_shards(docs_df, 4)
    assert_same_rows(assign_shards(docs_df.repartition(5), 4), sharded_df)
    assert assign_shards(docs_df, 4, seed=1).intersect(sharded_df).count() < 30


def test_single_row_sources_do_not_skew_shards(spark):
    rows = [(n, "", "large" if n % 2 else f"site {n}") for n in range(800)]
    sharded_df = assign_shards(documents(spark, rows, "source string"), 4).filter(
        "source = 'large'"
    )
    assert all(
        75 < row["count"] < 125 for row in sharded_df.groupBy("shard").count().collect()
    )


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [(1, "a", "s")] * 4 + [
        (None, None, None),
        (None, "", "s"),
        (2, "x" * 2_000_000, "s"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows, "source string"))
    actual = assert_conflicting_columns_preserved(
        assign_shards(docs_df.withColumn("slot", docs_df.text), 3)
    )
    assert_same_rows(
        [(row["doc_id"], row["text"], row["source"]) for row in actual], rows
    )
    assignments = sorted((row["shard"], row["slot"]) for row in actual)
    assert assignments == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (2, 0), (2, 1)]
    assert write_shards(docs_df.limit(0), str(tmp_path / "none"), 3).count() == 0
