"""Test the LSH forest against brute-force nearest neighbour search."""

import math

import numpy as np
import pytest

from macropanel.llm import hash_forest, queries
from macropanel.llm.hash_forest import LshForest, measure_recall, nearest_neighbours
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, create_df, read_table_rows, to_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: np.dot(vectors[query_id], vector)
            for vec_id, vector in vectors.items()
        }
        ranked_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


def compute_recall(actual, expected):
    expected_pairs = {(row[0], row[2]) for row in expected}
    return len(expected_pairs & {(row[0], row[2]) for row in actual}) / len(
        expected_pairs
    )


def test_sample_meets_recall_target_with_exact_scores(spark, large_sample_dir):
    rows = read_table_rows(large_sample_dir, "embeddings")
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    expected = list(
        brute_force_neighbours(vectors, [n for n in vectors if n % 20 == 0], 20)
    )
    actual = to_tuples(queries.embedding_neighbours(spark, large_sample_dir))
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert compute_recall(actual, expected) >= 0.95
    assert all(
        score == pytest.approx(vectors[a] @ vectors[b], 1e-12)
        for a, _, b, score in actual
    )


def test_recall_across_multiple_tiles_with_varying_norms(spark, monkeypatch):
    monkeypatch.setattr(hash_forest, "SHARD_COMPONENTS", 2**15)
    monkeypatch.setattr(hash_forest, "BLOCK_QUERIES", 16)
    rng = np.random.default_rng(2)
    vectors = dict(
        enumerate(rng.normal(size=(1500, 12)) * rng.lognormal(size=(1500, 1)))
    )
    df = create_df(spark, vectors.items(), VECTOR_SCHEMA)
    query_df = df.filter("vec_id < 40")
    expected = list(brute_force_neighbours(vectors, range(40), 5))
    assert_same_rows(nearest_neighbours(df, query_df, 5, recall=1), expected)
    actual_recall = compute_recall(
        to_tuples(nearest_neighbours(df, query_df, 5)), expected
    )
    assert actual_recall >= 0.95 and measure_recall(df, query_df, 5) == pytest.approx(
        actual_recall
    )


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(3)
    points = np.repeat(rng.normal(size=(200, 32)), 25, 0) + rng.normal(
        0, 0.2, (5000, 32)
    )
    forest = LshForest(
        points / np.linalg.norm(points, axis=1, keepdims=True), trees=32, seed=0
    )
    query_vectors = forest.points[::25]
    candidate_counts = []
    hits = []
    for query, hashes in zip(query_vectors, forest.hash_strings(query_vectors).T):
        candidates, _ = forest.candidates(query, hashes, 10, recall=0.95)
        candidate_counts.append(len(candidates))
        hits.extend(np.isin(np.argsort(-forest.points @ query)[:10], candidates))
    assert max(candidate_counts) < 100 and np.mean(hits) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(n, [1.0, 2.0]) for n in (4, 3, 2, 1, 1)] + list(
        enumerate(invalid_vectors, 10)
    )
    rows += [
        (5, [-1e150, 0.0]),
        (6, [9.0, 9.0, 9.0]),
        (7, [1.0, 0.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    df = with_conflicting_columns(create_df(spark, rows, VECTOR_SCHEMA))
    actual = nearest_neighbours(df, df.filter("vec_id NOT IN (2, 4, 5, 7)"), 4)
    expected = [
        (1, 1, 2, 5.0),
        (1, 2, 3, 5.0),
        (1, 3, 4, 5.0),
        (1, 4, 5, -1e150),
        (6, 1, 7, 9.0),
    ]
    expected += [(3, 1, 1, 5.0), (3, 2, 1, 5.0), (3, 3, 2, 5.0), (3, 4, 4, 5.0)]
    assert_same_rows(actual, expected)
    assert nearest_neighbours(df.limit(0), df).count() == 0
    assert nearest_neighbours(df, df.limit(0)).count() == 0
