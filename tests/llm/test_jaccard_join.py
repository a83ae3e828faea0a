"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from macropanel.llm import jaccard_join, prefix_filter
from macropanel.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    lower_ascii,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows


def brute_force_jaccard_join(rows, width, min_percent):
    """Return each document's ID, distinct shingle count, near-duplicate count and cluster ID."""
    shingles = {}
    for doc_id, text in rows:
        words = words_of(lower_ascii(text))
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    component, degrees = {doc_id: doc_id for doc_id in shingles}, Counter()
    for (left_id, left_set), (right_id, right_set) in combinations(shingles.items(), 2):
        if left_set and 100 * len(left_set & right_set) >= min_percent * len(
            left_set | right_set
        ):
            degrees.update([left_id, right_id])
            low, high = sorted([component[left_id], component[right_id]])
            component = {
                key: low if label == high else label for key, label in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), degrees[doc_id], component[doc_id])
        for doc_id in shingles
    ]


def make_near_duplicate_docs(seed):
    """Generate documents by randomly editing earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [
        random_text(rng, size, 30).split() for size in (1, 2, 4, 12, 40, 40, 90, 90)
    ]
    for _ in range(260):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = (
                random_text(rng, rng.randrange(3), 30).upper().split()
            )
        texts.append(words)
    return list(zip(rng.sample(range(-50, 1000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "width, percent, block", [(3, 90, 1500), (5, 80, 10**6), (1, 75, 700)]
)
def test_clusters_match_brute_force(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    rows = make_near_duplicate_docs(width)
    actual = find_near_duplicate_clusters(
        documents(spark, rows), width, percent, count_links=True
    )
    assert_same_rows(actual, brute_force_jaccard_join(rows, width, percent))


def test_link_tile_verifies_one_pair_per_near_duplicate(monkeypatch):
    verified_candidates = []
    original_verify = prefix_filter.Tile.verified

    def spy_verify(tile, probe, candidates):
        verified_candidates.extend(candidates)
        return original_verify(tile, probe, candidates)

    monkeypatch.setattr(prefix_filter.Tile, "verified", spy_verify)
    base_row = {
        "n_shingles": 101,
        "tokens": np.arange(100).tobytes(),
        "anchor": 0,
        "is_core": False,
    }
    roles = {"indexed": True, "probing": True}
    tile = pa.Table.from_pylist(
        [base_row | roles | {"node": n, "component": n} for n in range(300)]
    )
    assert len(prefix_filter.link_tile(tile, 90)) == len(verified_candidates) == 299


def test_duplicate_rows_are_joined_once_but_all_counted(
    spark, as_if_large, monkeypatch
):
    input_counts = []
    original_build_sets = jaccard_join.rare_first_sets

    def spy_build_sets(texts, *args):
        input_counts.append(texts.count())
        return original_build_sets(texts, *args)

    monkeypatch.setattr(jaccard_join, "rare_first_sets", spy_build_sets)
    nine_words = "a b c d e f g h i"
    rows = [(5, nine_words)] * 200 + [(None, "x y")] * 100 + [(None, None)] * 50
    rows += [(5, "other"), (3, nine_words + " j"), (9, nine_words.upper())]
    expected = (
        [(5, 9, 201, 3)] * 200 + [(None, 2, 99, None)] * 100 + [(None, 0, 0, None)] * 50
    )
    expected += [(5, 1, 0, 5), (3, 10, 201, 3), (9, 9, 201, 3)]
    assert_same_rows(
        find_near_duplicate_clusters(documents(spark, rows), 1, 90, count_links=True),
        expected,
    )
    assert input_counts == [6]


def test_handles_edge_case_rows(spark, as_if_large):
    long_text = random_text(random.Random(5), 100_000, 10**9)
    nine_words = "a b c d e f g h i"
    rows = [
        (1, "x y"),
        (1, "x y"),
        (1, "other"),
        (2, None),
        (3, " "),
        (4, " "),
        (None, "alone"),
    ]
    rows += [
        (None, long_text),
        (5, long_text + " more"),
        (7, nine_words),
        (6, nine_words + " j"),
        (8, "X\tY"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    num_shingles = len(set(long_text.split()))
    expected = [
        (1, 2, 1),
        (1, 2, 1),
        (1, 1, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 0, 4),
        (None, 1, None),
    ]
    expected += [
        (None, num_shingles, 5),
        (5, num_shingles + 1, 5),
        (7, 9, 6),
        (6, 10, 6),
        (8, 2, 1),
    ]
    assert_same_rows(find_near_duplicate_clusters(docs, 1, 90), expected)

    deduplicated = assert_conflicting_columns_preserved(
        drop_near_duplicates(docs, 1, 90)
    )
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in deduplicated], rows[1:7] + rows[8:11:2]
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_near_duplicate_clusters(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="min_percent"):
        find_near_duplicate_clusters(documents(spark, []), min_percent=0.8)
