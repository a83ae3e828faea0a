"""Test benchmark decontamination against a brute-force n-gram comparison."""

import random
import re

from macropanel.llm import decontamination
from macropanel.llm.decontamination import (
    decontaminate,
    find_matches,
    mark_contamination,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    lower_ascii,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_overlap(text, items, window_size):
    def tokenize(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(value))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        width = min(window_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(matched_ids)


def test_contamination_matches_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(decontamination, "BENCHMARK_PART_BYTES", 400)
    rng = random.Random(4)
    rows = [(n, random_text(rng, rng.randrange(60), 4)) for n in range(120)]
    items = [
        (n, random_text(rng, rng.randrange(3, 14), 4).replace(" ", ", "))
        for n in range(5, 17)
    ]
    marked_df = mark_contamination(
        documents(spark, rows), create_df(spark, items, ITEM_SCHEMA), window=5
    )
    expected = [(n, *brute_force_overlap(text, items, 5)) for n, text in rows]
    assert_same_rows(
        marked_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_reports_maximal_match_once_without_crossing_documents(spark):
    docs = documents(spark, [(1, "x B-c d_e f y"), (2, "a b"), (3, "c d")]).coalesce(1)
    matches = find_matches(
        docs.sort("doc_id"), create_df(spark, [(7, "a b c d e f g")], ITEM_SCHEMA), 3
    )
    assert_same_rows(matches.drop("doc_key", "text_key"), [(1, "7", 1, 1, 6)])


def test_handles_edge_case_rows(spark):
    long_text = "la " * 100_000
    rows = [
        (1, "Été x"),
        (1, "Été x"),
        (1, "été"),
        (None, long_text),
        (2, None),
        (3, ""),
        (4, "z"),
    ]
    items = create_df(
        spark,
        [(5, "Été"), (5, "Été"), (6, "la " * 300), (7, None), (None, "z")],
        ITEM_SCHEMA,
    )
    docs = with_conflicting_columns(documents(spark, rows))
    marked_df = mark_contamination(docs, items)
    expected = [(1, 2, 1, 1, ["5"])] * 2 + [
        (1, 1, 0, 0, []),
        (None, 100_000, 100_000, 300, ["6"]),
    ]
    expected += [(2, 0, 0, 0, []), (3, 0, 0, 0, []), (4, 1, 1, 1, [])]
    columns = ["doc_id", "n_words", "n_hit", "longest_match", "item_ids"]
    assert_same_rows(marked_df.select(columns), expected)
    clean_rows = assert_conflicting_columns_preserved(decontaminate(docs, items))
    assert {row["text"] for row in clean_rows} == {"été", None, ""}
    assert decontaminate(docs, items.limit(0)).count() == len(rows)
    assert mark_contamination(docs.limit(0), items).count() == 0
