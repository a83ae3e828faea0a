"""Test line and substring deduplication against a brute-force sliding-window reference."""

import random
import re

import pytest

from macropanel.llm import line_dedup, queries, substring_dedup
from macropanel.llm.line_dedup import remove_repeated_lines
from macropanel.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    deduplicate_windows,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, read_table_rows, to_tuples

# With one word per line, both operators split the text into the same units.
OPERATORS = [
    (remove_repeated_lines, "n_lines"),
    (remove_repeated_substrings, "n_words"),
]


def generate_overlapping_texts(seed):
    """Yield texts with a small vocabulary; about a third include a slice of a shared passage."""
    rng = random.Random(seed)
    passage = random_text(rng, 120, 50).split()
    for doc_id in rng.sample(range(-20, 500), 150):
        words, start = random_text(rng, rng.randrange(40), 6).split(), rng.randrange(60)
        if rng.random() < 1 / 3:
            words[5:5] = passage[start : start + rng.randrange(60)]
        yield doc_id, "".join(
            word + rng.choice(["\n", "\r\n", "\n\n"]) for word in words
        )


@pytest.mark.parametrize("window", [1, 3, 5, 20])
@pytest.mark.parametrize(("remove", "count"), OPERATORS)
def test_keeps_only_first_occurrences(
    spark, as_if_large, monkeypatch, remove, count, window
):
    monkeypatch.setattr(substring_dedup, "FREQUENT_OCCURRENCES", 16)
    monkeypatch.setattr(substring_dedup, "CROWDED_BYTES", 500)
    rows = list(generate_overlapping_texts(window))
    units_by_id = {doc_id: words_of(text) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            retained_units,
            len(units_by_id[doc_id]),
            len(units_by_id[doc_id]) - len(retained_units),
        )
        for doc_id, retained_units in deduplicate_windows(units_by_id, window).items()
    ]
    cleaned_df = remove(documents(spark, rows), window).select(
        "doc_id", "text", count, "n_removed"
    )
    assert_same_rows(
        [(n, words_of(text), *rest) for n, text, *rest in to_tuples(cleaned_df)],
        expected,
    )


@pytest.mark.parametrize(("remove", "count"), OPERATORS)
def test_handles_edge_case_rows(spark, remove, count):
    passage = "a\nb\nc"
    duplicate_row = (1, "p\nq\nr\n")
    rows = [
        duplicate_row,
        duplicate_row,
        (None, passage),
        (2, None),
        (3, ""),
        (4, passage),
        (5, "la\n" * 200_000),
    ]
    rows += [(6, f"\nx\n\n{passage}\né\r\ny\n{passage}\n"), (7, "A\nb\nc")]
    cleaned_df = remove(with_conflicting_columns(documents(spark, rows)), 3)
    expected = [
        (*duplicate_row, 3, 0),
        (*duplicate_row, 3, 0),
        (None, "", 3, 3),
        (2, None, 0, 0),
        (3, "", 0, 0),
    ]
    expected += [
        (4, passage, 3, 0),
        (5, "la", 200_000, 199_999),
        (6, "\nx\n\né\r\ny", 9, 6),
    ]
    actual = assert_conflicting_columns_preserved(cleaned_df)
    assert_same_rows(
        [(row["doc_id"], row["text"], row[count], row["n_removed"]) for row in actual],
        [*expected, (7, "A\nb\nc", 3, 0)],
    )
    spans = next(row["removed_spans"] for row in actual if row["doc_id"] == 6)
    assert spans == [{"start": 1, "end": 4}, {"start": 6, "end": 9}]
    assert remove(documents(spark, [])).count() == 0
    assert_same_rows(
        remove(documents(spark, [(1, None), (2, "a")])).select(count), [(0,), (1,)]
    )


def test_compares_whole_lines(spark):
    rows = [(1, "a b\nc d"), (2, "a b c\nd"), (3, "new one\na b\nc d\nlast one")]
    cleaned_df = remove_repeated_lines(documents(spark, rows), min_lines=2)
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), [*rows[:2], (3, "new one\nlast one")]
    )


def test_removes_short_duplicates_and_single_boilerplate_lines(spark):
    # Synthetic cases: (input text, expected text, expected number of removed lines).
    cases = [
        ("A whole paragraph on one line.", "A whole paragraph on one line.", 0),
        ("A whole paragraph on one line.", "", 1),
        ("first\nShare this\nsecond", "first\nShare this\nsecond", 0),
        ("third\nShare this\nfourth", "third\nfourth", 1),
        ("fifth\nShare this\nsecond\nsixth", "fifth\nsixth", 2),
        ("x\ny\nx", "x\ny", 1),
    ]
    docs = documents(spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)])
    cleaned_df = remove_repeated_lines(docs).select("doc_id", "text", "n_removed")
    assert_same_rows(
        cleaned_df, [(doc_id, *rest) for doc_id, (_, *rest) in enumerate(cases)]
    )


def test_matches_duplicate_passages_as_multiline_spans_and_other_lines_individually(
    spark, tmp_path, monkeypatch
):
    def spy_cut_spans(docs, spans, *args):
        recorded_spans.extend(to_tuples(spans.select("start", "end")))
        return original_cut_spans(docs, spans, *args)

    # Synthetic test data.
    passage = "\n".join(f"verse {number}" for number in range(12))
    rows = [
        (1, f"{passage}\nShare this"),
        (2, f"top\n{passage}\nown\nShare this\nend\nverse 4"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    recorded_spans = []
    original_cut_spans = line_dedup.cut_spans
    monkeypatch.setattr(line_dedup, "cut_spans", spy_cut_spans)

    cleaned_df = queries.without_repeated_lines(spark, str(tmp_path))
    assert_same_rows(cleaned_df, [(1, 13, 0, rows[0][1]), (2, 17, 14, "top\nown\nend")])
    passage_lines = {
        line
        for start, end in recorded_spans
        if end - start > 1
        for line in range(start, end)
    }
    assert passage_lines == set(range(1, 13))
    assert sorted(start for start, end in recorded_spans if end - start == 1) == [
        14,
        16,
    ]


def test_deduplicated_corpus_contains_each_line_once(spark, sample_dir):
    def split_lines(text):
        return re.findall(r"[^\r\n]+", text or "")

    lines_by_id = {
        row["doc_id"]: split_lines(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    expected = [
        (
            doc_id,
            len(lines_by_id[doc_id]),
            len(lines_by_id[doc_id]) - len(retained_lines),
            retained_lines,
        )
        for doc_id, retained_lines in deduplicate_windows(lines_by_id, 1).items()
    ]
    actual = to_tuples(queries.without_repeated_lines(spark, sample_dir))
    assert_same_rows(
        [(*counts, split_lines(text)) for *counts, text in actual], expected
    )
