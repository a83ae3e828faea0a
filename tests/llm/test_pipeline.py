"""Test the corpus pipeline on synthetic cases for each stage, edge cases and empty input."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from macropanel.llm.frames import store
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import create_df

MORE_COLUMNS = "lang string, source string, n_chars bigint"
BENCHMARK_ITEM = "which of these twelve words is the answer to the made up question"


@pytest.fixture
def data_dir(spark, tmp_path):
    items = create_df(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_only_the_expected_documents(spark, data_dir):
    rng = random.Random(7)
    clean = {n: random_text(rng, 200) for n in range(30)} | {
        None: random_text(rng, 30_000)
    }
    no_language = {40: None, 41: "", 42: "404 !!!"}
    duplicates = {50: clean[3], 51: clean[4].upper() + " and more"}
    contaminated = {
        60: f"{random_text(rng, 99)} {BENCHMARK_ITEM.title()}? {random_text(rng, 99)}"
    }
    texts = [*(clean | no_language | duplicates | contaminated).items(), (7, clean[7])]
    rows = [
        (n, text, "xx" if n else None, n and f"s{n % 3}" or None, None)
        for n, text in texts
    ]
    docs = with_conflicting_columns(documents(spark, rows, MORE_COLUMNS))

    stage_outputs, current_df = [], docs
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        current_df = store(stage(spark, current_df, data_dir), name)
        assert current_df.dtypes == docs.dtypes
        stage_outputs.append(assert_conflicting_columns_preserved(current_df))
    id_counts = [Counter(row["doc_id"] for row in output) for output in stage_outputs]
    assert id_counts[0] == Counter([*clean, *duplicates, *contaminated, 7])
    assert id_counts[1] == Counter([*clean, *contaminated])
    assert id_counts[2] == Counter(clean.keys())
    word_counts = [
        sum(len(words_of(row["text"])) for row in output) for output in stage_outputs
    ]
    assert (
        word_counts[3] == pytest.approx(1.5 * word_counts[2], abs=4)
        and max(id_counts[3].values()) == 2
    )

    token_rows = (
        corpus_pipeline.PIPELINE_STAGES[-1][1](spark, current_df, data_dir)
        .orderBy("start")
        .collect()
    )
    assert Counter(row.doc_id for row in token_rows) == id_counts[3]
    assert [row.start for row in token_rows] == [
        0,
        *(row.start + row.n_tokens for row in token_rows[:-1]),
    ]


def test_handles_empty_corpus(spark, data_dir):
    documents(spark, [], MORE_COLUMNS).write.parquet(f"{data_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, data_dir)
    assert (result.columns, result.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )


def test_language_filter_keeps_texts_with_letters_when_unlabelled(spark, data_dir):
    docs = documents(spark, [(1, "words", None), (2, "42", None)], "lang string")
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, data_dir)
    assert [row.doc_id for row in filtered_df.collect()] == [1]
