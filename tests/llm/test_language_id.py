"""Test language identification: held-out accuracy, long documents and edge cases."""

import random

import pytest
from pyspark.sql.functions import lit

from macropanel.llm import queries
from macropanel.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import read_table_rows, to_tuples

# Two synthetic languages that differ only in letter order.
SYLLABLES = {"up": ["ab", "bc", "cd", "abc"], "down": ["ba", "cb", "dc", "cba"]}


def generate_text(language, num_words, seed=0):
    return " ".join(random.Random(seed).choices(SYLLABLES[language], k=num_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(language, 60, n), language)
        for n in range(20)
        for language in SYLLABLES
    ]
    invalid_rows = [
        (90, None, "none"),
        (91, "12 34", "digits"),
        (92, generate_text("up", 9), None),
    ]
    return documents(spark, rows + invalid_rows, "lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, steps=60)


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = queries.document_languages(spark, sample_dir).collect()
    held_out_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels)
        and 0.25 < len(held_out_correct) / len(predictions) < 0.42
    )
    assert sum(held_out_correct) / len(held_out_correct) > 0.98
    assert all(0 <= row.score <= 1 for row in predictions)


def test_handles_edge_case_rows_and_scores_long_texts_in_full(spark, model):
    long_text = generate_text("up", 3000) + " " + generate_text("down", 300_000)
    duplicate_row = (1, generate_text("up", 30, 99))
    rows = [
        duplicate_row,
        duplicate_row,
        (None, long_text),
        (2, None),
        (3, ""),
        (4, "12 ?! \u20ac"),
        (5, "ab bc " * 3),
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, rows)), model
    )
    predictions = assert_conflicting_columns_preserved(predictions_df)
    assert model.languages == ("down", "up") and len(predictions) == len(rows)
    language_by_id = {row["doc_id"]: row["lang_pred"] for row in predictions}
    assert language_by_id == {
        1: "up",
        None: "down",
        2: "und",
        3: "und",
        4: "und",
        5: "up",
    }
    assert all(
        (row["score"] == 0) == (row["lang_pred"] == "und") for row in predictions
    )
    assert identify_languages(documents(spark, []), model).count() == 0


def test_model_is_independent_of_ids_and_partitioning(labelled, model):
    retrained = fit_language_model(
        labelled.withColumn("doc_id", lit(7)).repartition(5), steps=60
    )
    assert all(
        (expected == actual).all()
        for expected, actual in zip(model.network, retrained.network)
    )


def test_small_training_sample_includes_rare_language(spark):
    rows = [(n, generate_text("up", 30, n), "up") for n in range(900)] + [
        (1000, "ba cb dc", "down")
    ]
    fitted_model = fit_language_model(
        documents(spark, rows, "lang string"), max_documents=10, steps=1
    )
    assert fitted_model.languages == ("down", "up")


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "some words", None)], "lang string")
    predictions_df = identify_languages(docs, fit_language_model(docs))
    assert to_tuples(predictions_df.select("lang_pred", "score")) == [("und", 0.0)]
