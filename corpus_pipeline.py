"""Five-stage pipeline that turns raw documents into token files for language model training.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``benchmark`` tables. All stages but the last preserve the input columns. See the
operator docs for the handling of null texts, ids and sources, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from macropanel.llm.decontamination import decontaminate
from macropanel.llm.frames import store
from macropanel.llm.jaccard_join import drop_near_duplicates
from macropanel.llm.language_id import (
    fit_language_model,
    has_letter,
    identify_languages,
)
from macropanel.llm.queries import export_tokens, build_standard_mix
from macropanel.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or score below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the ``lang`` column. If it is all null, only the letter check applies.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter())
    scored_df = identify_languages(docs.select("text", struct("*").alias("row")), model)
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a 10-gram from a benchmark item, or an entire shorter item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to their target weights, with one row per document use.

    If only some blocks of a document are sampled, ``text`` and ``n_chars`` cover just those blocks.
    """
    mixed_df = build_standard_mix(docs).documents()
    return mixed_df.withColumn("n_chars", length("text").cast("bigint"))


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write bit-packed token files (to the shared directory by default) and list their contents."""
    return export_tokens(docs, token_dir)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Token files are written to ``token_dir``, which must not already exist.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        options = {"token_dir": token_dir} if stage is write_token_ids else {}
        docs = store(stage(spark, docs, sf_dir, **options), name)
    return docs
