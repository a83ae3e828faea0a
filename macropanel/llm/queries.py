"""Queries that apply each corpus operator to a full table and return an auditable result.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark``
(item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding), each stored as
``NAME.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from macropanel.llm.decontamination import mark_contamination
from macropanel.llm.hash_forest import nearest_neighbours
from macropanel.llm.jaccard_join import find_near_duplicate_clusters
from macropanel.llm.language_id import fit_language_model, identify_languages
from macropanel.llm.line_dedup import remove_repeated_lines
from macropanel.llm.mixing import MixturePlan, mix_sources, assign_cyclic_weights
from macropanel.llm.sharding import write_shards
from macropanel.llm.substring_dedup import remove_repeated_substrings
from macropanel.llm.texts import text_bytes
from macropanel.llm.token_files import read_token_files, write_token_files
from macropanel.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from macropanel.sources.tables import read_table, create_small_df
from macropanel.workspace import new_scratch_path

URL_RULES = (
    {"host": "org", "path": "/", "verdict": ALLOW},
    {"host": "example.org", "path": "/es/", "verdict": BLOCK},
    {"host": "example.org", "path": "/en/1", "verdict": BLOCK},
    {"host": "com", "path": "/fr/", "verdict": ALLOW},
    {"host": "com", "path": "/de/", "verdict": BLOCK},
)
SOURCE_WEIGHTS = (3, 1, 2)
NUM_SHARDS = 16
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)


def build_standard_mix(docs: DataFrame) -> MixturePlan:
    """Plan a mixture 1.5 times the corpus size using ``SOURCE_WEIGHTS``, capped at two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), size_ratio=1.5, max_epochs=2
    )


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read them back and return each document's location and checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    output_path = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, output_path, tokenizer_path, EOS_TOKEN_ID, by_word=True)
    tokens = read_token_files(spark, output_path)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = _read_documents(spark, data_dir, "lang").withColumn("held_out", held_out)
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``. Pages that match no rule are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), 20)


def mixture_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that ``build_standard_mix`` samples from each document."""
    return build_standard_mix(_read_documents(spark, data_dir, "source")).usage()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a 10-gram shared with a benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return mark_contamination(
        _read_documents(spark, data_dir), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity on three-word shingles."""
    return find_near_duplicate_clusters(
        _read_documents(spark, data_dir), shingle_words=3, min_percent=90
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across all documents, keeping the first occurrence of each."""
    deduplicated = remove_repeated_lines(_read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def shard_placement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 16 shards of equal row count, then read back each document's shard assignment."""
    docs = _read_documents(spark, data_dir, "source")
    return write_shards(
        docs, output_dir or new_scratch_path(spark, "shards"), NUM_SHARDS
    ).select(
        "doc_id",
        (octet_length(text_bytes()).cast("bigint") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def token_checksums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``export_tokens`` on all documents."""
    return export_tokens(_read_documents(spark, data_dir), output_dir)


def without_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows and return a digest of each document's other words."""
    deduplicated = remove_repeated_substrings(
        _read_documents(spark, data_dir), window=20
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )
