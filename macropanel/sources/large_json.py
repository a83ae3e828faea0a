"""Parse a large JSON document in parallel across tasks.

``storage.read_chunks`` splits the document between records, or between the values of its columns.
Restoring the brackets that are open at each split turns every chunk into a standalone document with
the same structure. The original document is valid if and only if all of its chunks are.

Column values are indexed across chunks, and values with the same index form one record.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    expr,
    first,
    flatten,
    forall,
    is_valid_utf8,
    isnotnull,
    isnull,
    lead,
    lit,
    map_entries,
    posexplode,
    rtrim,
    sort_array,
    struct,
    transform,
    when,
)

from macropanel.functions import json_text
from macropanel.functions.text import strip
from macropanel.operators.joins import broadcast_if_small, get_shuffle_partitions
from macropanel.operators.staging import with_columns_evaluated_once
from macropanel.sources.deliveries import (
    is_invalid_json,
    parse_json_rows,
    unwrap_envelope,
)
from macropanel.workspace import checkpoint

_CHUNK_KEY = ["file_id", "chunk"]
_SEGMENT_KEY = [*_CHUNK_KEY, "place"]


def _to_json_documents(chunks: DataFrame) -> DataFrame:
    """Wrap each chunk into a standalone JSON document in ``body``.

    ``counts`` is false if a later duplicate ``data`` key overrides the chunk's records. For
    column-oriented data (``by_column``), every chunk after the first continues the previous chunk's
    last column (``resumes``), with a 0 as a placeholder for that column's earlier values.
    """
    text = col("text")
    chunk = col("chunk")
    data_keys = col("data_keys")
    file_window = Window.partitionBy("file_id")
    data_window = Window.partitionBy("file_id", "data_keys")
    chunk_starts = chunks.select(
        *_CHUNK_KEY,
        data_keys,
        ((chunk == 0) & json_text.starts_with_bracket(text, "[")).alias("opens_bare"),
        ((chunk > 0) & ~text.startswith("{")).alias("starts_in_column"),
    )
    ends_in_column = lead("starts_in_column", default=False).over(
        file_window.orderBy(chunk)
    )
    chunk_flags = chunk_starts.withColumn("ends_in_column", ends_in_column).select(
        *_CHUNK_KEY,
        "starts_in_column",
        "ends_in_column",
        bool_or("opens_bare").over(file_window).alias("is_bare"),
        (chunk == F.max(chunk).over(file_window)).alias("is_last"),
        (data_keys == F.max(data_keys).over(file_window)).alias("counts"),
        bool_or("ends_in_column").over(data_window).alias("by_column"),
        (chunk > F.min(chunk).over(data_window)).alias("resumes"),
    )
    prefix = (
        when(chunk == 0, "")
        .when(col("starts_in_column"), '{"data":{"":[0')
        .when(col("is_bare"), "[")
        .otherwise('{"data":[')
    )
    suffix = when(col("is_bare"), "]").otherwise("]}")
    closed_text = (
        when(col("is_last"), text)
        .when(col("ends_in_column"), concat(text, lit("]}}")))
        .otherwise(concat(rtrim(text, lit(", \t\r\n")), suffix))
    )
    # Each file was read by a single task. Repartition so that its chunks are parsed in parallel.
    repartitioned = chunks.repartition(get_shuffle_partitions(chunks), *_CHUNK_KEY)
    body = concat(prefix, closed_text).alias("body")
    return repartitioned.join(
        broadcast_if_small(checkpoint(chunk_flags)), _CHUNK_KEY
    ).select(*_CHUNK_KEY, "file_path", body, "counts", "by_column", "resumes")


def _parse_record_oriented(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse record-oriented chunks into summaries and indexed records."""
    documents = unwrap_envelope(documents)
    is_active = col("counts")
    chunk_summaries = checkpoint(
        documents.select(
            *_CHUNK_KEY,
            "file_path",
            (is_invalid_json() | ~is_valid_utf8("body")).alias("is_malformed"),
            (is_active & isnull("rows")).alias("has_bad_shape"),
            when(is_active, sort_array("header")).alias("header"),
            when(is_active, F.size("rows")).alias("records"),
        )
    )
    running_total = F.sum("records").over(
        Window.partitionBy("file_id").orderBy("chunk")
    )
    offsets = chunk_summaries.select(
        *_CHUNK_KEY, (running_total - col("records")).alias("offset")
    )
    records = (
        documents.filter(is_active)
        .select(*_CHUNK_KEY, posexplode("rows").alias("index", "row"))
        .join(broadcast_if_small(offsets), _CHUNK_KEY)
        .selectExpr("file_id", "int(offset + index) AS index", "row")
    )
    return chunk_summaries.drop("chunk"), records


def _with_column_arrays(documents: DataFrame) -> DataFrame:
    """Add ``columns``, the key-to-array entries under ``data``, or null for any other structure."""
    documents = with_columns_evaluated_once(
        documents, marked=json_text.escape_leading_quotes(col("body"))
    )
    documents = with_columns_evaluated_once(
        documents, text=json_text.resolve_duplicate_key(col("marked"), "data")
    )
    schema_and_template = (
        "struct<data map<string, array<string>>>",
        '{"data":{"%s":[]}}',
    )
    parsed = json_text.parse_json_strict(col("text"), *schema_and_template)
    return with_columns_evaluated_once(documents, columns=map_entries(parsed["data"]))


def _column_segments(chunk_summaries: DataFrame) -> DataFrame:
    """Return one row per array per chunk, with its ``column`` number and ``offset`` in that column."""
    is_continuation = col("is_rest")
    size = col("size")
    file_window = Window.partitionBy("file_id").orderBy("chunk", "place")
    column_window = Window.partitionBy("file_id", "column").orderBy("chunk", "place")
    return (
        chunk_summaries.select(
            *_CHUNK_KEY,
            "file_path",
            "resumes",
            posexplode("sizes").alias("place", "entry"),
        )
        .withColumn("is_rest", col("resumes") & (col("place") == 0))
        .withColumn("size", col("entry.size") - is_continuation.cast("int"))
        .withColumn("column", count_if(~is_continuation).over(file_window))
        .withColumn("offset", F.sum(size).over(column_window) - size)
        .withColumn("key", first("entry.key").over(column_window))
    )


def _parse_column_oriented(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse column-oriented chunks into summaries and indexed records."""
    documents = _with_column_arrays(documents)
    body = col("body")
    is_active = col("counts")
    has_nonstandard_infinity = json_text.has_nonstandard_infinity(body)
    is_invalid = when(isnull("columns"), ~json_text.is_json(body)).otherwise(
        has_nonstandard_infinity
    )
    has_arrays = forall("columns.value", isnotnull).eqNullSafe(True)
    sizes = expr(
        "transform(columns, it -> struct(it.key AS key, size(it.value) AS size))"
    )
    chunk_summaries = checkpoint(
        documents.select(
            *_CHUNK_KEY,
            "file_path",
            "resumes",
            (is_invalid | ~is_valid_utf8(body)).alias("is_malformed"),
            (is_active & ~has_arrays).alias("has_bad_shape"),
            when(is_active & has_arrays, sizes).alias("sizes"),
        )
    )
    segments = checkpoint(_column_segments(chunk_summaries))
    segments_by_column = segments.groupBy("file_id", "file_path", "column", "key")
    column_lengths = segments_by_column.agg(F.sum("size").alias("length"))
    files = checkpoint(
        column_lengths.groupBy("file_id", "file_path").agg(
            sort_array(collect_list(struct("column", "key")))["key"].alias("keys"),
            (F.min("length") < F.max("length")).alias("has_bad_shape"),
            F.max("length").alias("records"),
        )
    )
    offsets = segments.selectExpr(
        *_SEGMENT_KEY, "column", "offset", "int(is_rest) AS stand_ins"
    )
    cells = (
        documents.select(
            *_CHUNK_KEY, posexplode("columns.value").alias("place", "values")
        )
        .join(broadcast_if_small(offsets), _SEGMENT_KEY)
        .select("*", posexplode("values").alias("index", "value"))
        .filter("index >= stand_ins")
        .selectExpr(
            "file_id", "int(offset + index - stand_ins) AS index", "column", "value"
        )
    )
    # Repartition first: a chunk has few values per record, so map-side aggregation would not help.
    records = (
        cells.repartition("file_id", "index")
        .groupBy("file_id", "index")
        .agg(
            sort_array(collect_list(struct("column", "value")))["value"].alias("values")
        )
        .join(broadcast_if_small(files.select("file_id", "keys")), "file_id")
        .select("file_id", "index", struct("keys", "values").alias("row"))
    )
    error_flags = chunk_summaries.select(
        "file_id", "file_path", "is_malformed", "has_bad_shape"
    )
    file_summaries = files.withColumn("header", transform("keys", strip)).drop("keys")
    return error_flags.unionByName(file_summaries, allowMissingColumns=True), records


def parse_large_json(chunks: DataFrame) -> DataFrame:
    """Parse chunked JSON files into the same output as ``deliveries.parse_files``.

    ``chunks`` must be the materialized output of ``storage.read_chunks``, without corrupt archives.
    """
    documents = _to_json_documents(chunks)
    summaries, records = _parse_record_oriented(documents.filter("NOT by_column"))
    column_summaries, column_records = _parse_column_oriented(
        documents.filter("by_column")
    )
    summaries = summaries.unionByName(column_summaries)
    records = records.unionByName(column_records)
    files = summaries.groupBy("file_id", "file_path").agg(
        bool_or("is_malformed").alias("is_malformed"),
        bool_or("has_bad_shape").alias("has_bad_shape"),
        array_distinct(flatten(collect_set("header"))).alias("header"),
        F.sum("records").alias("records"),
    )
    texts = chunks.selectExpr("file_id", "int(chunk + 1) AS part_no", "text")
    return parse_json_rows(files, records, texts)
