"""Parse a large CSV file in parallel, with support for line breaks inside quoted fields.

A task that starts mid-file cannot tell whether it is inside quotes, so each chunk of lines is
scanned for both cases. A small summary row per chunk then resolves the actual quote state at every
boundary. If a chunk starts mid-record, that prefix is moved to the chunk where the record began.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    is_valid_utf8,
    lag,
    length,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from macropanel.functions import csv_text
from macropanel.functions.text import is_blank
from macropanel.operators.joins import broadcast_if_small
from macropanel.operators.staging import with_columns_evaluated_once
from macropanel.sources.deliveries import parse_csv_lines
from macropanel.workspace import checkpoint

_CHUNK_KEY = ["file_id", "chunk"]


def _compute_chunk_states(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's quote state at both ends and its consecutive ``part_no`` in the file."""
    text = col("text")
    opens = col("opens")
    flips = col("flips")
    text = when(col("chunk") == 0, csv_text.strip_bom(text)).otherwise(text)
    chunk_window = Window.partitionBy("file_id").orderBy("chunk")
    # A chunk whose end state is the same in both cases resets the state. Any other chunk that opens
    # a quote when it starts outside also closes one when it starts inside, so it flips the state.
    flips_before_reset = F.max(when(opens == col("stays_open"), flips - opens)).over(
        chunk_window
    )
    quoted_text = concat(lit('"'), text)
    starts_record = ~col("starts_inside") | col("ends_record")
    return (
        chunks.select(
            *_CHUNK_KEY,
            csv_text.has_unclosed_quote(text).cast("int").alias("opens"),
            csv_text.has_unclosed_quote(quoted_text).cast("int").alias("stays_open"),
            (length(csv_text.extract_header(quoted_text)) < length(quoted_text)).alias(
                "ends_record"
            ),
        )
        .withColumn("flips", F.sum(opens).over(chunk_window))
        .withColumn(
            "ends_inside", (flips - coalesce(flips_before_reset, lit(0))) % 2 == 1
        )
        .withColumn(
            "starts_inside", lag("ends_inside", default=False).over(chunk_window)
        )
        .select(
            *_CHUNK_KEY,
            "starts_inside",
            "ends_inside",
            row_number().over(chunk_window).alias("part_no"),
            F.max(when(starts_record, col("chunk")))
            .over(chunk_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("record_chunk"),
            max_by("ends_inside", "chunk")
            .over(Window.partitionBy("file_id"))
            .alias("unclosed"),
        )
    )


def _split_records(chunks: DataFrame) -> DataFrame:
    """Split chunks into records, including the header, keyed by file, ``part`` and ``index``."""
    text, chunk = col("text"), col("chunk")
    is_self_contained = ~col("starts_inside") & ~col("ends_inside")
    prefix_length = length(csv_text.extract_header(concat(lit('"'), text))) - 1
    partial_chunks = with_columns_evaluated_once(
        chunks.filter(~is_self_contained), cut=when(col("starts_inside"), prefix_length)
    )
    fragments = partial_chunks.selectExpr(
        *_CHUNK_KEY,
        "stack(2, record_chunk, left(text, cut), chunk, substr(text, coalesce(cut, 0) + 1))"
        " AS (part, text)",
    )
    sorted_texts = sort_array(collect_list(struct(chunk, text)))["text"]
    reassembled = (
        fragments.filter(text != "")
        .groupBy("file_id", "part")
        .agg(array_join(sorted_texts, ""))
    )
    parts = (
        chunks.filter(is_self_contained)
        .select("file_id", chunk.alias("part"), text)
        .union(reassembled)
    )
    # Prepend a newline so that later parts are not treated as the start of a file.
    lines = when(col("part") == 0, text).otherwise(concat(lit("\n"), text))
    return parts.select(
        "file_id",
        "part",
        posexplode(csv_text.split_records(lines)).alias("index", "line"),
    )


def parse_large_csv(chunks: DataFrame) -> DataFrame:
    """Parse large CSV files into the schema of ``deliveries.parse_files``.

    ``chunks`` must be the materialized output of ``storage.read_chunks`` for readable files.
    """
    chunks = chunks.join(
        broadcast_if_small(checkpoint(_compute_chunk_states(chunks))), _CHUNK_KEY
    )
    files = chunks.groupBy("file_id", "file_path").agg(
        bool_and(is_blank(col("text"))).alias("is_empty"),
        bool_or(col("unclosed") | ~is_valid_utf8("text")).alias("is_broken"),
    )
    # Skip files with an unclosed quote, since the rest of the file would become a single record.
    records = _split_records(chunks.filter("NOT unclosed"))
    line = col("line")
    part_stats = checkpoint(
        records.groupBy("file_id", "part").agg(
            count("*").alias("records"),
            min_by(line, "index").alias("first_line"),
            F.max(size(csv_text.split_fields(line))).alias("fields"),
        )
    )
    header = min_by("first_line", "part")
    file_stats = part_stats.groupBy("file_id").agg(
        header.alias("header_line"),
        (F.sum("records") - 1).alias("records"),
        (F.max("fields") > size(csv_text.split_fields(header))).alias(
            "has_long_record"
        ),
    )
    headers = files.join(file_stats, "file_id", "left").select(
        "file_id",
        "file_path",
        "is_empty",
        "records",
        concat_ws("", lit("\n"), "header_line").alias("body"),
        (col("is_broken") | col("has_long_record")).alias("is_malformed"),
    )
    running_count = F.sum("records").over(Window.partitionBy("file_id").orderBy("part"))
    offsets = part_stats.select(
        "file_id", "part", (running_count - col("records")).alias("offset")
    )
    numbered_records = records.join(
        broadcast_if_small(offsets), ["file_id", "part"]
    ).selectExpr("file_id", "offset + index AS record_no", "line")
    text_parts = chunks.select("file_id", "part_no", "text")
    return parse_csv_lines(
        checkpoint(headers), numbered_records.filter("record_no > 0"), text_parts
    )
