"""Merge word or line spans and remove them from document texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from macropanel.llm.arrays import lengths_to_segment_ids
from macropanel.llm.frames import (
    DOCUMENT_KEY,
    join_lookup,
    document_key_columns,
    limit_arrow_batch_size,
)
from macropanel.llm.texts import to_binary_array, chunk_slices, split, text_bytes

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ``[start, end)`` spans.

    In the result, ``spans`` holds the sorted, disjoint intervals and ``covered`` their total length.
    """
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        spans.withColumn("opens_run", col("start") > prev_max_end)
        .withColumn("run", count_if("opens_run").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return merged.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list(struct("start", "end")))
        .cast(_SPANS_TYPE)
        .alias("spans"),
        F.sum(col("end") - col("start")).alias("covered"),
    )


def _remove_spans_from_texts(
    texts: pa.Array, spans: pa.ListArray, separators: bytes
) -> pa.StructArray:
    units = split(texts, separators)
    text_ids = lengths_to_segment_ids(pc.list_value_length(spans).to_numpy())
    start, end = (
        units.bounds[text_ids] + endpoint.to_numpy()
        for endpoint in spans.flatten().flatten()
    )

    # Also remove a span's trailing separators, or its leading ones if it is at the end of the text.
    is_first = start == units.bounds[text_ids]
    is_last = end == units.bounds[text_ids + 1]
    prev_unit_end = np.where(is_first, units.offsets[text_ids], units.ends[start - 1])
    start_byte = np.where(is_last, prev_unit_end, units.starts[start])
    end_byte = np.where(
        is_last, units.offsets[text_ids + 1], np.append(units.starts, 0)[end]
    )

    boundaries = np.column_stack([start_byte, end_byte]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(units.data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    removed_bytes = np.bincount(text_ids, end_byte - start_byte, len(texts)).astype(
        np.int64
    )
    cleaned_texts = to_binary_array(
        np.frombuffer(units.data, np.uint8)[keep_mask],
        np.diff(units.offsets) - removed_bytes,
    )
    return pa.StructArray.from_arrays(
        [cleaned_texts.cast(pa.binary()), units.counts], ["text", "units"]
    )


def cut_spans(
    docs: DataFrame, spans: DataFrame, separators: bytes, count_name: str
) -> DataFrame:
    """Remove word or line spans from ``text``, leaving the rest unchanged. Nulls are preserved.

    Adds the merged ``removed_spans``, their total length ``n_removed``, and a column named by
    ``count_name`` with the number of words or lines in the original text.
    """

    @arrow_udf("text binary, units bigint")
    def remove_spans_udf(texts: pa.Array, removed_spans: pa.Array) -> pa.Array:
        chunks = [
            _remove_spans_from_texts(texts[rows], removed_spans[rows], separators)
            for rows in chunk_slices(texts)
        ]
        return pa.concat_arrays(chunks)

    limit_arrow_batch_size(docs)
    column_renames = {"spans": "removed_spans", "covered": "n_removed"}
    docs_with_spans = join_lookup(
        docs,
        document_key_columns(),
        merge_spans(spans).withColumnsRenamed(column_renames),
    )
    removed_spans = coalesce("removed_spans", array().cast(_SPANS_TYPE))
    cleaned = remove_spans_udf(text_bytes(), removed_spans)
    return docs_with_spans.withColumns(
        {
            "text": when(col("text").isNotNull(), cleaned["text"].cast("string")),
            "removed_spans": removed_spans,
            "n_removed": coalesce("n_removed", lit(0)),
            count_name: cleaned["units"],
        }
    )
