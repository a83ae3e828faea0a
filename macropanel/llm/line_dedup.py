"""Line-level deduplication that finds repeated runs by winnowing (Schleimer et al., 2003).

Each window of lines selects its minimum line hash as a fingerprint. Identical windows select the
same line, so a duplicate run at least one window long always shares a fingerprint with its
original.

Each occurrence of a fingerprint is joined to the first one, and the match is extended in both
directions. Occurrences that remain partly unmatched are then matched with each other by grouping on
their context. Neither step compares all pairs of occurrences, however frequent the line is.

Duplicates shorter than a window are then found by exact matching on the lines outside those runs.
Runs contain only later copies, so the first occurrence of every line is among the remaining lines.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    count,
    explode,
    sequence,
    size,
    struct,
    xxhash64,
    zip_with,
)

from macropanel.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    sliding_window_argmin,
)
from macropanel.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    require_positive,
    store,
)
from macropanel.llm.spans import cut_spans
from macropanel.llm.texts import LINE_BREAKS, iter_chunks, split
from macropanel.operators.joins import lookup_join

WINDOW_LINES = 3

_POSITION_KEY = (*DOCUMENT_KEY, "line")
_POSITIONS_SCHEMA = (
    "doc_key bigint, text_key bigint, line bigint, fingerprint bigint, "
    "above array<bigint>, below array<bigint>"
)


def _winnow(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the fingerprint lines with the other line hashes in their windows, nearest first."""
    lines = split(batch["text"], LINE_BREAKS)
    hashes = lines.hashes()
    starts, doc_indices = lines.windows(window)
    selected = sliding_window_argmin(hashes, window)[starts]
    first_window = np.flatnonzero(run_start_mask(selected))
    last_window = first_window + np.diff(first_window, append=len(starts)) - 1
    selected, doc_indices, hashes = (
        selected[first_window],
        doc_indices[first_window],
        hashes.view(np.int64),
    )

    def get_context_hashes(counts: np.ndarray, step: int) -> pa.Array:
        indices = step * concat_ranges(step * selected + 1, counts)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32), hashes[indices]
        )

    return pa.record_batch(
        {name: batch[name].take(doc_indices) for name in DOCUMENT_KEY}
        | {
            "line": selected - lines.bounds[doc_indices],
            "fingerprint": hashes[selected],
            "above": get_context_hashes(selected - starts[first_window], -1),
            "below": get_context_hashes(starts[last_window] + window - 1 - selected, 1),
        }
    )


def _count_matching_lines(side: str) -> Column:
    """Count the consecutive context lines on one side that match those of the first occurrence."""
    is_equal = zip_with(side, f"earliest.{side}", lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(is_equal, False), False) - 1


def _join_first_occurrence(
    rows: DataFrame, keys: list[str], *extra_columns: str
) -> DataFrame:
    """Return rows with duplicate keys, adding the ``earliest`` occurrence and ``is_later``."""
    earliest = F.min(
        struct(struct(*_POSITION_KEY).alias("place"), *extra_columns)
    ).alias("earliest")
    duplicate_keys = (
        rows.groupBy(*keys).agg(earliest, count("*").alias("rows")).filter("rows > 1")
    )
    joined = lookup_join(rows, duplicate_keys.drop("rows"), keys)
    return joined.withColumn("is_later", struct(*_POSITION_KEY) > col("earliest.place"))


def _compute_fingerprints(texts: DataFrame, window: int) -> DataFrame:
    """Materialise the positions selected by ``_winnow``. A window of 1 selects every line."""

    def winnow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_winnow(chunk, window) for chunk in iter_chunks(batches))

    return store(
        texts.mapInArrow(winnow_batches, _POSITIONS_SCHEMA), "line-fingerprints"
    )


def _find_winnowed_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return possibly overlapping spans that cover every duplicate run of ``window`` lines."""
    positions = _compute_fingerprints(texts, window)

    # Count first to avoid shuffling the context arrays of fingerprints that occur only once.
    duplicate_fingerprints = (
        positions.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    positions = lookup_join(
        positions, duplicate_fingerprints, ["fingerprint"], "left_semi"
    )

    up, down = col("up"), col("down")
    extended = _join_first_occurrence(
        positions, ["fingerprint"], "above", "below"
    ).withColumns(
        {"up": _count_matching_lines("above"), "down": _count_matching_lines("below")}
    )
    is_full_match = col("is_later") & (up == size("above")) & (down == size("below"))
    windows = (
        extended.filter(~is_full_match)
        .withColumn("up", explode(sequence(window - 1 - size("below"), size("above"))))
        .withColumn("down", window - 1 - up)
        .withColumn(
            "around", xxhash64(F.slice("above", 1, up), F.slice("below", 1, down))
        )
        .select(*_POSITION_KEY, "fingerprint", "up", "down", "around")
    )
    matches = _join_first_occurrence(windows, ["fingerprint", "up", "around"])

    is_duplicate_run = col("is_later") & (up + 1 + down >= window)
    span_exprs = [*DOCUMENT_KEY, "line - up AS start", "line + down + 1 AS end"]
    return (
        extended.filter(is_duplicate_run)
        .selectExpr(*span_exprs)
        .union(matches.filter(is_duplicate_run).selectExpr(*span_exprs))
    )


def _find_uncovered_duplicates(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return a single-line span for each duplicate line not covered by ``runs``."""
    covered = runs.selectExpr(
        *DOCUMENT_KEY, "explode(sequence(start, end - 1)) AS line"
    ).distinct()
    lines = _compute_fingerprints(texts, 1).select(*_POSITION_KEY, "fingerprint")
    uncovered = store(
        lookup_join(lines, covered, _POSITION_KEY, "left_anti"), "remaining-lines"
    )
    duplicates = _join_first_occurrence(uncovered, ["fingerprint"]).filter("is_later")
    return duplicates.selectExpr(*DOCUMENT_KEY, "line AS start", "line + 1 AS end")


def find_duplicate_line_spans(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Return possibly overlapping spans that cover every duplicate run of ``min_lines`` lines.

    The window size is ``min_lines``. A one-line window leaves nothing to select or extend, so that
    case uses ``WINDOW_LINES`` and then finds the shorter duplicates among the remaining lines.
    """
    require_positive(min_lines=min_lines)
    texts = select_keyed_texts(docs)
    if min_lines > 1:
        return _find_winnowed_spans(texts, min_lines)
    runs = store(_find_winnowed_spans(texts, WINDOW_LINES), "line-runs")
    return runs.union(_find_uncovered_duplicates(texts, runs))


def remove_repeated_lines(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove duplicate lines from ``text``, keeping the first occurrence of each.

    If ``min_lines`` is above 1, remove only runs of at least that many lines that occurred earlier.

    Occurrences are ordered by document id, then by line position in the original input. Lines end
    at CR or LF and are compared verbatim using a 64-bit hash; empty lines are not counted. Adds
    ``n_lines`` (the input line count), ``n_removed`` and ``removed_spans`` (ranges of lines).

    A null text stays null, and a text with all its lines removed is kept as an empty string.
    """
    return cut_spans(
        docs, find_duplicate_line_spans(docs, min_lines), LINE_BREAKS, "n_lines"
    )
