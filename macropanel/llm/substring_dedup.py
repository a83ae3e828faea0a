"""Exact substring deduplication over word windows, using super-k-mer partitioning.

A window's minimiser is its n-gram with the smallest hash. Identical windows share a minimiser, so
it serves as the bucket key. Adjacent windows usually share it too and are shuffled together as one
super-k-mer string, so the shuffle is about three times the input size regardless of window length.
Each bucket sorts its windows and compares their words exactly.

Two measures limit bucket skew. Super-k-mers are deduplicated at every stage, starting on the map
side, and only the first occurrence is forwarded. Very frequent n-grams are also ranked last, so
that the distinct windows containing them do not all land in one bucket.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from macropanel.llm.arrays import (
    iter_run_slices,
    run_start_mask,
    concat_ranges,
    splitmix64_finalize,
    rolling_hashes,
    sliding_window_argmin,
)
from macropanel.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    random_fraction,
    require_positive,
    compute_num_partitions,
    estimate_total_bytes,
)
from macropanel.llm.spans import cut_spans
from macropanel.llm.texts import (
    CHUNK_BYTES,
    WHITESPACE,
    to_binary_array,
    iter_chunks,
    flatten,
    split,
)

MINIMISER_WORDS = 4
# Target input size per bucket. A bucket that receives far more deduplicates incrementally.
BUCKET_BYTES = CHUNK_BYTES
CROWDED_BYTES = 5 * CHUNK_BYTES
# These two only affect skew. N-grams are counted in a sample, where 16 hits count as frequent.
FREQUENT_OCCURRENCES = 4000
MAX_FREQUENT_PHRASES = 2**20

_SAMPLED_OCCURRENCES = 16
_MAX_WINDOWS_PER_STRING = 64
_POSITION_KEY = (*DOCUMENT_KEY, "start")
# Source position and size of a super-k-mer. A header with 0 bytes marks a known duplicate span.
_HEADER_DTYPE = np.dtype(
    [
        ("doc_key", "<i8"),
        ("text_key", "<i8"),
        ("start", "<i4"),
        ("words", "<i4"),
        ("bytes", "<i4"),
    ]
)
_PAYLOAD_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "headers": pa.binary(), "strings": pa.binary()}
)


def _find_frequent_phrases(texts: DataFrame, ngram_size: int) -> np.ndarray:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = split(chunk["text"], WHITESPACE)
            hashes = rolling_hashes(
                words.hashes(), words.windows(ngram_size)[0], ngram_size
            )
            unique_hashes, counts = np.unique(hashes.view(np.int64), return_counts=True)
            yield pa.record_batch({"phrase": unique_hashes, "count": counts})

    sample_rate = _SAMPLED_OCCURRENCES / FREQUENT_OCCURRENCES
    frequent_ngrams = (
        texts.filter(random_fraction(0, *DOCUMENT_KEY) < sample_rate)
        .mapInArrow(count_ngrams, "phrase bigint, count bigint")
        .groupBy("phrase")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= _SAMPLED_OCCURRENCES)
        .orderBy(desc("count"), "phrase")
        .limit(MAX_FREQUENT_PHRASES)
    )
    return frequent_ngrams.toArrow()["phrase"].to_numpy().view(np.uint64)


def _split_first_and_duplicates(
    positions: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of each value's first occurrence and of duplicates at other positions."""
    order = np.lexsort([positions[name] for name in reversed(_POSITION_KEY)])
    _, first_idx, inverse = np.unique(
        values[order], return_index=True, return_inverse=True
    )
    positions = positions[list(_POSITION_KEY)][order]
    return order[first_idx], order[positions != positions[first_idx][inverse]]


def _deduplicate_strings(
    headers: np.ndarray, strings: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index of each string's first occurrence and the spans of its duplicates."""
    first_idx, duplicate_idx = _split_first_and_duplicates(
        headers, strings.dictionary_encode().indices.to_numpy()
    )
    return first_idx, _merge_adjacent_spans(headers[duplicate_idx])


def _merge_adjacent_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans into zero-byte headers. Input must be position-sorted."""
    ends = spans["start"] + spans["words"]
    is_group_start = run_start_mask(*(spans[name] for name in DOCUMENT_KEY))
    is_group_start[1:] |= spans["start"][1:] > ends[:-1]
    merged = spans[is_group_start]
    merged["words"] = (
        np.maximum.reduceat(ends, np.flatnonzero(is_group_start)) - merged["start"]
    )
    merged["bytes"] = 0
    return merged


def _extract_super_k_mers(
    chunk: pa.RecordBatch, window: int, ngram_size: int, frequent_hashes: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the header, string and minimiser of each run of windows that share a minimiser."""
    words = split(chunk["text"], WHITESPACE)
    ngram_hashes = rolling_hashes(
        words.hashes(), np.arange(len(words.starts) - ngram_size + 1), ngram_size
    )
    ranks = ngram_hashes >> np.uint64(1) | np.isin(
        ngram_hashes, frequent_hashes
    ) << np.uint64(63)
    starts, doc_idx = words.windows(window)
    minimisers = ngram_hashes[
        sliding_window_argmin(ranks, window - ngram_size + 1)[starts]
    ]

    run_lengths = np.diff(
        np.flatnonzero(run_start_mask(minimisers, doc_idx)), append=len(starts)
    )
    first_window = np.flatnonzero(
        concat_ranges(0, run_lengths) % _MAX_WINDOWS_PER_STRING == 0
    )
    start_word = starts[first_window]
    doc_idx = doc_idx[first_window]
    end_word = start_word + np.diff(first_window, append=len(starts)) + window - 1
    start_byte = words.starts[start_word]
    end_byte = words.ends[end_word - 1]

    headers = np.empty(len(first_window), _HEADER_DTYPE)
    for name in DOCUMENT_KEY:
        headers[name] = chunk[name].to_numpy()[doc_idx]
    headers["start"], headers["words"] = (
        start_word - words.bounds[doc_idx],
        end_word - start_word,
    )
    headers["bytes"] = end_byte - start_byte
    strings = [words.data[a:b] for a, b in zip(start_byte.tolist(), end_byte.tolist())]
    return headers, pa.array(strings, pa.large_binary()), minimisers[first_window]


def _build_bucket_payloads(
    headers: np.ndarray, strings: pa.Array, minimisers: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Build one compressed payload per bucket.

    Known duplicate spans can go to any bucket, so they are partitioned by document key.
    """
    unique_idx, duplicate_spans = _deduplicate_strings(headers, strings)
    partition_keys = np.append(
        minimisers[unique_idx],
        splitmix64_finalize(duplicate_spans["doc_key"] ^ duplicate_spans["text_key"]),
    )
    bucket_ids = (partition_keys % np.uint64(num_buckets)).astype(np.int32)
    order = bucket_ids.argsort(kind="stable")
    empty_strings = to_binary_array(b"", duplicate_spans["bytes"])
    text, offsets = flatten(
        pa.concat_arrays([strings.take(unique_idx), empty_strings]).take(order)
    )
    bucket_ids, headers = (
        bucket_ids[order],
        np.append(headers[unique_idx], duplicate_spans)[order],
    )

    compress = zstandard.ZstdCompressor(level=1).compress
    runs = list(iter_run_slices(bucket_ids))
    columns = [
        [bucket_ids[run.start] for run in runs],
        [compress(headers[run].tobytes()) for run in runs],
        [compress(text[offsets[run.start] : offsets[run.stop]]) for run in runs],
    ]
    return pa.record_batch(columns, schema=_PAYLOAD_SCHEMA)


def _find_duplicate_windows(
    headers: np.ndarray, strings: pa.Array, window: int
) -> np.ndarray:
    """Return the spans of the windows in one bucket that also occur at an earlier position."""
    words = split(strings, WHITESPACE)
    codes, _ = words.encode()
    starts, string_idx = words.windows(window)

    # Hashing only filters out windows that are certainly unique. The rest are compared exactly.
    hashes = rolling_hashes(splitmix64_finalize(codes), starts, window)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_candidate = counts[inverse] > 1
    starts = starts[is_candidate]
    string_idx = string_idx[is_candidate]
    window_keys = sliding_window_view(codes, window)[starts].view(
        f"V{window * codes.itemsize}"
    )

    positions = headers[string_idx]
    positions["start"] += starts - words.bounds[string_idx]
    positions["words"] = window
    return _merge_adjacent_spans(
        positions[_split_first_and_duplicates(positions, window_keys.ravel())[1]]
    )


def _find_bucket_spans(
    payloads: Iterable[tuple[bytes, bytes]], window: int
) -> Iterator[np.ndarray]:
    """Yield a bucket's duplicate spans, both those found upstream and those in its own windows."""
    decompress = zstandard.ZstdDecompressor().decompress
    header_buffer = [np.empty(0, _HEADER_DTYPE)]
    text = bytearray()
    max_bytes = CROWDED_BYTES
    for compressed_headers, compressed_strings in payloads:
        header_buffer.append(
            np.frombuffer(decompress(compressed_headers), _HEADER_DTYPE)
        )
        text += decompress(compressed_strings)
        if len(text) > max_bytes:
            headers, strings = yield from _deduplicate_buffer(header_buffer, text)
            header_buffer = [headers]
            text = bytearray(flatten(strings)[0])
            max_bytes = max(max_bytes, 2 * len(text))
    headers, strings = yield from _deduplicate_buffer(header_buffer, text)
    if len(headers):
        yield _find_duplicate_windows(headers, strings, window)


def _deduplicate_buffer(header_buffer: list[np.ndarray], text: bytearray):
    """Yield duplicate spans that need no window comparison, and return the distinct strings."""
    headers = np.concatenate(header_buffer)
    yield headers[headers["bytes"] == 0]
    headers = headers[headers["bytes"] > 0]
    strings = to_binary_array(bytes(text), headers["bytes"])
    unique_idx, duplicate_spans = _deduplicate_strings(headers, strings)
    yield duplicate_spans
    return headers[unique_idx], strings.take(unique_idx)


def find_duplicate_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return possibly overlapping word spans that cover every repeat of ``window`` words."""
    require_positive(window=window)
    texts = select_keyed_texts(docs)
    ngram_size = min(MINIMISER_WORDS, window)
    num_buckets = compute_num_partitions(docs, estimate_total_bytes(docs), BUCKET_BYTES)
    frequent_hashes = docs.sparkSession.sparkContext.broadcast(
        _find_frequent_phrases(texts, ngram_size)
    )

    def build_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield _build_bucket_payloads(
                *_extract_super_k_mers(
                    chunk, window, ngram_size, frequent_hashes.value
                ),
                num_buckets,
            )

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for spans in _find_bucket_spans(
            ((row["headers"], row["strings"]) for row in rows), window
        ):
            ends = spans["start"] + spans["words"]
            yield pa.record_batch(
                {name: spans[name].copy() for name in _POSITION_KEY} | {"end": ends}
            )

    return (
        texts.mapInArrow(build_payloads, "bucket int, headers binary, strings binary")
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(find_spans, "doc_key bigint, text_key bigint, start int, end int")
    )


def remove_repeated_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs earlier.

    An occurrence is earlier if it starts in a document with a smaller id, or at an earlier word of
    the same document, in the original input. Words are split on ASCII whitespace and compared
    exactly. Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (in words).

    A null text stays null, and a text with all its words removed is kept as an empty string.
    """
    return cut_spans(docs, find_duplicate_spans(docs, window), WHITESPACE, "n_words")
