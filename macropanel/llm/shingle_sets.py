"""Build each document's set of word shingles, sorted by ascending document frequency.

Global frequencies are computed without exploding to one row per shingle. Documents are
hash-partitioned into pages. Each page sends its partial counts to the buckets that own the shingles,
as one message per bucket, and receives one byte per shingle in response. This limits skew: however
common a shingle is, its bucket receives at most one count for it per page.

A shingle is a 56-bit hash. Its token stores the frequency class in the high byte, so rare tokens
sort first. Counters are keyed by fewer bits, so collisions are possible, but they only overestimate
frequencies: any token order produces the same links.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from macropanel.llm.arrays import (
    iter_run_slices,
    lengths_to_offsets,
    run_start_mask,
    lengths_to_segment_ids,
    concat_ranges,
    rolling_hashes,
)
from macropanel.llm.frames import (
    DOCUMENT_KEY,
    store,
    compute_num_partitions,
    estimate_total_bytes,
)
from macropanel.llm.texts import (
    CHUNK_BYTES,
    WHITESPACE,
    to_binary_array,
    flatten,
    split,
)

PAGE_BYTES = CHUNK_BYTES
BUCKET_BYTES = 3 * CHUNK_BYTES

_HASH_BITS = 56
_COUNTS_SCHEMA = "bucket int, page int, counters binary, counts binary"
_FREQUENCY_CLASSES_SCHEMA = "page int, bucket int, classes binary"
_SETS_SCHEMA = (
    "doc_id bigint, doc_key bigint, text_key bigint, repeats bigint, node bigint, "
    "n_shingles bigint, n_shared bigint, prefix array<bigint>, tokens binary, digest binary"
)


def _extract_shingles(
    page: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the page's sorted unique shingles, and its sets as row and shingle index arrays."""
    words = split(page["text"].combine_chunks(), WHITESPACE, lower_case=True)
    widths = np.clip(words.counts, 1, width)
    counts = words.counts - widths + 1
    row_ids = lengths_to_segment_ids(counts)
    hashes = rolling_hashes(
        words.hashes(), concat_ranges(words.bounds[:-1], counts), widths[row_ids]
    )
    unique_shingles, shingle_ids = np.unique(
        hashes >> np.uint64(64 - _HASH_BITS), return_inverse=True
    )
    pairs = np.sort(row_ids << 32 | shingle_ids)
    pairs = pairs[run_start_mask(pairs)]
    return unique_shingles.astype(np.int64), pairs >> 32, pairs & 0xFFFFFFFF


def _to_binary_segments(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return to_binary_array(values, counts * values.itemsize).cast(pa.binary())


def _count_page_shingles(page: pa.Table, width: int, num_buckets: int) -> pa.Table:
    unique_shingles, row_ids, shingle_ids = _extract_shingles(page, width)
    counts = np.bincount(shingle_ids, page["repeats"].to_numpy()[row_ids]).clip(
        max=2**32 - 1
    )
    bucket_ids, bucket_sizes = np.unique(
        (unique_shingles >> 32) * num_buckets >> _HASH_BITS - 32, return_counts=True
    )
    return pa.table(
        {
            "bucket": bucket_ids.astype(np.int32),
            "page": pa.repeat(page["page"][0], len(bucket_ids)),
            "counters": _to_binary_segments(
                unique_shingles.astype(np.uint32), bucket_sizes
            ),
            "counts": _to_binary_segments(counts.astype(np.uint32), bucket_sizes),
        }
    )


def _compute_frequency_classes(messages: pa.Table) -> pa.Table:
    """Return each page's shingle frequency classes: 0 for one document, then four per doubling."""
    counter_keys, offsets = flatten(messages["counters"].combine_chunks())
    counts, _ = flatten(messages["counts"].combine_chunks())
    _, counter_ids = np.unique(
        np.frombuffer(counter_keys, np.uint32), return_inverse=True
    )
    totals = np.bincount(counter_ids, np.frombuffer(counts, np.uint32))
    classes = np.minimum(4 * np.log2(totals), 127).astype(np.uint8)[counter_ids]
    packed_classes = _to_binary_segments(classes, np.diff(offsets) // 4)
    return messages.select(["page", "bucket"]).append_column("classes", packed_classes)


def _sort_shingles_by_frequency(
    page: pa.Table, frequency_classes: pa.Table, width: int, percent: int
) -> pa.Table:
    unique_shingles, row_ids, shingle_ids = _extract_shingles(page, width)
    classes = np.frombuffer(
        b"".join(frequency_classes.sort_by("bucket")["classes"].to_pylist()), np.uint8
    )
    is_shared = classes[shingle_ids] > 0
    set_sizes = np.bincount(row_ids, minlength=len(page))
    shared_counts = np.bincount(row_ids[is_shared], minlength=len(page))
    min_overlap = np.maximum(-(-percent * set_sizes // 100), 1)
    shared_counts[shared_counts < min_overlap] = 0

    keep_mask = is_shared & (shared_counts > 0)[row_ids]
    row_ids = row_ids[keep_mask]
    shingle_ids = shingle_ids[keep_mask]
    tokens = (
        classes[shingle_ids].astype(np.int64) << _HASH_BITS
        | unique_shingles[shingle_ids]
    )
    digests = [None] * len(page)
    for row_slice in iter_run_slices(row_ids):
        tokens[row_slice].sort()
        if row_slice.stop - row_slice.start == set_sizes[row_ids[row_slice.start]]:
            digests[row_ids[row_slice.start]] = xxhash.xxh3_128_digest(
                tokens[row_slice]
            )

    prefix_lengths = np.maximum(shared_counts - min_overlap + 1, 0)
    prefixes = tokens[
        concat_ranges(lengths_to_offsets(shared_counts)[:-1], prefix_lengths)
    ]
    return pa.table(
        {name: page[name] for name in ("doc_id", *DOCUMENT_KEY, "repeats")}
        | {
            "node": (page["page"][0].as_py() << 32) + np.arange(len(page)),
            "n_shingles": set_sizes,
            "n_shared": shared_counts,
            "prefix": pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_lengths).astype(np.int32), prefixes
            ),
            "tokens": _to_binary_segments(tokens, shared_counts),
            "digest": pa.array(digests, pa.binary()),
        }
    )


def rare_first_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Materialize one shingle set per input row, with a unique ``node`` id and the set's size.

    The input is the result of ``select_keyed_texts`` plus ``repeats``, the number of duplicate rows
    that each row represents.

    A shingle unique to one row cannot be in any intersection, so only the ``n_shared`` shared
    shingles are kept. ``tokens`` holds all of them as packed 64-bit integers. ``prefix`` holds the
    leading tokens, at least one of which must occur in any set that is ``percent`` similar. Rows
    with too few shared shingles to reach that threshold keep none. Identical sets have the same
    ``digest``, which may be null for sets without a duplicate.
    """
    total_bytes = estimate_total_bytes(texts)
    num_pages = compute_num_partitions(texts, total_bytes, PAGE_BYTES)
    num_buckets = compute_num_partitions(texts, total_bytes, BUCKET_BYTES)

    def count_shingles(page: pa.Table) -> pa.Table:
        return _count_page_shingles(page, width, num_buckets)

    def sort_shingles(page: pa.Table, frequency_classes: pa.Table) -> pa.Table:
        return _sort_shingles_by_frequency(page, frequency_classes, width, percent)

    texts_by_page = (
        texts.withColumn("page", pmod(F.hash(*DOCUMENT_KEY), lit(num_pages)))
        .repartitionById(num_pages, "page")
        .groupBy("page")
    )
    classes_by_page = (
        texts_by_page.applyInArrow(count_shingles, _COUNTS_SCHEMA)
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(_compute_frequency_classes, _FREQUENCY_CLASSES_SCHEMA)
        .repartitionById(num_pages, "page")
        .groupBy("page")
    )
    return store(
        texts_by_page.cogroup(classes_by_page).applyInArrow(
            sort_shingles, _SETS_SCHEMA
        ),
        "shingle-sets",
    )
