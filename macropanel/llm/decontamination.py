"""Detect benchmark contamination in training documents using suffix arrays.

Training texts are never shuffled. Each task splits its texts into shards, builds a word-level
suffix array per shard, and binary-searches it for every suffix of every benchmark item. Tasks emit
only the matches.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased, so
matching ignores ASCII case and punctuation.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from macropanel.llm.arrays import lengths_to_segment_ids, concat_ranges
from macropanel.llm.frames import (
    DOCUMENT_KEY,
    join_lookup,
    document_key_columns,
    select_keyed_texts,
    require_positive,
    store,
    estimate_total_bytes,
)
from macropanel.llm.spans import merge_spans
from macropanel.llm.suffix_array import NO_SYMBOL, SuffixArray
from macropanel.llm.texts import (
    NON_ALPHANUMERIC,
    iter_chunks,
    split,
    text_bytes,
    count_units,
)

# Larger benchmarks are broadcast in parts of about this size, with one corpus scan per part.
BENCHMARK_PART_BYTES = 16 * 2**20

_MATCHES_SCHEMA = (
    "doc_id bigint, doc_key bigint, text_key bigint, "
    "item_id string, item_start bigint, start bigint, end bigint"
)


class _ItemSuffixes(NamedTuple):
    """Dictionary-encoded benchmark items and their suffixes that are long enough to match."""

    item_ids: pa.Array
    codes: np.ndarray
    vocabulary: pa.Array
    item_ends: np.ndarray
    item: np.ndarray
    start_in_item: np.ndarray
    starts: np.ndarray
    shortest: np.ndarray

    def _pattern(self, shard_vocabulary: pa.Array) -> np.ndarray:
        """Re-encode all items with a shard's vocabulary, appending a terminator to each."""
        code_mapping = (
            pc.index_in(self.vocabulary, shard_vocabulary)
            .fill_null(NO_SYMBOL)
            .to_numpy()
        )
        return np.insert(code_mapping[self.codes], self.item_ends, NO_SYMBOL)

    def matches(self, shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the longest matches in one shard of training documents."""
        words = split(shard["text"], NON_ALPHANUMERIC, lower_case=True)
        codes, vocabulary = words.encode()
        # Terminate each document with a unique sentinel so matches cannot span documents.
        doc_indices = np.arange(len(shard))
        suffix_array = SuffixArray(
            np.insert(codes, words.bounds[1:], len(vocabulary) + doc_indices)
        )
        doc_starts = words.bounds[:-1] + doc_indices
        pattern = self._pattern(vocabulary)
        for suffix_idx, position, length in suffix_array.longest_matches(
            pattern, self.starts, self.shortest
        ):
            doc_idx = np.searchsorted(doc_starts, position, "right") - 1
            start = position - doc_starts[doc_idx]
            yield pa.record_batch(
                {name: shard[name].take(doc_idx) for name in ("doc_id", *DOCUMENT_KEY)}
                | {
                    "item_id": self.item_ids.take(self.item[suffix_idx]),
                    "item_start": self.start_in_item[suffix_idx],
                    "start": start,
                    "end": start + length,
                }
            )


def _build_item_suffixes(items: pa.Table, window: int) -> _ItemSuffixes:
    words = split(items["text"].combine_chunks(), NON_ALPHANUMERIC, lower_case=True)
    min_match_lengths = np.clip(words.counts, 1, window)
    suffix_counts = words.counts - min_match_lengths + 1
    item_idx = lengths_to_segment_ids(suffix_counts)
    start_in_item = concat_ranges(0, suffix_counts)
    return _ItemSuffixes(
        items["item_id"].combine_chunks(),
        *words.encode(),
        item_ends=words.bounds[1:],
        item=item_idx,
        start_in_item=start_in_item,
        starts=words.bounds[item_idx] + item_idx + start_in_item,
        shortest=min_match_lengths[item_idx],
    )


def _match_benchmark_items(
    texts_df: DataFrame, items: pa.Table, window: int
) -> DataFrame:
    broadcast_suffixes = texts_df.sparkSession.sparkContext.broadcast(
        tuple(_build_item_suffixes(items, window))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_chunks(batches):
            yield from _ItemSuffixes(*broadcast_suffixes.value).matches(shard)

    matches_df = store(
        texts_df.mapInArrow(search_partition, _MATCHES_SCHEMA), "benchmark-matches"
    )
    broadcast_suffixes.destroy()
    return matches_df


def find_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find all longest exact matches of at least ``window`` words, or of an entire shorter item.

    ``benchmark`` has ``item_id`` and ``text`` columns; items with no words never match. Each match
    covers the zero-based word range ``[start, end)`` of document ``doc_id`` and begins at word
    ``item_start`` of item ``item_id``. Duplicate documents produce duplicate matches.
    """
    require_positive(window=window)
    texts_df = select_keyed_texts(docs)
    items_df = benchmark.select(col("item_id").cast("string"), text_bytes())
    num_parts = max(1, math.ceil(estimate_total_bytes(items_df) / BENCHMARK_PART_BYTES))
    part_id = pmod(xxhash64("item_id", "text"), lit(num_parts))
    parts = (
        items_df.filter(part_id == i).distinct().toArrow() for i in range(num_parts)
    )
    return reduce(
        DataFrame.union,
        (_match_benchmark_items(texts_df, part, window) for part in parts),
    )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Add per-document contamination statistics based on ``find_matches``.

    ``n_words`` is the word count, ``n_hit`` is the number of words covered by a match,
    ``longest_match`` is the longest match length in words, and ``item_ids`` lists the distinct
    matching item ids as sorted strings. Items with a null id count as hits but are not listed.
    Null or empty text has no words and no hits.
    """
    matches_df = find_matches(docs, benchmark, window)
    match_stats_df = matches_df.groupBy(*DOCUMENT_KEY).agg(
        F.max(col("end") - col("start")).alias("longest_match"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    hits_df = merge_spans(matches_df).select(
        *DOCUMENT_KEY, col("covered").alias("n_hit")
    )
    docs_with_counts = docs.withColumn("n_words", count_units(NON_ALPHANUMERIC))
    return join_lookup(
        docs_with_counts,
        document_key_columns(),
        hits_df.join(match_stats_df, list(DOCUMENT_KEY)),
    ).withColumns(
        {
            "n_hit": coalesce("n_hit", lit(0)),
            "longest_match": coalesce("longest_match", lit(0)),
            "item_ids": coalesce("item_ids", array().cast("array<string>")),
        }
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Drop documents that match the benchmark (see ``find_matches``); keep the rest unchanged."""
    contaminated_keys_df = (
        find_matches(docs, benchmark, window).select(*DOCUMENT_KEY).distinct()
    )
    return join_lookup(docs, document_key_columns(), contaminated_keys_df, "left_anti")
