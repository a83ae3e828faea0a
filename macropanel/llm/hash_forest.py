"""Approximate maximum inner product search with an LSH forest.

Each tree is a sorted array of long hash strings, one bit per random hyperplane (Bawa et al., 2005).
A query descends to its longest matching prefix, then ascends all trees together, one bit at a time.
It stops once any row better than the current candidates would have been found with the target
probability (Aumueller et al., 2019), so recall holds on any data and easy queries terminate early.

Rows are hash-partitioned into shards of bounded size, with one forest per shard. Each block of
queries is run against every shard, and the per-shard results are merged.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    nvl,
    pmod,
    sequence,
    size,
    xxhash64,
)

from macropanel.functions.numbers import is_finite
from macropanel.llm.arrays import run_start_mask, concat_ranges
from macropanel.llm.frames import require_positive
from macropanel.operators.ordering import top_n_per_group

HASH_BITS = 48
# Approximate per-task sizes: vector components in a shard, and maximum queries in a block.
SHARD_COMPONENTS = 2**21
BLOCK_QUERIES = 2**14

_SMALL_QUERY_COUNT = 512
_NEIGHBOURS_SCHEMA = "query_id bigint, query_key bigint, vec_id bigint, score double"


def _normalise(vectors: np.ndarray, axis: int | None) -> np.ndarray:
    """Scale each vector to unit norm, or with ``axis=None`` divide all by the largest norm."""
    vectors = vectors / np.abs(vectors).max(axis=axis, keepdims=True)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / norms.max(axis=axis, keepdims=True)).astype(np.float32)


class LshForest:
    """LSH forest index over one shard's vectors, which must be finite and non-zero.

    Each row is augmented with an extra component to give it unit norm, which makes its angle to a
    query a function of the inner product (Neyshabur and Srebro, 2015). Hash strings are prefixed
    with their tree index, so all trees share one sorted array.
    """

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self.points = _normalise(vectors, axis=None)
        shape = (trees, vectors.shape[1] + 1, HASH_BITS)
        self.planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        extra_component = np.sqrt(np.maximum(1 - np.square(self.points).sum(axis=1), 0))
        strings = self.hash_strings(np.column_stack([self.points, extra_component]))
        order = strings.argsort(axis=1)
        self.strings = np.take_along_axis(strings, order, axis=1).ravel()
        self.rows = order.astype(np.int32).ravel()

    def hash_strings(self, points: np.ndarray) -> np.ndarray:
        """Return the hash string of each point in each tree, indexed by tree and point."""
        strings = np.zeros((len(self.planes), len(points), 8), np.uint8)
        for tree, planes in enumerate(self.planes):
            sign_bits = points @ planes[: points.shape[1]] > 0
            strings[tree, :, : HASH_BITS // 8] = np.packbits(sign_bits, axis=1)
        return (
            strings.view("<i8")[..., 0]
            | np.arange(len(self.planes))[:, None] << HASH_BITS
        )

    def _descend(self, strings: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the query's insertion point in each tree and its longest prefix match in bits."""
        positions = np.searchsorted(self.strings, strings)
        adjacent = self.strings.take([positions - 1, positions], mode="clip")
        return positions, HASH_BITS - int((adjacent ^ strings).min()).bit_length()

    def candidates(
        self, unit_query: np.ndarray, strings: np.ndarray, count: int, recall: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and cosines, covering each top-``count`` row with the given recall."""
        low, max_depth = self._descend(strings)
        high, seen = low, np.zeros(len(self.points), bool)
        indices = np.empty(0, np.int32)
        cosines = np.empty(0, np.float32)
        for depth in range(max_depth, -1, -1):
            shift = HASH_BITS - depth
            prefixes = strings >> shift
            start, stop = np.searchsorted(
                self.strings, [prefixes << shift, prefixes + 1 << shift]
            )
            matches = self.rows[
                concat_ranges(
                    np.append(start, high), np.append(low - start, stop - high)
                )
            ]
            low, high = start, stop

            matches = np.sort(matches[~seen[matches]])
            matches = matches[run_start_mask(matches)]
            seen[matches] = True
            indices = np.append(indices, matches)
            cosines = np.append(cosines, self.points.take(matches, axis=0) @ unit_query)
            if len(indices) >= count:
                kth_cosine = float(np.partition(cosines, -count)[-count])
                collision_prob = (
                    1 - math.acos(max(-1.0, min(kth_cosine, 1.0))) / math.pi
                )
                if (1 - collision_prob**depth) ** len(self.planes) < 1 - recall:
                    break
        return indices, cosines


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def _search_shard(
    rows: pa.Table, queries: pa.Table, count: int, trees: int, recall: float, seed: int
) -> pa.Table:
    """Return the top ``count`` rows of one shard for each query, with exact scores."""
    query_indices = [np.empty(0, np.int64)]
    neighbour_ids = [np.empty(0, np.int64)]
    scores = [np.empty(0)]
    if len(rows) and len(queries):
        ids = rows["id"].to_numpy()
        vectors = _to_matrix(rows["vector"])
        forest = LshForest(vectors, trees, seed)
        query_vectors = _to_matrix(queries["vector"])
        unit_queries = _normalise(query_vectors, axis=1)
        query_hashes = forest.hash_strings(unit_queries).T
        tolerance = 4 * vectors.shape[1] * np.finfo(np.float32).eps
        for i, query_id in enumerate(queries["id"].to_numpy()):
            k = min(count + np.count_nonzero(ids == query_id), len(ids))
            candidates, cosines = forest.candidates(
                unit_queries[i], query_hashes[i], k, recall
            )
            candidates = candidates[
                cosines >= np.partition(cosines, -k)[-k] - tolerance
            ]
            candidates = candidates[ids[candidates] != query_id]
            # Sum left to right so that identical vectors get identical scores in every shard.
            exact_scores = np.cumsum(vectors[candidates] * query_vectors[i], axis=1)[
                :, -1
            ]
            top_indices = np.lexsort((ids[candidates], -exact_scores))[:count]
            query_indices.append(np.full(len(top_indices), i))
            neighbour_ids.append(ids[candidates[top_indices]])
            scores.append(exact_scores[top_indices])
    query_keys = queries.select(["id", "key"]).take(np.concatenate(query_indices))
    columns = [
        *query_keys.columns,
        np.concatenate(neighbour_ids),
        np.concatenate(scores),
    ]
    return pa.table(columns, names=["query_id", "query_key", "vec_id", "score"])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding")
    all_finite = forall(vector, lambda x: x.isNotNull() & is_finite(x))
    return vectors.filter(
        col("vec_id").isNotNull() & all_finite & exists(vector, lambda x: x != 0)
    ).select(
        col("vec_id").cast("bigint").alias("id"),
        vector.alias("vector"),
        size(vector).alias("dimensions"),
        xxhash64("vec_id", vector).alias("key"),
    )


def _assign_partition(count: int) -> Column:
    return pmod("key", lit(count)).cast("int")


def _explode_partitions(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    *,
    recall: float = 0.95,
    trees: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``count`` neighbours of each query by inner product.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact ``score`` in double precision; ties go to the smaller id. Each true
    neighbour is found with probability at least ``recall``; ``recall=1`` searches exhaustively.

    Rows are ignored if the id is null, or the vector is null, empty, all zeros or contains a null
    or non-finite component. Vectors of different dimensions are never compared, and a query never
    matches its own id. Duplicate rows can each be returned; duplicate queries are deduplicated.
    """
    require_positive(count=count, recall=recall, trees=trees)
    index_df, query_df = _filter_valid_vectors(vectors), _filter_valid_vectors(
        queries
    ).dropDuplicates(["id", "key"])
    num_components = vectors.agg(
        F.sum(greatest(size("embedding"), lit(trees)))
    ).first()[0]
    num_shards = math.ceil((num_components or 1) / SHARD_COMPONENTS)
    # Each query block replicates all rows, so use smaller blocks only to occupy idle cores.
    num_queries = queries.count() or 1
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    min_blocks = min(num_cores / num_shards, num_queries / _SMALL_QUERY_COUNT)
    num_blocks = math.ceil(max(num_queries / BLOCK_QUERIES, min_blocks))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, count, trees, recall, seed)

    tile_keys = ("dimensions", "shard", "block")
    index_df = index_df.select(
        "*",
        _assign_partition(num_shards).alias("shard"),
        _explode_partitions(num_blocks).alias("block"),
    )
    query_df = query_df.select(
        "*",
        _explode_partitions(num_shards).alias("shard"),
        _assign_partition(num_blocks).alias("block"),
    )
    # Tiles are small but CPU-heavy, so repartition explicitly to stop AQE coalescing them by size.
    index_df, query_df = (
        df.repartition(2 * num_shards * num_blocks, *tile_keys)
        for df in (index_df, query_df)
    )
    candidates_df = (
        index_df.groupBy(*tile_keys)
        .cogroup(query_df.groupBy(*tile_keys))
        .applyInArrow(search, _NEIGHBOURS_SCHEMA)
    )
    ranked_df = top_n_per_group(
        candidates_df, ["query_id", "query_key"], [desc("score"), "vec_id"], count
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def measure_recall(
    vectors: DataFrame, queries: DataFrame, count: int = 20, **options
) -> float:
    """Return the recall of ``nearest_neighbours`` against an exhaustive search."""
    approx_df = nearest_neighbours(vectors, queries, count, **options)
    exact_df = nearest_neighbours(vectors, queries, count, recall=1, trees=1)
    hits_df = approx_df.select("query_id", "vec_id", lit(1).alias("hit")).distinct()
    recall_df = exact_df.join(hits_df, ["query_id", "vec_id"], "left").agg(
        avg(nvl("hit", lit(0)))
    )
    return recall_df.fillna(1.0).first()[0]
