"""Approximate nearest neighbour search for countries with similar growth histories.

Paths are assigned to the cells of a ``CellIndex`` fitted to all of them, and each country searches
only its nearest cells. The number of cells searched is increased until a sample of probe queries
reaches the target recall against an exact search. Reported distances are always exact.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from macropanel.functions.numbers import hash_to_fraction
from macropanel.models.cell_index import CellIndex, codebook_shape
from macropanel.models.vectors import squared_distances, to_list_array, to_matrix
from macropanel.operators.joins import lookup_join
from macropanel.operators.ordering import top_n_per_group
from macropanel.sources.tables import create_small_df
from macropanel.workspace import checkpoint

NUM_PEERS = 5
TARGET_RECALL = 0.93
CELL_ROWS = 128
# Cells with more members or queries (visitors) than this are split into blocks of about this size.
BLOCK_MEMBERS = 4096
BLOCK_VISITORS = 65_536
# Enough to estimate recall to within about two percentage points, for any number of countries.
NUM_PROBE_QUERIES = 500

PEERS_SCHEMA = "country_name string, rank int, peer_name string, distance double"

# Fallback cell, also searched by countries whose own block is too small to supply enough peers.
_OVERFLOW_CELL = -1
_QUERY_BATCH_SIZE = 128
_RADIUS_TOLERANCE = 1e-12


def _sample_points(points_df: DataFrame, count: int, size: int) -> pa.Table:
    """Sample ``size`` of ``count`` points in random order, prefiltering to about twice ``size``."""
    sample_key = hash_to_fraction("country_name", "path")
    return (
        points_df.filter(sample_key <= 2 * size / count)
        .orderBy(sample_key)
        .limit(size)
        .toArrow()
    )


def _find_exact_peers(
    points_df: DataFrame, probes: np.ndarray, num_peers: int
) -> pa.Table:
    """Find the exact nearest neighbours of a few probes taken from the points, in one full scan."""

    def find_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = squared_distances(probes, to_matrix(batch["path"]))
            top_indices = np.argpartition(distances, min(num_peers, len(batch) - 1))[
                :, : num_peers + 1
            ]
            yield pa.record_batch(
                {
                    "probe": np.repeat(np.arange(len(probes)), top_indices.shape[1]),
                    "distance": np.take_along_axis(
                        distances, top_indices, axis=1
                    ).ravel(),
                    "path": batch["path"].take(top_indices.ravel()),
                }
            )

    schema = "probe bigint, distance double, path array<double>"
    candidates_df = points_df.select("path").mapInArrow(find_nearest, schema)
    ranked_df = top_n_per_group(
        candidates_df, ["probe"], ["distance", "path"], num_peers + 1
    )
    return ranked_df.filter(col("rank") > 1).toArrow()


def _estimate_cells_to_search(
    index: CellIndex, probes: np.ndarray, ground_truth: pa.Table, recall: float
) -> int:
    """Return the number of cells to search for the probe queries to reach the target ``recall``."""
    probe_ids = np.asarray(ground_truth["probe"])
    peer_cells = index.home_cells(to_matrix(ground_truth["path"]))
    num_cells = 1
    while num_cells < index.cell_count:
        is_found = (
            index.nearest_cells(probes, num_cells)[probe_ids] == peer_cells[:, None]
        ).any(axis=1)
        if recall < 1 and is_found.mean() >= recall:
            break
        num_cells = math.ceil(num_cells * 1.2)
    return num_cells


def _assign_cells(
    points_df: DataFrame, index: CellIndex, cells_to_search: int
) -> DataFrame:
    """Add each point's assigned ``cell`` and the ``nearby`` cells that it will search."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["path"])
            assigned = batch.append_column("cell", pa.array(index.home_cells(matrix)))
            yield assigned.append_column(
                "nearby", to_list_array(index.nearest_cells(matrix, cells_to_search))
            )

    return points_df.mapInArrow(
        assign,
        "country_name string, path array<double>, cell bigint, nearby array<bigint>",
    )


def _with_search_radius(members_df: DataFrame, num_peers: int) -> DataFrame:
    """Add ``radius``, the squared distance covering ``num_peers`` peers in each point's block."""

    def compute_radius(block: pa.Table) -> pa.Table:
        matrix = to_matrix(block["path"])
        radius = np.full(len(block), np.inf)
        if len(block) > num_peers:
            for offset in range(0, len(block), _QUERY_BATCH_SIZE):
                chunk = slice(offset, offset + _QUERY_BATCH_SIZE)
                distances = squared_distances(matrix[chunk], matrix)
                radius[chunk] = np.partition(distances, num_peers)[:, num_peers]
        return block.drop_columns("shard").append_column(
            "radius", pa.array(radius + _RADIUS_TOLERANCE)
        )

    schema = (
        "country_name string, path array<double>, cell bigint, nearby array<bigint>"
    )
    blocks = members_df.drop("shards", "lanes").groupBy("cell", "shard")
    return blocks.applyInArrow(compute_radius, f"{schema}, radius double")


def _search_blocks(
    queries_df: DataFrame, members_df: DataFrame, num_peers: int
) -> DataFrame:
    """Find each query's nearest members within its radius per block, including self-matches."""

    def search_block(queries: pa.Table, members: pa.Table) -> pa.Table:
        matches = [(np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))]
        if len(queries) and len(members):
            members = members.sort_by("peer_name")
            query_paths = to_matrix(queries["path"])
            member_paths = to_matrix(members["peer_path"])
            radius = np.asarray(queries["radius"])
            for offset in range(0, len(query_paths), _QUERY_BATCH_SIZE):
                chunk = slice(offset, offset + _QUERY_BATCH_SIZE)
                distances = squared_distances(query_paths[chunk], member_paths)
                hits = np.flatnonzero(distances <= radius[chunk, None])
                hits = hits[
                    np.lexsort((distances.take(hits), hits // len(member_paths)))
                ]
                row, column = np.divmod(hits, len(member_paths))
                is_top_k = np.arange(len(row)) - np.searchsorted(row, row) <= num_peers
                row = row[is_top_k] + offset
                column = column[is_top_k]
                matches.append(
                    (
                        row,
                        column,
                        np.linalg.norm(query_paths[row] - member_paths[column], axis=1),
                    )
                )
        row, column, distance = map(np.concatenate, zip(*matches))
        return pa.table(
            {
                "country_name": queries["country_name"].take(row),
                "peer_name": members["peer_name"].take(column),
                "distance": distance,
            }
        )

    block_keys = ["cell", "shard", "lane"]
    left_df = queries_df.select(*block_keys, "country_name", "path", "radius")
    right_df = members_df.selectExpr(
        *block_keys, "country_name AS peer_name", "path AS peer_path"
    )
    cogrouped = left_df.groupBy(*block_keys).cogroup(right_df.groupBy(*block_keys))
    return cogrouped.applyInArrow(
        search_block, "country_name string, peer_name string, distance double"
    )


def _find_candidates(
    assigned_df: DataFrame, fallback_names: list[str], num_peers: int
) -> DataFrame:
    """Match queries to cell members, salting skewed cells by member ``shard`` and query ``lane``."""
    cell = col("cell")
    country_name = col("country_name")
    search_cells = array_union(array(cell), "nearby")
    skewed_cells_df = (
        assigned_df.select(posexplode(search_cells).alias("visit", "cell"))
        .groupBy("cell")
        .agg(
            ceil(count_if(col("visit") == 0) / BLOCK_MEMBERS).alias("shards"),
            ceil(F.count("*") / BLOCK_VISITORS).alias("lanes"),
        )
        .filter(col("shards") * col("lanes") > 1)
    )
    fallback_lanes = ceil(F.count("*") / BLOCK_VISITORS)
    skewed_cells_df = checkpoint(
        skewed_cells_df.union(
            assigned_df.agg(lit(_OVERFLOW_CELL), lit(1), fallback_lanes)
        )
    )

    def hash_salt(count_col: str) -> Column:
        return pmod(xxhash64(country_name), coalesce(count_col, lit(1)))

    def explode_salts(count_col: str) -> Column:
        return explode(sequence(lit(0), coalesce(count_col, lit(1)) - 1))

    members_df = lookup_join(assigned_df, skewed_cells_df, ["cell"], "left").withColumn(
        "shard", hash_salt("shards")
    )
    fallback_cells = array_compact(
        array(when(col("radius") == math.inf, _OVERFLOW_CELL))
    )
    exploded_df = _with_search_radius(members_df, num_peers).withColumn(
        "cell", explode(concat(search_cells, fallback_cells))
    )
    queries_df = lookup_join(
        exploded_df.drop("nearby"), skewed_cells_df, ["cell"], "left"
    )
    fallback_members_df = assigned_df.filter(
        country_name.isin(fallback_names)
    ).withColumns({"cell": lit(_OVERFLOW_CELL), "shard": lit(0)})
    members_df = members_df.unionByName(fallback_members_df, allowMissingColumns=True)
    return _search_blocks(
        queries_df.withColumn("lane", hash_salt("lanes")).withColumn(
            "shard", explode_salts("shards")
        ),
        members_df.withColumn("lane", explode_salts("lanes")),
        num_peers,
    )


def _find_peers_for_duplicates(
    paths_df: DataFrame, points_df: DataFrame, num_peers: int
) -> DataFrame:
    """Match countries excluded as duplicates to the first countries by name with the same path."""
    duplicate_paths_df = (
        points_df.groupBy("path")
        .agg(sort_array(collect_list("country_name")).alias("names"))
        .filter(F.size("names") > num_peers)
    )
    return (
        lookup_join(paths_df, duplicate_paths_df, ["path"])
        .filter(col("country_name") > array_max("names"))
        .select(
            "country_name",
            posexplode(F.slice("names", 1, num_peers)).alias("index", "peer_name"),
        )
        .selectExpr("country_name", "index + 1 AS rank", "peer_name", "0D AS distance")
    )


def fit_search_index(
    points_df: DataFrame, count: int, num_peers: int, recall: float, num_probes: int
) -> tuple[CellIndex, int]:
    """Return an index over ``count`` checkpointed points and the cell count to search per query."""
    levels, size = codebook_shape(math.ceil(count / CELL_ROWS))
    sample = to_matrix(
        _sample_points(points_df, count, levels * size + num_probes)["path"]
    )
    index = CellIndex.fit(points_df, sample[: levels * size].reshape(levels, size, -1))
    probes = sample[-num_probes:]
    return index, _estimate_cells_to_search(
        index, probes, _find_exact_peers(points_df, probes, num_peers), recall
    )


def find_similar_economies(
    paths_df: DataFrame,
    num_peers: int = NUM_PEERS,
    recall: float = TARGET_RECALL,
    num_probes: int = NUM_PROBE_QUERIES,
) -> DataFrame:
    """Find each country's nearest neighbours in ``build_growth_paths`` by Euclidean distance.

    ``recall`` is the target fraction of true neighbours to find, measured on ``num_probes`` sample
    queries. A recall of 1 searches every cell and gives exact results.
    """
    paths_df = checkpoint(paths_df)
    points_df = checkpoint(
        top_n_per_group(paths_df, ["path"], ["country_name"], num_peers + 1).drop(
            "rank"
        )
    )
    count = points_df.count()
    if count < 2:
        return create_small_df(paths_df.sparkSession, [], PEERS_SCHEMA)

    assigned_df = checkpoint(
        _assign_cells(
            points_df,
            *fit_search_index(points_df, count, num_peers, recall, num_probes),
        )
    )
    fallback_rows = (
        points_df.select("country_name").orderBy("country_name").take(num_peers + 1)
    )
    candidates_df = _find_candidates(
        assigned_df, [row.country_name for row in fallback_rows], num_peers
    )
    non_self_df = candidates_df.filter(col("country_name") != col("peer_name"))
    deduplicated_df = non_self_df.repartition("country_name").distinct()
    nearest_df = top_n_per_group(
        deduplicated_df, ["country_name"], ["distance", "peer_name"], num_peers
    )
    return _find_peers_for_duplicates(paths_df, points_df, num_peers).unionByName(
        nearest_df
    )
