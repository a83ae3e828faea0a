"""Near-duplicate document clustering with an exact Jaccard similarity self-join on word shingles.

Prefix filtering limits the candidates: with tokens sorted rarest first, two similar sets must share
a prefix token. Candidate pairs are never materialised as rows, because a group of near duplicates
produces quadratically many. Instead, sets are grouped into blocks of bounded size, and each task
joins one pair of blocks, called a tile.

1. A set's anchor is the first set in the posting list of its most frequent prefix token. Sets with
   the same anchor are likely to be similar, so each is compared with one random block of that
   group, its core. This connects nearly every group of duplicates at a cost linear in its size.
2. Blocks are joined on their prefix tokens, and compared wherever two sets that are still in
   different clusters could be similar. No link that would merge two clusters is missed.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from macropanel.llm.frames import (
    DOCUMENT_KEY,
    join_lookup,
    document_key_columns,
    select_keyed_texts,
    require_positive,
    store,
)
from macropanel.llm.prefix_filter import (
    LINK_COUNTS_SCHEMA,
    LINKS_SCHEMA,
    count_tile_links,
    link_tile,
)
from macropanel.llm.shingle_sets import rare_first_sets
from macropanel.operators.identity import connected_components
from macropanel.operators.joins import (
    hot_key_condition,
    lookup_join,
    salt_hot_keys,
    get_shuffle_partitions,
)
from macropanel.workspace import checkpoint

BLOCK_SHINGLES = 2**18
# Per-set overhead added to the shingle count, so that blocks of tiny sets are bounded too.
_SET_OVERHEAD = 128


def _build_postings(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return one posting per set and prefix token that also occurs in another set's prefix.

    ``reach`` is the size of the largest set that can be similar if this is the first common token.
    It combines the length filter and the positional filter into a single bound.
    """
    reach_expr = f"((100 + {min_percent}) * (n_shared - place) - {min_percent} * n_shingles) div {min_percent}"
    postings = sets.select(
        "node", "n_shingles", "n_shared", posexplode("prefix").alias("place", "token")
    ).select("token", "node", "n_shingles", expr(reach_expr).alias("reach"))
    token_stats = postings.groupBy("token").agg(
        count("*").alias("sets"), F.min("node").alias("first")
    )
    # There are nearly as many tokens as postings, so a broadcast would not help even if it fit.
    postings, token_stats, join_keys = salt_hot_keys(
        postings, token_stats.filter(col("sets") > 1), ["token"]
    )
    return store(postings.join(token_stats, join_keys).drop("salt"), "postings")


def _with_slice(nodes: DataFrame, group_key: str) -> DataFrame:
    """Hash-partition each group into enough ``slices`` to keep each within the block size."""
    slice_counts = nodes.groupBy(group_key).agg(
        ceil(F.sum("weight") / BLOCK_SHINGLES).alias("slices")
    )
    sliced = lookup_join(
        nodes, slice_counts.filter(col("slices") > 1), [group_key], "left"
    )
    return sliced.fillna({"slices": 1}).withColumn(
        "slice", pmod(xxhash64("node"), "slices")
    )


def _join_tiles(
    assignments: DataFrame,
    sets: DataFrame,
    min_percent: int,
    join_fn: Callable[[pa.Table, int], pa.Table] = link_tile,
    schema: str = LINKS_SCHEMA,
) -> DataFrame:
    """Replicate each set to its assigned tiles and apply ``join_fn`` to every tile."""

    def join_tile(tile: pa.Table) -> pa.Table:
        return join_fn(tile, min_percent)

    tiles_by_node = assignments.groupBy("node", "component", "anchor", "is_core").agg(
        collect_list(struct("left", "right", "indexed", "probing")).alias("seats")
    )
    assigned_sets = lookup_join(
        sets.select("node", "n_shingles", "copies", "tokens"), tiles_by_node, ["node"]
    )
    return (
        assigned_sets.select("*", inline("seats"))
        .drop("seats")
        .repartition(get_shuffle_partitions(assignments), "left", "right")
        .groupBy("left", "right")
        .applyInArrow(join_tile, schema)
    )


def _assign_core_tiles(nodes: DataFrame) -> DataFrame:
    """Return tile assignments that pair each slice of an anchor group with the group's core."""
    all_slices_if_core = when(col("is_core"), sequence(lit(0), col("slices") - 1))
    return nodes.withColumn(
        "right", explode(all_slices_if_core.otherwise(array("slice")))
    ).select(
        "node",
        col("node").alias("component"),
        "anchor",
        lit(False).alias("is_core"),
        col("anchor").alias("left"),
        "right",
        col("is_core").alias("indexed"),
        (col("right") == col("slice")).alias("probing"),
    )


def _with_component(nodes: DataFrame, component_edges: DataFrame) -> DataFrame:
    labels = component_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )
    labelled = lookup_join(nodes, labels, ["node"], "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _with_block(nodes: DataFrame) -> DataFrame:
    """Add ``block``, by cluster for large clusters (to skip internal joins), else by anchor."""
    cluster_weights = nodes.groupBy("component").agg(
        F.sum("weight").alias("class_weight")
    )
    is_large = col("class_weight") > BLOCK_SHINGLES / 4
    grouped = lookup_join(
        nodes.drop("slice", "slices"), cluster_weights, ["component"]
    ).withColumn(
        "group", when(is_large, col("component")).otherwise(-1 - col("anchor"))
    )
    return _with_slice(grouped, "group").withColumn("block", xxhash64("group", "slice"))


def _unique_value_or_null(column: str) -> Column:
    """Aggregate to the value shared by all rows of a group, or null if they differ."""
    return when(F.min(column) == F.max(column), F.min(column)).alias(column)


def _find_candidate_tiles(postings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return block pairs where sets of different clusters share a prefix token within ``reach``."""
    block_postings = postings.join(nodes, "node")
    tokens = block_postings.groupBy("token").agg(
        F.max(struct("class_weight", "component"))["component"].alias("main"),
        _unique_value_or_null("component"),
    )
    cross_cluster_tokens = tokens.filter(col("component").isNull()).select(
        "token", "main"
    )
    block_stats = checkpoint(
        lookup_join(block_postings, cross_cluster_tokens, ["token"])
        .groupBy("token", "block", (col("component") == col("main")).alias("in_main"))
        .agg(
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("reach"),
            every("is_core").alias("is_core"),
            _unique_value_or_null("component"),
            _unique_value_or_null("anchor"),
        )
    )
    # Exclude each token's largest cluster from one side, so it is never joined with itself.
    pairs = (
        block_stats.filter(~col("in_main"))
        .alias("a")
        .join(block_stats.alias("b"), "token")
    )
    return (
        pairs.filter("a.reach >= b.smallest AND b.reach >= a.smallest")
        .filter("(a.component = b.component) IS NOT TRUE")
        .filter("(a.anchor = b.anchor AND (a.is_core OR b.is_core)) IS NOT TRUE")
        .selectExpr(
            "least(a.block, b.block) AS left", "greatest(a.block, b.block) AS right"
        )
        .distinct()
    )


def _assign_block_tiles(tiles: DataFrame, nodes: DataFrame) -> DataFrame:
    tile_blocks = tiles.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    return nodes.join(tile_blocks, "block").withColumns(
        {
            "indexed": col("block") == col("left"),
            "probing": col("block") == col("right"),
        }
    )


def _assign_anchors(postings: DataFrame) -> DataFrame:
    """Assign each set that has a candidate an ``anchor`` and a ``slice`` of that anchor group."""
    anchored = postings.groupBy("node").agg(
        F.max(struct("sets", "token", "first"))["first"].alias("anchor"),
        (F.max("n_shingles") + _SET_OVERHEAD).alias("weight"),
    )
    return _with_slice(checkpoint(anchored), "anchor").withColumn(
        "is_core", col("slice") == 0
    )


def _find_connected_components(
    sets: DataFrame, postings: DataFrame, nodes: DataFrame, min_percent: int
) -> DataFrame:
    """Cluster distinct sets, returning an edge from each node (``high``) to its root (``low``)."""
    core_edges = connected_components(
        _join_tiles(_assign_core_tiles(nodes), sets, min_percent)
    )
    nodes = checkpoint(_with_block(checkpoint(_with_component(nodes, core_edges))))
    block_edges = _join_tiles(
        _assign_block_tiles(_find_candidate_tiles(postings, nodes), nodes),
        sets,
        min_percent,
    )
    return connected_components(core_edges.unionByName(block_edges))


def _count_links(
    sets: DataFrame, postings: DataFrame, nodes: DataFrame, min_percent: int
) -> DataFrame:
    """Count each distinct set's links to rows with a different set, using every candidate tile."""
    singleton_columns = {
        "component": col("node"),
        "class_weight": lit(1),
        "is_core": lit(False),
    }
    nodes = nodes.withColumns(
        singleton_columns | {"block": xxhash64("anchor", "slice")}
    )
    assignments = _assign_block_tiles(_find_candidate_tiles(postings, nodes), nodes)
    counts = _join_tiles(
        assignments, sets, min_percent, count_tile_links, LINK_COUNTS_SCHEMA
    )
    return counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _cluster_sets(sets: DataFrame, min_percent: int, count_links: bool) -> DataFrame:
    """Return each set's key, size and ``head``: the key and id of its cluster's first row."""
    can_link = col("n_shared") > 0
    by_digest = sets.filter(col("digest").isNotNull()).groupBy("digest")
    digest_stats = by_digest.agg(
        F.min("node").alias("first"), F.sum("repeats").alias("copies")
    )
    members = lookup_join(
        sets.filter(can_link), digest_stats.filter("copies > 1"), ["digest"], "left"
    )
    members = members.withColumn("first", coalesce("first", "node")).fillna(
        {"copies": 1}
    )
    distinct_sets = members.filter(col("first") == col("node")).drop("first")
    postings = _build_postings(distinct_sets, min_percent)
    join_args = distinct_sets, postings, _assign_anchors(postings), min_percent

    output_columns = ["doc_id", *DOCUMENT_KEY, "n_shingles"]
    head = struct(*DOCUMENT_KEY, "doc_id")
    members = members.select(*output_columns, "copies", col("first").alias("node"))
    if count_links:
        with_counts = lookup_join(members, _count_links(*join_args), ["node"], "left")
        members = with_counts.withColumn(
            "n_links", expr("coalesce(n_links, 0) + copies - 1")
        )
        sets = sets.withColumn("n_links", lit(0))
        output_columns = [*output_columns, "n_links"]
    members = checkpoint(
        _with_component(members, _find_connected_components(*join_args))
    )
    representatives = members.groupBy("component").agg(F.min(head).alias("head"))
    clustered = lookup_join(members, representatives, ["component"]).select(
        *output_columns, "head"
    )
    return clustered.union(sets.filter(~can_link).select(*output_columns, head))


def _cluster_documents(
    docs: DataFrame, shingle_words: int, min_percent: int, count_links: bool = False
) -> DataFrame:
    """Shingle the documents and return the ``_cluster_sets`` result for every input row.

    Rows with the same id and text land in the same page, which a hot id could overflow. For hot
    ids, such duplicates are pre-aggregated before any shuffle and clustered as a single row.
    """
    require_positive(shingle_words=shingle_words)
    if min_percent not in range(1, 101):
        raise ValueError(
            f"min_percent must be a whole number from 1 to 100, got {min_percent}"
        )

    def cluster_texts(df: DataFrame) -> DataFrame:
        sets = rare_first_sets(df, shingle_words, min_percent)
        return _cluster_sets(sets, min_percent, count_links)

    texts = select_keyed_texts(docs)
    unaggregated = texts.withColumn("repeats", lit(1).cast("bigint"))
    is_hot = hot_key_condition(texts, ["doc_key"])
    if is_hot is None:
        return cluster_texts(unaggregated)
    hot_texts = texts.filter(is_hot)
    clusters = cluster_texts(
        unaggregated.filter(~is_hot).union(
            checkpoint(hot_texts.groupBy(*hot_texts.columns).count())
        )
    )
    expanded_hot_rows = lookup_join(
        hot_texts.select(*DOCUMENT_KEY), clusters.filter(is_hot), DOCUMENT_KEY
    )
    return clusters.filter(~is_hot).unionByName(expanded_hot_rows)


def find_near_duplicate_clusters(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    *,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id in the cluster) per row.

    Text is split on ASCII whitespace and A to Z are lower-cased. A document's set consists of its
    distinct shingles of ``shingle_words`` words, or one shingle of all its words if it has fewer.
    Two documents are linked when their Jaccard similarity is at least ``min_percent`` percent, and
    clusters are the connected components of those links.

    A null text, or one without words, is never linked. Rows with a null id are linked as usual;
    ``component_id`` is null only if every id in the cluster is null.

    ``count_links`` adds ``n_links``, the number of other rows directly linked to each row. This
    compares every pair of distinct near duplicates: memory stays bounded, but run time does not.
    """
    clusters = _cluster_documents(docs, shingle_words, min_percent, count_links)
    return clusters.withColumn("component_id", col("head.doc_id")).drop(
        "head", *DOCUMENT_KEY
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the smallest-id row, unchanged, of each cluster in ``find_near_duplicate_clusters``.

    Exact duplicate rows are also removed. Rows without words are never linked, so all are kept.
    """
    clusters = _cluster_documents(docs, shingle_words, min_percent).filter(
        col("n_shingles") > 0
    )
    is_head = col("head") == struct(*DOCUMENT_KEY, "doc_id")
    key_counts = clusters.groupBy(*DOCUMENT_KEY, is_head.alias("is_head")).count()
    duplicate_keys = checkpoint(key_counts.filter(~col("is_head") | (col("count") > 1)))
    unique_docs = join_lookup(
        docs, document_key_columns(), duplicate_keys.select(*DOCUMENT_KEY), "left_anti"
    )
    duplicate_head_keys = duplicate_keys.filter("is_head").select(*DOCUMENT_KEY)
    if duplicate_head_keys.isEmpty():
        return unique_docs
    duplicate_head_docs = join_lookup(
        docs, document_key_columns(), duplicate_head_keys, "left_semi"
    )
    return unique_docs.union(duplicate_head_docs.dropDuplicates(["doc_id", "text"]))
