"""Entity resolution for countries whose names changed or vary in spelling but share a code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from macropanel.operators.joins import lookup_join
from macropanel.workspace import checkpoint


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's minimum neighbour, if it is smaller."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), ["high"])
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return nodes.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's minimum node, given edges with ``high`` > ``low``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). The edge count never
    grows, and a path converges in a number of iterations logarithmic in its length.
    """
    edges = checkpoint(edges)
    while not _has_converged(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def country_identity_groups(records: DataFrame) -> DataFrame:
    """Group country names that are transitively connected by shared codes.

    Returns each name with its ``group_name`` (the group's minimum name) and ``group_size``.
    Expects trimmed ``country_name`` and ``country_code`` columns. Null and empty names are
    ignored, and null and empty codes create no edges.
    """
    name = col("country_name")
    name_codes = checkpoint(
        records.filter(name != "").select(name, "country_code").distinct()
    )
    shared_codes = (
        name_codes.filter(col("country_code") != "")
        .groupBy("country_code")
        .agg(F.min(name).alias("low"), count("*").alias("names"))
        .filter(col("names") > 1)
    )
    edges = lookup_join(name_codes, shared_codes, ["country_code"]).filter(
        name > col("low")
    )
    members = connected_components(edges.select(name.alias("high"), "low")).select(
        col("high").alias("country_name"), col("low").alias("group_name")
    )
    group_sizes = members.groupBy("group_name").agg(
        (count("*") + 1).alias("group_size")
    )
    grouped = (
        name_codes.select(name)
        .distinct()
        .join(members, "country_name", "left")
        .withColumn("group_name", coalesce("group_name", name))
    )
    return lookup_join(grouped, group_sizes, ["group_name"], "left").select(
        name, "group_name", coalesce("group_size", lit(1)).alias("group_size")
    )


def merge_linked_totals(totals: DataFrame, groups: DataFrame) -> DataFrame:
    """Merge country totals into one series per group from ``country_identity_groups``.

    When several names report the same year, the one with the latest first year takes precedence.
    Ties are broken by latest last year, then by name. The remaining totals are summed into
    ``overlap_usd``. Ungrouped names, including the empty name, keep their own totals.
    """
    name = col("country_name")
    gdp = col("gdp_usd")
    group_keys = ["group_name", "year"]
    series = totals.groupBy(name).agg(
        struct(-F.min("year"), -F.max("year"), name).alias("age"),
        collect_list(struct("year", gdp)).alias("totals"),
    )
    linked_names = groups.filter(col("group_size") > 1).select(name, "group_name")
    rows = checkpoint(series.join(linked_names, "country_name", "left")).select(
        "group_name", name, "age", inline("totals")
    )
    ungrouped = rows.filter("group_name IS NULL")
    grouped = rows.filter("group_name IS NOT NULL")
    source_names = grouped.groupBy(*group_keys).agg(
        min_by(name, "age").alias("source_name")
    )
    is_source = name == col("source_name")
    # Sum the overlap separately: subtracting from a much larger total would lose precision.
    merged = (
        lookup_join(grouped, source_names, group_keys)
        .groupBy(*group_keys, "source_name")
        .agg(
            F.sum(when(is_source, gdp)).alias("gdp_usd"),
            count("*").alias("names_reporting"),
            F.sum(when(is_source, 0.0).otherwise(gdp)).alias("overlap_usd"),
        )
    )
    return merged.union(ungrouped.select(name, "year", name, gdp, lit(1), lit(0.0)))
