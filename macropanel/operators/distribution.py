"""Distribution of GDP and reporting countries: rollups, concentration, size classes and sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    floor,
    get,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_double,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from macropanel.functions.labels import size_class
from macropanel.operators.filters import exclude_aggregates, is_country, drop_null_keys
from macropanel.operators.ordering import with_position
from macropanel.operators.totals import aggregate_wide

PERCENTILES = (10, 50, 90, 99)
# A KLL sketch of this size has a normalised rank error of about 0.15%.
PERCENTILE_SKETCH_SIZE = 2048
# 2**14 HyperLogLog registers give a standard error below 1%.
DISTINCT_SKETCH_BITS = 14
TASKS_PER_SKETCH = 256


def _grouping_level(first_dim: str, second_dim: str) -> Column:
    """Return the grouping level of a cube row, to distinguish subtotals from null-key groups."""
    level_names = array(
        *map(lit, (f"{first_dim}_{second_dim}", first_dim, second_dim, "all"))
    )
    return get(level_names, grouping_id().cast("int")).alias("grain")


def gdp_rollup(panel: DataFrame) -> DataFrame:
    """Compute totals, means and exact country counts by continent and decade, with all subtotals.

    Observations are pre-aggregated to one row per country and decade before the cube.
    """
    decade = (col("year") - pmod("year", lit(10))).alias("decade")
    sum_exprs = (
        F.sum("observations").alias("observations"),
        F.sum("gdp_usd").alias("gdp_usd"),
    )
    return (
        exclude_aggregates(panel)
        .groupBy("continent", "country_name", decade)
        .agg(count("*").alias("observations"), F.sum("value").alias("gdp_usd"))
        .cube("continent", "decade")
        .agg(
            _grouping_level("continent", "decade"),
            count_distinct("country_name").alias("names"),
            *sum_exprs,
        )
        .select(
            "grain",
            "continent",
            "decade",
            "observations",
            col("names").alias("countries"),
            col("gdp_usd").alias("total_gdp_usd"),
            (col("gdp_usd") / col("observations")).alias("avg_gdp_usd"),
        )
    )


def gdp_concentration(totals: DataFrame) -> DataFrame:
    """Compute the exact median, top-ten share, Herfindahl index and Gini per continent and year.

    Expects totals per continent and country.
    """
    valid_df = drop_null_keys(exclude_aggregates(totals), "continent", "country_name")
    keys = ["year", "continent"]
    value = col("gdp_usd")
    position = col("position")
    group_size = col("group_size")
    total = F.sum(value)
    # The hash tiebreaker lets range partitioning spread equal totals across tasks.
    sortable_df = valid_df.select(*keys, value, F.hash("country_name").alias("lot"))
    return (
        with_position(sortable_df, keys, ["gdp_usd", "lot"])
        .groupBy("continent", "year")
        .agg(
            count("*").alias("countries"),
            avg(when(F.abs(2 * position - group_size - 1) <= 1, value)).alias(
                "median_gdp_usd"
            ),
            (F.sum(when(position > group_size - 10, value)) / total * 100).alias(
                "top_ten_share_pct"
            ),
            (F.sum(value * value) / total / total).alias("hhi"),
            (F.sum((2 * position - group_size - 1) / group_size * value) / total).alias(
                "gini"
            ),
        )
    )


def size_class_transitions(
    totals: DataFrame, start_years: Sequence[int], span_years: int = 10
) -> DataFrame:
    """Count country transitions between the million, billion and trillion classes over a span."""
    year = col("year")
    start_year = col("start_year")
    from_class_window = Window.partitionBy("start_year", "from_class")
    return (
        totals.withColumn("start_year", explode(array(year, year - span_years)))
        .filter(start_year.isin(*start_years))
        .groupBy("country_name", "start_year")
        .agg(
            size_class(F.max(when(year == start_year, col("gdp_usd")))).alias(
                "from_class"
            ),
            size_class(F.max(when(year > start_year, col("gdp_usd")))).alias(
                "to_class"
            ),
        )
        .groupBy("start_year", "from_class", "to_class")
        .agg(count("*").alias("countries"))
        .withColumn(
            "share_pct",
            col("countries") / F.sum("countries").over(from_class_window) * 100,
        )
    )


def _build_sketches(
    wide_df: DataFrame, sketch_sql: str, condition: Column
) -> DataFrame:
    """Build partial counts and sketches per continent, year and group of input partitions.

    Merging in two stages keeps a single task from receiving every sketch of a very large scan.
    """
    keys = ["continent", floor(spark_partition_id() / TASKS_PER_SKETCH).alias("tasks")]
    aggregates = {"observations": "count({value})", "sketch": sketch_sql}
    return aggregate_wide(
        wide_df, keys, aggregates, where=condition & isnotnull("continent")
    )


def approx_gdp_quantiles(
    wide_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of a wide table's valid cells per continent and year in a single pass."""
    sketch_sql = f"kll_sketch_agg_double({{value}}, {PERCENTILE_SKETCH_SIZE})"
    merged_sketch = kll_merge_agg_double("sketch", PERCENTILE_SKETCH_SIZE).alias(
        "sketch"
    )
    quantile_exprs = (
        f"kll_sketch_get_quantile_double(sketch, {pct / 100}D) AS p{pct}"
        for pct in percentiles
    )
    return (
        _build_sketches(wide_df, sketch_sql, lit(True))
        .groupBy("continent", "year")
        .agg(F.sum("observations").alias("observations"), merged_sketch)
        .selectExpr("continent", "year", "observations", *quantile_exprs)
    )


def approx_country_counts(wide_df: DataFrame) -> DataFrame:
    """Estimate the distinct count of reporting countries per continent and year, with all subtotals.

    Only sketches are shuffled, and subtotals merge them instead of rescanning the rows. Names are
    hashed first because the HLL sketch ignores empty strings.
    """
    name_hash_sql = "if({value} IS NULL, NULL, xxhash64(country_name))"
    return (
        _build_sketches(
            wide_df,
            f"hll_sketch_agg({name_hash_sql}, {DISTINCT_SKETCH_BITS})",
            is_country(),
        )
        .cube("continent", "year")
        .agg(
            _grouping_level("continent", "year"),
            F.sum("observations").alias("observations"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_countries"),
        )
        .select("grain", "continent", "year", "observations", "approx_countries")
    )
