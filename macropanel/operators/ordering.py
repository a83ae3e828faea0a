"""Skew-tolerant ranking and window operations.

A standard window processes each group in a single task, and one country, continent or year may
hold a third of all rows. These helpers produce the same results while distributing large groups
across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    conv,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    rpad,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from macropanel.columns import SERIES_KEY, TABLE_ORDER, get_source_order_columns
from macropanel.functions.numbers import hash_to_fraction
from macropanel.functions.text import strip
from macropanel.operators.joins import (
    broadcast_if_small,
    hot_key_condition,
    get_shuffle_partitions,
)
from macropanel.workspace import checkpoint

CELLS_PER_RECORD = 20
MAX_SOURCE_BLOCKS = 2048
SAMPLES_PER_BLOCK = 256
PAGE_ROWS = 8192
MEDIAN_SKETCH_ACCURACY = 10_000


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    count: int,
) -> DataFrame:
    """Return the first ``count`` rows of each group with a 1-based ``rank``.

    For ``count`` up to ``get_window_group_limit``, each task applies the limit before the shuffle.
    """
    if not keys:
        rows = rows.orderBy(*order_by).limit(count)
    ranked = rows.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= count)


def get_window_group_limit(rows: DataFrame) -> int:
    """Return the largest ``top_n_per_group`` limit that Spark pushes below the shuffle."""
    return int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def last_row_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group by ``order_by``, using partial aggregation."""
    other_columns = [name for name in rows.columns if name not in (*keys, *order_by)]
    last_rows = rows.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_columns)).alias("last")
    )
    return last_rows.select(
        *(name if name in keys else f"last.{name}" for name in rows.columns)
    )


def with_source_block(rows: DataFrame) -> DataFrame:
    """Add a ``block`` column that splits the source order into contiguous, similarly sized ranges.

    There are at least as many blocks as shuffle partitions, up to ``MAX_SOURCE_BLOCKS``. The
    boundaries are quantiles of a small sample, so sparse or clustered ids balance as well as dense
    ones. Sampling only affects balance: any boundaries produce contiguous ranges.

    Sampling is very cheap on records, and cells inherit their record's block, so input that
    already has a ``block`` column is returned unchanged.
    """
    if "block" in rows.columns:
        return rows
    if get_source_order_columns(rows) == TABLE_ORDER:
        position = col("row_id").cast("double")
    elif get_source_order_columns(rows) == SERIES_KEY:
        position = conv(rpad(F.hex("country_code"), 12, "0"), 16, 10).cast("double")
    else:
        position = col("file_id") + col("record_no") / 2.0**31
    num_levels = (min(get_shuffle_partitions(rows), MAX_SOURCE_BLOCKS) - 1).bit_length()
    num_blocks = 2**num_levels

    row_count = rows.agg(F.count("*")).scalar()
    sampled = rows.filter(
        hash_to_fraction(position) * row_count <= num_blocks * SAMPLES_PER_BLOCK
    )
    boundaries = sampled.agg(
        sort_array(collect_set(position)).alias("sample")
    ).selectExpr(
        f"transform(sequence(1L, {num_blocks}), cut -> get(sample, int(size(sample) * cut / {num_blocks})))"
    )

    # Binary search the boundaries for each row's block, one step per level.
    bucketed = rows.withColumns(
        {"cuts": boundaries.scalar(), "place": position, "block": lit(0)}
    )
    for stride in (2**level for level in reversed(range(num_levels))):
        step_expr = f"block + if(place > get(cuts, block + {stride - 1}), {stride}, 0)"
        bucketed = bucketed.withColumn("block", expr(step_expr))
    return bucketed.drop("cuts", "place")


def with_hot_key_blocks(rows: DataFrame, threshold_factor: int = 1) -> DataFrame:
    """Apply ``with_source_block`` to hot-key countries, leaving ``block`` null for the rest.

    This eagerly samples the country names, which is cheapest on records before their cells are
    parsed. Input that already has a ``block`` column is returned unchanged.
    """
    if "block" in rows.columns:
        return rows
    is_hot = hot_key_condition(rows, [strip(col("country_name"))], threshold_factor)
    if is_hot is None:
        return rows.withColumn("block", lit(None).cast("int"))
    return with_source_block(rows).withColumn("block", when(is_hot, col("block")))


def with_previous_value(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``previous_value``: the preceding value by year and source order, or null.

    ``keys`` must include the country. Non-skewed countries use a single window. Those split by
    ``with_hot_key_blocks`` use two: one within each (year, block) chunk, and one that brings the
    chunks' first and last rows together to carry values across chunk boundaries.
    """
    source_order = get_source_order_columns(panel)
    with_blocks = with_hot_key_blocks(panel, CELLS_PER_RECORD)
    country_window = Window.partitionBy(*keys).orderBy("year", *source_order)
    regular_rows = with_blocks.filter("block IS NULL").select(
        *panel.columns, lag("value").over(country_window).alias("previous_value")
    )
    chunk_window = Window.partitionBy(*keys, "year", "block").orderBy(*source_order)
    lag_value = lag("value").over(chunk_window)
    lead_value = lead("value").over(chunk_window)
    interior_key = when(
        lag_value.isNotNull() & lead_value.isNotNull(), F.hash("year", "block")
    )
    boundary_window = Window.partitionBy(*keys, "inner_piece").orderBy(
        "year", *source_order
    )
    hot_rows = (
        with_blocks.filter("block IS NOT NULL")
        .withColumns({"before": lag_value, "inner_piece": interior_key})
        .select(*panel.columns, coalesce("before", lag("value").over(boundary_window)))
    )
    return regular_rows.union(hot_rows)


def with_position(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``.

    Range partitioning spreads large groups across partitions, and rows are numbered locally.
    Row counts per group and partition then give the offsets. The sorted rows are checkpointed
    eagerly because recomputing them would sample different range boundaries. Keys must not be null.
    """
    numbered = checkpoint(
        rows.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"task": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partition_stats = numbered.groupBy(*keys, "task").agg(
        F.count("*").alias("length"), F.max("serial").alias("last_serial")
    )
    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("length").over(group_window.orderBy("task"))
    offsets = checkpoint(
        partition_stats.select(
            *keys,
            "task",
            (cumulative_count - col("last_serial")).alias("offset"),
            F.sum("length").over(group_window).alias("group_size"),
        )
    )
    return numbered.join(broadcast_if_small(offsets), [*keys, "task"]).select(
        *rows.columns, (col("serial") + col("offset")).alias("position"), "group_size"
    )


def distinct_with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Deduplicate rows and add each row's 1-based ``position`` in its group and its neighbours.

    The ``previous`` and ``next`` structs hold ``columns`` from the adjacent rows. Non-skewed groups
    need one shuffle. Hot groups are numbered by ``with_position`` and split into pages, whose first
    and last rows are replicated to the adjacent page. Keys must not be null.
    """

    def build_neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        row = struct(*columns)
        return {"previous": lag(row).over(window), "next": lead(row).over(window)}

    is_hot = hot_key_condition(rows, keys)
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    regular_rows = (
        (rows if is_hot is None else rows.filter(~is_hot))
        .repartition(*keys)
        .distinct()
        .withColumns(
            {
                "position": row_number().over(group_window).cast("bigint"),
                **build_neighbour_columns(group_window),
            }
        )
    )
    if is_hot is None:
        return regular_rows

    row_page, lag_page, lead_page = (
        floor((col("position") + offset) / PAGE_ROWS) for offset in (0, -1, 1)
    )
    hot_rows = (
        with_position(rows.filter(is_hot).distinct(), keys, order_by)
        .withColumn("page", explode(sequence(lag_page, lead_page)))
        .withColumns(
            build_neighbour_columns(
                Window.partitionBy(*keys, "page").orderBy("position")
            )
        )
        .filter(col("page") == row_page)
    )
    return regular_rows.unionByName(hot_rows.drop("page", "group_size"))


def yearly_medians(rows: DataFrame, column: str) -> DataFrame:
    """Compute a non-null column's exact ``median`` per ``year`` in two passes, without a full sort.

    A bounded-error quantile sketch gives lower and upper bounds for each median. Clamping values to
    those bounds preserves the median and leaves at most one distinct value per thousand rows to
    count.
    """
    margin = 3 / MEDIAN_SKETCH_ACCURACY
    sketch = percentile_approx(
        column, [0.5 - margin, 0.5 + margin], MEDIAN_SKETCH_ACCURACY
    )
    bounds = broadcast(rows.groupBy("year").agg(sketch.alias("bracket")))
    value = col(column)
    clamped = greatest(least(value, col("bracket")[1]), col("bracket")[0]).alias(column)
    value_counts = (
        rows.join(bounds, "year")
        .groupBy("year", clamped)
        .agg(F.count("*").alias("rows"))
    )
    year_window = Window.partitionBy("year")
    cumulative_count = F.sum("rows").over(year_window.orderBy(value))
    total_count = F.sum("rows").over(year_window)
    is_middle = (2 * cumulative_count >= total_count) & (
        2 * (cumulative_count - col("rows")) <= total_count
    )
    middle_values = value_counts.withColumn("is_middle", is_middle).filter("is_middle")
    return middle_values.groupBy("year").agg(avg(value).alias("median"))
