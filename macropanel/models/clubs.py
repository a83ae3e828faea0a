"""Convergence clubs: groups of countries whose GDP paths converge toward each other.

Implements the log t test and clustering algorithm of Phillips and Sul (2007): a group converges if
the relative variance of its log GDP decreases steadily over time. Countries are sorted by final
GDP. The leading countries with the strongest convergence form a core group, every other country is
tested against that core, and the process repeats on the remaining countries.

The test needs only a group's *moments*, which are additive. Each task therefore tests its own
countries and prefixes of the sort order, and only one summary per partition and club is collected.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    ln,
    monotonically_increasing_id,
    transform,
)

from macropanel.models.vectors import (
    collect_country_series,
    summarise_partitions,
    to_matrix,
)
from macropanel.operators.filters import filter_years
from macropanel.workspace import checkpoint

# The test discards this fraction of the initial years and rejects convergence at the 5% level.
TRIM_FRACTION = 0.3
CRITICAL_T = -1.65
# A country outside the core group must exceed this stricter threshold to join the club.
SIEVE_T = 0.0
MIN_YEARS = 8

_VARIANCE_EPSILON = 1e-14
_SCORED_SCHEMA = "country_name string, logs array<double>, position bigint, fit double"


def log_t_test(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log t regression slope and t statistic (Newey-West errors) for each row.

    Each row holds a group's size, its yearly sums of log GDP, and its yearly sums of squared log
    GDP. A single country fails the test; identical paths pass it. Rounded values can tie in a year,
    giving zero variance and an undefined logarithm, so the variance is floored at 1e-14.
    """
    moments = np.atleast_2d(moments)
    sizes, (sums, squares) = moments[:, :1], np.hsplit(moments[:, 1:], 2)
    time = np.arange(1, sums.shape[1] + 1)
    mask = time > max(1, TRIM_FRACTION * len(time))
    with np.errstate(divide="ignore", invalid="ignore"):
        dispersion = np.maximum(
            sizes * squares / np.square(sums) - 1, _VARIANCE_EPSILON
        )
        response = np.log(dispersion[:, :1] / dispersion[:, mask]) - 2 * np.log(
            np.log(time[mask])
        )
        predictor = np.log(time[mask]) - np.log(time[mask]).mean()
        slope = response @ predictor / (predictor @ predictor)
        residuals = (
            response - response.mean(axis=1, keepdims=True) - np.outer(slope, predictor)
        )
        lags = int(4 * (len(predictor) / 100) ** (2 / 9))
        distance = np.abs(np.subtract.outer(time[mask], time[mask]))
        kernel = np.maximum(0, 1 - distance / (lags + 1))
        variance = (residuals @ kernel * residuals).sum(axis=1) / len(predictor)
        statistic = slope / np.sqrt(variance / (predictor @ predictor))
    statistic[dispersion.max(axis=1) <= _VARIANCE_EPSILON] = np.inf
    statistic[(sizes[:, 0] < 2) | np.isnan(statistic)] = -np.inf
    return slope, statistic


class _Prefix(NamedTuple):
    """The t statistic and moments of the sorted rows up to and including index ``place``."""

    place: int
    statistic: float
    moments: np.ndarray


def _compute_moments(batch: pa.RecordBatch) -> np.ndarray:
    logs = to_matrix(batch["logs"])
    return np.column_stack([np.ones(len(logs)), logs, np.square(logs)])


def _sort_and_index(df: DataFrame, sort_cols: list, index_col: str) -> DataFrame:
    """Sort globally, add a monotonically increasing ID as ``index_col``, and checkpoint."""
    return checkpoint(
        df.orderBy(*sort_cols).withColumn(index_col, monotonically_increasing_id())
    )


def _find_first_converging_pair(unassigned_df: DataFrame) -> int | None:
    """Return the position of the first country that converges with the next one, if any."""

    def find_first_match(positions: np.ndarray, moments: np.ndarray) -> list[int]:
        return positions[:-1][log_t_test(moments[:-1] + moments[1:])[1] > CRITICAL_T][
            :1
        ].tolist()

    def summarise(batches: Iterator[pa.RecordBatch]) -> tuple:
        matches, first, last = [], None, None
        for batch in batches:
            rows = batch["position"].to_numpy(), _compute_moments(batch)
            matches = matches or find_first_match(
                *(map(np.concatenate, zip(last, rows)) if last else rows)
            )
            first = first or [array[:1] for array in rows]
            last = [array[-1:] for array in rows]
        return matches, first, last

    summaries = list(
        summarise_partitions(
            unassigned_df.select("position", "logs"), summarise
        ).values()
    )
    boundary_pairs = (
        map(np.concatenate, zip(left[2], right[1]))
        for left, right in zip(summaries, summaries[1:])
    )
    matches = [
        *(find_first_match(*pair) for pair in boundary_pairs),
        *(summary[0] for summary in summaries),
    ]
    return min(
        (position for positions in matches for position in positions), default=None
    )


def _sum_moments_by_partition(df: DataFrame) -> dict[int, np.ndarray]:
    def sum_moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(_compute_moments(batch).sum(axis=0) for batch in batches)

    return summarise_partitions(df.select("logs"), sum_moments)


def _scan_prefixes(
    df: DataFrame, index_col: str, base_moments: np.ndarray | int
) -> tuple[_Prefix | None, _Prefix | None]:
    """Run the log t test on ``base_moments`` plus each prefix of a ``_sort_and_index`` result.

    Returns the highest-scoring prefix before the first failure, and the last passing prefix.
    """
    totals = _sum_moments_by_partition(df)
    offsets = dict(
        zip(totals, np.cumsum([*totals.values()], axis=0) - [*totals.values()])
    )
    offsets = df.sparkSession.sparkContext.broadcast(offsets)

    def merge(left: tuple, right: tuple) -> tuple:
        (best, has_failed, last), (next_best, next_has_failed, next_last) = left, right
        if next_best and not has_failed and (not best or next_best[1] > best[1]):
            best = next_best
        return best, has_failed or next_has_failed, next_last or last

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> tuple:
        running_total = base_moments + offsets.value[TaskContext.get().partitionId()]
        summary = (None, False, None)
        for batch in batches:
            prefix_sums = running_total + np.cumsum(_compute_moments(batch), axis=0)
            running_total, statistic = prefix_sums[-1], log_t_test(prefix_sums)[1]
            passes = statistic > CRITICAL_T
            fails = ~passes & (prefix_sums[:, 0] > 1)
            best_row = np.where(np.cumsum(fails) == 0, statistic, -np.inf).argmax()
            best, last = (
                (
                    (batch[index_col][row].as_py(), statistic[row], prefix_sums[row])
                    if passes[row]
                    else None
                )
                for row in (best_row, len(batch) - 1 - passes[::-1].argmax())
            )
            summary = merge(summary, (best, fails.any(), last))
        return summary

    best, _, last = reduce(
        merge,
        summarise_partitions(df.select(index_col, "logs"), scan_partition).values(),
    )
    return best and _Prefix(*best), last and _Prefix(*last)


def _with_core_fit(df: DataFrame, core_moments: np.ndarray) -> DataFrame:
    """Add ``fit``, the t statistic of the core group plus each country, and checkpoint."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "fit", pa.array(log_t_test(core_moments + _compute_moments(batch))[1])
            )

    return checkpoint(
        df.select("country_name", "logs", "position").mapInArrow(score, _SCORED_SCHEMA)
    )


def _extract_next_club(
    unassigned_df: DataFrame,
) -> tuple[np.ndarray, DataFrame, DataFrame]:
    """Return the next club's moments, its members, and the countries still unassigned.

    The core group starts at the first unassigned country. Candidates are added in descending order
    of ``fit``, taking as many as possible while the whole club still passes the test.
    """
    core, _ = _scan_prefixes(unassigned_df, "position", 0)
    scored_df = _with_core_fit(unassigned_df, core.moments)
    position = col("position")
    fit = col("fit")
    is_accepted = fit > SIEVE_T
    candidates_df = scored_df.filter((position > core.place) & is_accepted)
    moments = core.moments + sum(_sum_moments_by_partition(candidates_df).values())
    if log_t_test(moments)[1][0] <= CRITICAL_T:
        ranked_df = _sort_and_index(candidates_df, [fit.desc(), position], "turn")
        _, longest_prefix = _scan_prefixes(ranked_df, "turn", core.moments)
        moments, is_accepted = core.moments, lit(False)
        if longest_prefix:
            cutoff = ranked_df.filter(col("turn") == longest_prefix.place).first()
            moments = longest_prefix.moments
            is_accepted = (fit > cutoff.fit) | (
                (fit == cutoff.fit) & (position <= cutoff.position)
            )
    is_member = (position <= core.place) | is_accepted
    return moments, scored_df.filter(is_member), scored_df.filter(~is_member)


def _label_members(
    member_dfs: list[DataFrame], status: str, club_id: int | None = None, moments=None
) -> DataFrame:
    size = speed = statistic = None
    if club_id:
        size, ((slope,), (t,)) = int(moments[0]), log_t_test(moments)
        if np.isfinite(t):
            speed, statistic = float(slope / 2), float(t)
    return reduce(
        DataFrame.union, (df.select("country_name") for df in member_dfs)
    ).select(
        "country_name",
        lit(status).alias("status"),
        lit(club_id).cast("int").alias("club_id"),
        lit(size).cast("bigint").alias("club_size"),
        lit(speed).cast("double").alias("convergence_speed"),
        lit(statistic).cast("double").alias("t_statistic"),
    )


def find_convergence_clubs(
    filled_df: DataFrame, start_year: int, end_year: int
) -> DataFrame:
    """Classify each country in the ``fill_gaps`` output that has a total within the year range.

    ``status`` is ``converging`` for club members, ``diverging`` for countries that fit no club, and
    ``incomplete`` for those that do not cover the full range. Clubs are numbered starting with the
    largest economies and include their size, convergence speed and t statistic. A club is merged
    into the previous one if the two pass the test together.
    """
    num_years = end_year - start_year + 1
    if num_years < MIN_YEARS:
        raise ValueError(
            f"The test needs at least {MIN_YEARS} years, got {start_year} to {end_year}"
        )
    series_df = collect_country_series(filter_years(filled_df, start_year, end_year))
    countries_df = checkpoint(
        series_df.select("country_name", transform("totals", ln).alias("logs"))
    )
    is_complete = F.size("logs") == num_years
    final_level = get("logs", num_years - 1)
    unassigned_df = _sort_and_index(
        countries_df.filter(is_complete),
        [final_level.desc(), "country_name"],
        "position",
    )

    clubs, diverging_dfs = [], []
    while (core_start := _find_first_converging_pair(unassigned_df)) is not None:
        diverging_dfs.append(unassigned_df.filter(col("position") < core_start))
        moments, members_df, unassigned_df = _extract_next_club(
            unassigned_df.filter(col("position") >= core_start)
        )
        if clubs and log_t_test(clubs[-1][0] + moments)[1][0] > CRITICAL_T:
            clubs[-1] = clubs[-1][0] + moments, [*clubs[-1][1], members_df]
        else:
            clubs.append((moments, [members_df]))

    labelled_dfs = [
        *(
            _label_members(dfs, "converging", club_id, moments)
            for club_id, (moments, dfs) in enumerate(clubs, 1)
        ),
        _label_members([*diverging_dfs, unassigned_df], "diverging"),
        _label_members([countries_df.filter(~is_complete)], "incomplete"),
    ]
    return reduce(DataFrame.union, labelled_dfs)
