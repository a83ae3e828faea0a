"""Test models and sketches against brute-force NumPy references or on held-out data."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from macropanel.models import (
    cell_index,
    clubs,
    clusters,
    decline_risk,
    imputation,
    peers,
)
from macropanel.models.confidence import fastest_continent_confidence
from macropanel.models.trends import decompose_trend_cycle
from macropanel.models.year_effects import country_year_effects
from macropanel.operators.cleaning import to_wide_records
from macropanel.operators.series import clean_series
from macropanel.queries import breakdowns, estimates, inputs
from tests.support import (
    assert_same_rows,
    create_df,
    create_panel_df,
    run_named_sql,
    create_totals_df,
    to_tuples,
)


def compute_expected_paths(data_dir):
    totals = run_named_sql("country_totals", data_dir).to_pandas()
    wide_pdf = totals.pivot(index="country_name", columns="year", values="gdp_usd")
    wide_pdf = wide_pdf[list(range(2000, 2021))].dropna()
    log_growth = np.log(wide_pdf.to_numpy()[:, 1:] / wide_pdf.to_numpy()[:, :-1])
    return pd.DataFrame(np.clip(log_growth, -0.5, 0.5), index=wide_pdf.index)


def label_paths(matrix):
    return pd.DataFrame(matrix, index=[f"Land {i}" for i in range(len(matrix))])


def create_paths_df(spark, paths):
    rows = zip(paths.index, paths.to_numpy())
    return create_df(
        spark, rows, "country_name string, path array<double>"
    ).repartition(3)


def check_peers_and_get_recall(result_df, paths):
    """Validate ranks and distances, and return recall@5 against the exact nearest neighbours."""
    result_pdf = result_df.toPandas()
    matrix = paths.to_numpy()
    hits = 0
    k = min(5, len(paths) - 1)
    assert len(result_pdf) == k * len(paths)
    for name, rows in result_pdf.sort_values("rank").groupby("country_name"):
        distances = pd.Series(
            np.linalg.norm(matrix - paths.loc[name].to_numpy(), axis=1), paths.index
        )
        assert list(rows["rank"]) == list(range(1, k + 1))
        assert rows.peer_name.is_unique and name not in set(rows.peer_name)
        assert np.allclose(
            rows.distance, distances[rows.peer_name], rtol=1e-9, atol=1e-12
        )
        assert (
            sorted(sort_keys := list(zip(rows.distance, rows.peer_name))) == sort_keys
        )
        hits += (rows.distance <= np.sort(distances)[k] + 1e-12).sum()
    return hits / len(result_pdf)


def test_peer_recall_meets_threshold(spark, data_dir):
    assert (
        check_peers_and_get_recall(
            estimates.similar_economies(spark, data_dir),
            compute_expected_paths(data_dir),
        )
        >= 0.85
    )


def test_peer_recall_on_large_sample(spark, large_sample_dir):
    result_df = estimates.similar_economies(spark, large_sample_dir)
    assert (
        check_peers_and_get_recall(result_df, compute_expected_paths(large_sample_dir))
        >= 0.85
    )


def test_peers_are_exact_with_duplicates_and_skewed_cells(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(peers, "BLOCK_MEMBERS", 7)
    monkeypatch.setattr(peers, "BLOCK_VISITORS", 90)
    rng = np.random.default_rng(0)
    dense = rng.normal(0.3, 1e-6, (100, 20))
    duplicates = np.zeros((100, 20))
    paths = label_paths(np.vstack([rng.normal(0, 0.05, (100, 20)), dense, duplicates]))
    assert (
        check_peers_and_get_recall(
            peers.find_similar_economies(create_paths_df(spark, paths), recall=1), paths
        )
        == 1
    )


def test_peer_recall_with_multiple_codebooks(spark, monkeypatch):
    monkeypatch.setattr(cell_index, "MAX_CODEBOOK_SIZE", 4)
    paths = label_paths(np.random.default_rng(1).normal(0, 0.05, (1500, 20)))
    assert (
        check_peers_and_get_recall(
            peers.find_similar_economies(create_paths_df(spark, paths)), paths
        )
        >= 0.85
    )


@pytest.mark.parametrize("count", [2, 7])
def test_small_input_returns_full_peer_lists(spark, count):
    paths = label_paths(np.random.default_rng(count).normal(0, 0.05, (count, 20)))
    assert (
        check_peers_and_get_recall(
            peers.find_similar_economies(create_paths_df(spark, paths)), paths
        )
        >= 0.85
    )


def check_clusters_and_get_cost(result_df, paths):
    """Validate distances and assignments, and return the within-cluster sum of squares."""
    result_pdf = result_df.toPandas().set_index("country_name")
    assert sorted(result_pdf.index) == sorted(paths.index)
    labels = result_pdf.cluster_id[paths.index].to_numpy()
    matrix = paths.to_numpy()
    assert set(labels) == set(range(min(6, len(paths.drop_duplicates()))))
    centroids = paths.groupby(labels).mean().to_numpy()
    distances = np.linalg.norm(matrix[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(paths)), labels]
    assert np.allclose(
        result_pdf.distance[paths.index], assigned_distances, rtol=1e-9, atol=1e-12
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    return np.square(assigned_distances).sum()


def compute_k_means_cost(matrix, seed):
    centroids = np.random.default_rng(seed).choice(
        np.unique(matrix, axis=0), 6, replace=False
    )
    for _ in range(100):
        squared_distances = np.square(matrix[:, None] - centroids).sum(axis=2)
        centroids = (
            pd.DataFrame(matrix)
            .groupby(squared_distances.argmin(axis=1))
            .mean()
            .to_numpy()
        )
    return squared_distances.min(axis=1).sum()


def test_cluster_assignments_and_profiles(spark, data_dir, tmp_path):
    paths = compute_expected_paths(data_dir)
    result_df = estimates.growth_clusters(spark, data_dir, str(tmp_path))
    check_clusters_and_get_cost(result_df, paths)
    paths_by_cluster = paths.groupby(
        result_df.toPandas().set_index("country_name").cluster_id
    )
    profiles = pd.read_parquet(tmp_path / "cluster_profiles").sort_values("cluster_id")
    assert list(profiles.countries) == list(paths_by_cluster.size())
    assert np.allclose(np.stack(profiles.mean_path), paths_by_cluster.mean())


def test_cluster_cost_is_close_to_best_of_ten_k_means_runs(spark, large_sample_dir):
    paths = compute_expected_paths(large_sample_dir)
    cost = check_clusters_and_get_cost(
        estimates.growth_clusters(spark, large_sample_dir), paths
    )
    assert cost <= 1.05 * min(
        compute_k_means_cost(paths.to_numpy(), seed) for seed in range(10)
    )


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_PASSES", 1)
    paths = label_paths(np.random.default_rng(0).normal(0, 0.05, (600, 20)))
    with pytest.raises(RuntimeError, match="did not settle"):
        clusters.growth_clusters(create_paths_df(spark, paths))


def test_clusters_are_independent_of_partitioning(spark):
    noise = np.random.default_rng(0).normal(0, 0.05, (600, 20))
    paths = label_paths(np.vstack([noise, np.zeros((300, 20))]))
    first_df, second_df = (
        clusters.growth_clusters(
            create_paths_df(spark, paths).repartition(num_partitions)
        ).assignments
        for num_partitions in (2, 5)
    )
    check_clusters_and_get_cost(first_df, paths)
    assert_same_rows(first_df, second_df)


@pytest.mark.parametrize("distinct", [1, 4, 6])
def test_at_most_k_distinct_paths_form_one_cluster_each(spark, distinct):
    paths = label_paths(
        np.vstack([np.eye(20)[:distinct], np.tile(np.eye(20)[0], (50, 1))])
    )
    clustering = clusters.growth_clusters(create_paths_df(spark, paths))
    assert check_clusters_and_get_cost(clustering.assignments, paths) == 0


def test_trend_satisfies_hp_filter_optimality_condition(spark, data_dir):
    filled = run_named_sql("fill_gaps", data_dir).to_pandas()
    filled = filled[filled.groupby("country_name").year.transform("size") >= 3]
    result_pdf = estimates.trend_cycle(spark, data_dir).toPandas()
    assert_same_rows(result_pdf.iloc[:, :3].to_numpy(), filled.iloc[:, :3].to_numpy())
    assert np.allclose(
        result_pdf.cycle_ratio, result_pdf.gdp_usd / result_pdf.trend_usd, rtol=1e-12
    )
    for _, series in result_pdf.sort_values("year").groupby("country_name"):
        log_trend = np.log(series.trend_usd.to_numpy())
        penalty = 100 * np.convolve(np.diff(log_trend, 2), [1, -2, 1])
        assert np.allclose(np.log(series.gdp_usd) - log_trend, penalty, atol=1e-9)


def test_constant_growth_has_no_cyclical_component(spark):
    totals_df = create_totals_df(
        spark, {"Alba": [100 * 1.1**step for step in range(9)], "Short": [1, 2]}
    )
    ratios_df = decompose_trend_cycle(totals_df).select("country_name", "cycle_ratio")
    assert_same_rows(ratios_df, [("Alba", 1.0)] * 9)


def test_year_effects_match_iterative_demeaning(spark, data_dir):
    totals = run_named_sql("country_totals", data_dir).to_pandas()
    log_gdp = np.log(
        totals.pivot(index="country_name", columns="year", values="gdp_usd")
    )
    year_effects = np.zeros(log_gdp.shape[1])
    for _ in range(300):
        country_effects = np.nanmean(
            log_gdp.to_numpy() - year_effects, axis=1, keepdims=True
        )
        year_effects = np.nanmean(log_gdp.to_numpy() - country_effects, axis=0)
    expected = zip(
        log_gdp.columns, log_gdp.count(), 100 * np.exp(year_effects - year_effects[0])
    )
    assert_same_rows(estimates.country_year_effects(spark, data_dir), expected)


def test_gdp_index_starts_at_100_in_each_connected_component(spark):
    gap = [None]
    series = {
        "A": [1, None, 2],
        "B": gap + [5, None, 15],
        "C": gap * 4 + [7],
        "D": gap * 2 + [4] + gap * 2 + [2],
    }
    index_df = country_year_effects(create_totals_df(spark, series)).select(
        "year", "gdp_index"
    )
    assert_same_rows(
        index_df, enumerate([100.0, 100.0, 200.0, 300.0, 100.0, 100.0], 2000)
    )


def test_win_probabilities_match_reference_poisson_bootstrap(spark, data_dir):
    by_continent = (
        run_named_sql("country_growth_contribution", data_dir)
        .to_pandas()
        .groupby("continent")
    )
    rng, growth = np.random.default_rng(0), {}
    for continent, countries in by_continent:
        weights = rng.poisson(1, (20_000, len(countries)))
        start, end = (weights @ countries[["gdp_start", "gdp_end"]].to_numpy()).T
        growth[continent] = np.divide(
            end, start, out=np.zeros_like(end), where=start > 0
        )
    growth = pd.DataFrame(growth)
    win_rates = growth[growth.max(axis=1) > 0].idxmax(axis=1).value_counts() / len(
        growth
    )
    result = to_tuples(estimates.fastest_continent_confidence(spark, data_dir))
    assert {continent: count for continent, count, _ in result} == dict(
        by_continent.size()
    )
    assert all(
        abs(probability - win_rates.get(continent, 0)) < 0.04
        for continent, _, probability in result
    )


def test_bootstrap_handles_ties_missing_data_and_partitioning(spark):
    rows = [
        (None, name, year, 10.0) for name in ("Africa", "Asia") for year in (2000, 2020)
    ]
    panel_df = create_panel_df(spark, [*rows, ("Late", "Europe", 2020, 5.0)])
    result = sorted(to_tuples(fastest_continent_confidence(panel_df, 2000, 2020)))
    inclusion_prob = 1 - math.exp(-1)
    assert [row[:2] for row in result] == [("Africa", 1), ("Asia", 1)]
    assert [row[2] for row in result] == pytest.approx(
        [inclusion_prob, inclusion_prob / math.e], abs=0.04
    )
    assert (
        sorted(
            to_tuples(fastest_continent_confidence(panel_df.repartition(5), 2000, 2020))
        )
        == result
    )


def compute_log_t_statistic(log_gdp):
    """Return the log-t statistic of a country-by-year matrix, flooring the variance for tied years."""
    dispersion = np.maximum(
        np.square(log_gdp / log_gdp.mean(axis=0) - 1).mean(axis=0), 1e-14
    )
    periods = np.arange(7, 22)
    response = np.log(dispersion[0] / dispersion[periods - 1]) - 2 * np.log(
        np.log(periods)
    )
    slope, intercept = np.polyfit(np.log(periods), response, 1)
    residuals = response - intercept - slope * np.log(periods)
    variance = residuals @ residuals + sum(
        2 * (1 - lag / 3) * residuals[lag:] @ residuals[:-lag] for lag in (1, 2)
    )
    return slope / math.sqrt(
        variance / len(periods) / (np.var(np.log(periods)) * len(periods))
    )


def test_log_t_statistic_is_finite_when_countries_tie():
    log_gdp = 20 + np.outer([1, -1], np.linspace(1, 0, 21))
    _, (statistic,) = clubs.log_t_test(
        np.r_[2, log_gdp.sum(axis=0), np.square(log_gdp).sum(axis=0)]
    )
    assert 0 < statistic < math.inf
    assert statistic == pytest.approx(compute_log_t_statistic(log_gdp))


def test_every_club_passes_log_t_test(spark, data_dir):
    filled = (
        run_named_sql("fill_gaps", data_dir).to_pandas().query("2000 <= year <= 2020")
    )
    log_gdp = np.log(
        filled.pivot(index="country_name", columns="year", values="gdp_usd")
    )
    result_pdf = (
        estimates.convergence_clubs(spark, data_dir)
        .toPandas()
        .set_index("country_name")
    )
    assert sorted(result_pdf.index) == sorted(log_gdp.index)
    assert set(result_pdf.index[result_pdf.status != "incomplete"]) == set(
        log_gdp.dropna().index
    )
    assert (
        result_pdf.club_id.notna().equals(result_pdf.status == "converging")
        and result_pdf.club_id.max() > 1
    )
    for _, members in result_pdf.dropna().groupby("club_id"):
        statistic = compute_log_t_statistic(log_gdp.loc[members.index].to_numpy())
        assert statistic > -1.65
        assert np.allclose(members.t_statistic, statistic, rtol=1e-4, atol=1e-6)
        assert set(members.club_size) == {len(members)}


def find_reference_clubs(log_gdp):
    """Return each club's country names, using Phillips-Sul clustering on a country-by-year table."""

    def compute_t_stats(sums):
        return clubs.log_t_test(sums)[1]

    ranked = log_gdp.sort_index().sort_values(2020, ascending=False, kind="stable")
    moments = np.column_stack([np.ones(len(ranked)), ranked, np.square(ranked)])
    found_clubs = []
    unassigned = np.arange(len(ranked))
    while len(unassigned) > 1:
        prefix_stats = compute_t_stats(np.cumsum(moments[unassigned], axis=0))[1:]
        prefix_stats = prefix_stats[: np.append(prefix_stats <= -1.65, True).argmax()]
        if not len(prefix_stats):
            unassigned = unassigned[1:]
            continue
        core, candidates = np.split(unassigned, [prefix_stats.argmax() + 2])
        candidate_stats = compute_t_stats(
            moments[core].sum(axis=0) + moments[candidates]
        )
        club = np.r_[
            core,
            candidates[
                np.argsort(-candidate_stats, kind="stable")[
                    : (candidate_stats > 0).sum()
                ]
            ],
        ]
        club = club[
            : np.flatnonzero(compute_t_stats(np.cumsum(moments[club], 0)) > -1.65)[-1]
            + 1
        ]
        unassigned = np.setdiff1d(unassigned, club)
        if (
            found_clubs
            and compute_t_stats(moments[np.r_[found_clubs[-1], club]].sum(axis=0))
            > -1.65
        ):
            club = np.r_[found_clubs.pop(), club]
        found_clubs.append(club)
    return [set(ranked.index[club]) for club in found_clubs]


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_clubs_match_sequential_reference(spark, request, as_if_large, folder):
    data_dir = request.getfixturevalue(folder)
    filled = (
        run_named_sql("fill_gaps", data_dir).to_pandas().query("2000 <= year <= 2020")
    )
    log_gdp = np.log(
        filled.pivot(index="country_name", columns="year", values="gdp_usd")
    ).dropna()
    expected = find_reference_clubs(log_gdp)
    result_pdf = (
        estimates.convergence_clubs(spark, data_dir)
        .toPandas()
        .set_index("country_name")
    )
    assert [
        set(members.index) for _, members in result_pdf.groupby("club_id")
    ] == expected
    assert set(result_pdf.query("status == 'diverging'").index) == set(
        log_gdp.index
    ).difference(*expected)


def test_recovers_synthetic_clubs(spark):
    rng = random.Random(0)

    def generate_path(level, gap, decay):
        return [math.exp(level + 0.02 * step + gap * decay**step) for step in range(21)]

    series = {
        f"Rich {i}": generate_path(26, rng.uniform(-1, 1), 0.9) for i in range(30)
    }
    series |= {
        f"Poor {i}": generate_path(18, rng.uniform(-1, 1), 0.9) for i in range(20)
    }
    series |= {
        "Giant": generate_path(30, 1, 1.05),
        "Ruin": generate_path(12, -1, 1.05),
        "Young": [None] * 5 + [1] * 16,
    }
    result = to_tuples(
        clubs.find_convergence_clubs(create_totals_df(spark, series), 2000, 2020)
    )
    assert {(name.split()[0], *rest[:3]) for name, *rest in result} == {
        ("Rich", "converging", 1, 30),
        ("Poor", "converging", 2, 20),
        ("Giant", "diverging", None, None),
        ("Ruin", "diverging", None, None),
        ("Young", "incomplete", None, None),
    }


def compute_auc(scores, labels):
    ranks, positives = scores.rank(), labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_risk_rows_labels_and_saved_model(spark, data_dir, tmp_path):
    totals = {
        row[:2]: row[2] for row in to_tuples(run_named_sql("country_totals", data_dir))
    }
    expected = [
        (
            name,
            year,
            totals[name, year + 1] < total if (name, year + 1) in totals else None,
        )
        for name, year, total, _ in to_tuples(run_named_sql("annual_growth", data_dir))
        if year >= 2015
    ]
    result_df = estimates.decline_risk_model(spark, data_dir, str(tmp_path))
    assert_same_rows(result_df.drop("risk"), expected)
    assert result_df.toPandas().risk.between(0, 1).all()

    features_df = decline_risk.build_risk_features(
        inputs.read_country_totals(spark, data_dir, range(2018))
    )
    rescored_df = decline_risk.score_risk(
        features_df, PipelineModel.load(str(tmp_path / "model"))
    )
    full_history_df, truncated_history_df = (
        df.where("year BETWEEN 2015 AND 2017").select("country_name", "year", "risk")
        for df in (result_df, rescored_df)
    )
    assert_same_rows(full_history_df, truncated_history_df)


def test_risk_model_outperforms_naive_baseline(spark, large_sample_dir, tmp_path):
    scored = estimates.decline_risk_model(
        spark, large_sample_dir, str(tmp_path)
    ).toPandas()
    scored = scored.dropna()
    scored = scored.merge(run_named_sql("annual_growth", large_sample_dir).to_pandas())
    labels = scored.fell_next_year.astype(bool)
    model_auc, baseline_auc = (
        compute_auc(scores, labels) for scores in (scored.risk, scored.growth_pct < 0)
    )
    assert model_auc > baseline_auc + 0.03
    reported_auc = pd.read_parquet(tmp_path / "quality").set_index("predictor").auc
    assert dict(reported_auc) == pytest.approx(
        {"model": model_auc, "fell_this_year": baseline_auc}
    )


def test_imputation_fills_all_gaps_and_outperforms_forward_fill(
    spark, data_dir, tmp_path
):
    series, expected, forward_filled = {}, [], {}
    for row in run_named_sql("clean_panel", data_dir).to_pylist():
        if row["continent"] != "Global":
            series.setdefault(row["row_id"], {})[row["year"]] = row["value"]
    for row_id, values_by_year in series.items():
        known_years = [year for year in values_by_year if (row_id + year) % 10]
        for year in (
            set(range(2000, 2021)).difference(known_years) if known_years else ()
        ):
            expected.append((row_id, year, values_by_year.get(year)))
            fill_year = max(
                (y for y in known_years if y < year), default=min(known_years)
            )
            forward_filled[row_id, year] = values_by_year[fill_year]

    result = to_tuples(estimates.impute_missing_gdp(spark, data_dir, str(tmp_path)))
    assert_same_rows([row[:3] for row in result], expected)
    assert all(0 < row[3] < math.inf for row in result)
    holdout = [row for row in result if row[2]]
    model_error = np.mean([abs(math.log(row[3] / row[2])) for row in holdout])
    baseline_error = np.mean(
        [abs(math.log(forward_filled[row[:2]] / row[2])) for row in holdout]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "error")),
        [(len(holdout), model_error, baseline_error)],
    )
    assert len(holdout) < 1000 or model_error < 0.6 * baseline_error


def test_holdout_values_do_not_leak_into_estimates(spark, odd_dir):
    def compute_estimates(wide_df):
        series_df = imputation.mask_holdout_cells(
            clean_series(to_wide_records(wide_df))
        )
        imputed_df = imputation.impute_missing(
            series_df, imputation.fit_growth_model(series_df), range(2000, 2021)
        )
        return sorted(to_tuples(imputed_df.select("row_id", "year", "estimate")))

    wide_df = inputs.read_wide_table(spark, odd_dir)
    perturbed_exprs = (
        (
            f"if((row_id + {name[1:]}) % 10 = 0, '77', {name}) AS {name}"
            if name[0] == "y"
            else name
        )
        for name in wide_df.columns
    )
    assert compute_estimates(wide_df) == compute_estimates(
        wide_df.selectExpr(*perturbed_exprs)
    )


def test_approx_quantiles_are_within_error_bound(spark, data_dir):
    panel = run_named_sql("clean_panel", data_dir).to_pandas()
    groups = {
        key: np.sort(values)
        for key, values in panel.groupby(["continent", "year"]).value
    }
    result = to_tuples(breakdowns.approx_gdp_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in result],
        [(c, int(y), len(v)) for (c, y), v in groups.items()],
    )
    for continent, year, count, *quantiles in result:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            ranks = np.flatnonzero(groups[continent, year] == value) + 1
            assert np.abs(ranks - probability * count).min() <= 0.005 * count + 1


@pytest.mark.parametrize("folder", ["odd_dir", "large_sample_dir"])
def test_approx_country_counts_are_within_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    panel = (
        run_named_sql("clean_panel", data_dir)
        .to_pandas()
        .dropna(subset=["continent", "country_name"])
    )
    panel = panel[panel.continent != "Global"]
    expected = {}
    grains = {
        "continent_year": [],
        "continent": ["year"],
        "year": ["continent"],
        "all": ["continent", "year"],
    }
    for grain, rolled_up_cols in grains.items():
        groups = panel.assign(**dict.fromkeys(rolled_up_cols, "*")).groupby(
            ["continent", "year"]
        )
        for key, names in groups.country_name:
            key_values = (None if value == "*" else value for value in key)
            expected[grain, *key_values] = len(names), names.nunique()
    result = to_tuples(breakdowns.approx_country_counts(spark, data_dir))
    assert len(result) == len(expected)
    for *key, observations, estimate in result:
        row_count, distinct_count = expected[tuple(key)]
        assert observations == row_count and abs(estimate - distinct_count) <= max(
            2, 0.05 * distinct_count
        )
