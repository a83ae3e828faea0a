"""Queries that fit models and run simulations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from macropanel.filesystem import publish
from macropanel.models import (
    clubs,
    clusters,
    confidence,
    decline_risk,
    imputation,
    peers,
    trends,
    year_effects,
)
from macropanel.models.vectors import build_growth_paths
from macropanel.operators.time_series import fill_gaps
from macropanel.queries import inputs
from macropanel.settings import DEFAULTS, Settings
from macropanel.sinks.tables import stored_copy, write_table
from macropanel.workspace import cache_scope, new_scratch_path, run_concurrently


def _load_growth_paths(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return build_growth_paths(
        inputs.read_country_totals(spark, data_dir, settings.years), *settings.end_years
    )


def trend_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each country's GDP into trend and cyclical components."""
    return trends.decompose_trend_cycle(
        fill_gaps(inputs.read_country_totals(spark, data_dir))
    )


def trend_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each country's constant-growth trend past the end year, alongside the actuals."""
    years = range(settings.start_year, settings.end_year + trends.FORECAST_YEARS + 1)
    return trends.trend_forecast(
        inputs.read_country_totals(spark, data_dir, years), *settings.end_years
    )


def country_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a yearly GDP index that controls for changes in country coverage."""
    return year_effects.country_year_effects(
        inputs.read_country_totals(spark, data_dir)
    )


def convergence_clubs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each country to a convergence club over the year range, or mark it as divergent."""
    return clubs.find_convergence_clubs(
        fill_gaps(inputs.read_country_totals(spark, data_dir)), *settings.end_years
    )


def fastest_continent_confidence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each continent's probability of growing fastest by resampling countries."""
    panel = inputs.panel(spark, data_dir, settings.end_years)
    return confidence.fastest_continent_confidence(panel, *settings.end_years)


def similar_economies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the five nearest neighbours by growth history for each country covering the range."""
    return peers.find_similar_economies(_load_growth_paths(spark, data_dir, settings))


def growth_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster countries by growth history, and write cluster sizes and mean paths to a table."""
    output_dir = output_dir or new_scratch_path(spark, "growth_clusters")
    clustering = clusters.growth_clusters(_load_growth_paths(spark, data_dir, settings))
    write_table(clustering.profiles, output_dir, "cluster_profiles")
    return clustering.assignments


def decline_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the risk of decline after each holdout year, and save the model and holdout metrics."""
    output_dir = output_dir or new_scratch_path(spark, "decline_risk_model")
    with cache_scope() as cache:
        features = cache(
            decline_risk.build_risk_features(
                inputs.read_country_totals(spark, data_dir)
            )
        )
        model = decline_risk.train_risk_model(features)
        holdout_df = features.filter(col("year") > decline_risk.LAST_TRAINING_YEAR)
        save_scores = partial(
            stored_copy,
            decline_risk.score_risk(holdout_df, model),
            output_dir,
            "scores",
        )
        save_model = partial(publish, spark, output_dir, "model", model.save)
        scores, _ = run_concurrently(spark, [save_scores, save_model])
    write_table(decline_risk.evaluate_risk_scores(scores), output_dir, "quality")
    return scores.drop("fell_this_year")


def impute_missing_gdp(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Impute missing and holdout cells in the year range, and write error metrics to a table."""
    output_dir = output_dir or new_scratch_path(spark, "impute_missing_gdp")
    series = imputation.mask_holdout_cells(inputs.read_series(spark, data_dir))
    model = imputation.fit_growth_model(series)
    imputed_df = imputation.impute_missing(series, model, settings.years)
    estimates_df = stored_copy(imputed_df, output_dir, "estimates")
    write_table(imputation.compute_imputation_error(estimates_df), output_dir, "error")
    return estimates_df.drop("carried_value")
