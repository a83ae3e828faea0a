"""Logistic regression on a country's recent history to predict a GDP decline next year.

All features are low-cardinality categoricals, so any number of rows aggregates to exact counts of a
few thousand feature combinations. Training with those counts as weights is equivalent to training
on every row, and takes a single pass over the data.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from macropanel.operators.time_series import (
    annual_growth,
    country_year_window,
    adjacent_year_value,
)
from macropanel.workspace import checkpoint

LAST_TRAINING_YEAR = 2014
REGULARISATION = 1e-3

# Upper bounds of the growth rate bands, in percent. The highest band is unbounded.
GROWTH_BANDS = (-20.0, -6.0, -3.0, -1.0, 0.0, 1.0, 2.5, 4.0, 6.0, 9.0, 20.0)
EARLIER_GROWTH_BANDS = (-3.0, 0.0, 3.0, 6.0)
MEAN_GROWTH_BANDS = (0.0, 2.0, 3.0, 4.0, 5.5)
RECENT_YEARS = 5

FEATURES = ("growth_band", "earlier_band", "recent_falls", "mean_band")


def _bucketize(rate: Column, upper_bounds: tuple[float, ...]) -> Column:
    return sum((rate > bound).cast("int") for bound in upper_bounds)


def _as_categorical(value: Column, name: str, num_categories: int) -> Column:
    """Attach nominal metadata so the encoder accepts categories not seen during training."""
    return value.alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": num_categories}}
    )


def build_risk_features(totals_df: DataFrame) -> DataFrame:
    """Build ``FEATURES`` and the ``fell_next_year`` label for each row of ``annual_growth``.

    Features use only the row's year and earlier years. Zero growth gets its own band because it
    indicates low-precision values that rarely change.
    """
    rate = col("growth_pct")
    zero_growth_band = len(GROWTH_BANDS) + 1
    unknown_band = len(EARLIER_GROWTH_BANDS) + 1
    growth_band = when(rate == 0, zero_growth_band).otherwise(
        _bucketize(rate, GROWTH_BANDS)
    )
    earlier_band = coalesce(
        _bucketize(col("earlier"), EARLIER_GROWTH_BANDS), lit(unknown_band)
    )
    clipped_rate = greatest(lit(GROWTH_BANDS[0]), least(lit(GROWTH_BANDS[-1]), rate))
    window_cols = {
        "fell_next_year": adjacent_year_value("gdp_usd", 1) < col("gdp_usd"),
        "earlier": adjacent_year_value("growth_pct", -1),
        "falls": count_if(rate < 0).over(
            country_year_window().rangeBetween(1 - RECENT_YEARS, 0)
        ),
        "mean": avg(clipped_rate).over(country_year_window()),
    }
    return (
        annual_growth(totals_df)
        .withColumns(window_cols)
        .select(
            "country_name",
            "year",
            "fell_next_year",
            (rate < 0).alias("fell_this_year"),
            _as_categorical(growth_band, "growth_band", zero_growth_band + 1),
            _as_categorical(earlier_band, "earlier_band", unknown_band + 1),
            _as_categorical(col("falls").cast("int"), "recent_falls", RECENT_YEARS + 1),
            _as_categorical(
                _bucketize(col("mean"), MEAN_GROWTH_BANDS),
                "mean_band",
                len(MEAN_GROWTH_BANDS) + 1,
            ),
        )
    )


def train_risk_model(
    features_df: DataFrame, last_year: int = LAST_TRAINING_YEAR
) -> PipelineModel:
    """Fit one pooled model on the labelled ``build_risk_features`` rows up to ``last_year``."""
    labelled_df = features_df.filter(
        (col("year") <= last_year) & isnotnull("fell_next_year")
    )
    label = col("fell_next_year").cast("int").alias("label")
    # Add one pseudo-observation per class so the fit is defined for single-class or empty input.
    prior_df = features_df.sparkSession.range(2).selectExpr(
        *("0" for _ in FEATURES), "int(id)", "1L"
    )
    counts_df = labelled_df.groupBy(*FEATURES, label).count().union(prior_df)

    encoded_cols = [f"{name}_flags" for name in FEATURES]
    stages = [
        OneHotEncoder(
            inputCols=list(FEATURES), outputCols=encoded_cols, dropLast=False
        ),
        VectorAssembler(inputCols=encoded_cols, outputCol="features"),
        LogisticRegression(weightCol="count", regParam=REGULARISATION, tol=1e-4),
    ]
    # The aggregated data is small, so sort it in one partition to get reproducible coefficients.
    return Pipeline(stages=stages).fit(
        checkpoint(counts_df.repartition(1).sortWithinPartitions(*FEATURES, "label"))
    )


def score_risk(features_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Score ``build_risk_features`` rows, replacing the features with the probability ``risk``."""
    return model.transform(features_df).select(
        *(name for name in features_df.columns if name not in FEATURES),
        vector_to_array(col("probability"))[1].alias("risk"),
    )


def evaluate_risk_scores(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC and Brier score on labelled rows for the model and a naive baseline.

    The baseline predicts a decline after every decline. Scores have few distinct values, so the AUC
    is computed exactly, with ties counting as half.
    """
    score = col("score")
    positives = col("falls")
    negatives = col("others")
    scores = create_map(
        lit("model"),
        "risk",
        lit("fell_this_year"),
        col("fell_this_year").cast("double"),
    )
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("predictor").orderBy(score))
        - negatives / 2
    )
    squared_error = positives * (1 - score) ** 2 + negatives * score**2
    return (
        scored_df.filter(isnotnull("fell_next_year"))
        .select("fell_next_year", explode(scores).alias("predictor", "score"))
        .groupBy("predictor", score)
        .agg(
            count_if("fell_next_year").alias("falls"),
            count_if(~col("fell_next_year")).alias("others"),
        )
        .withColumn("ranked_right", positives * negatives_below)
        .groupBy("predictor")
        .agg(
            F.sum(positives + negatives).alias("labelled_rows"),
            try_divide(
                F.sum("ranked_right"), 1.0 * F.sum(positives) * F.sum(negatives)
            ).alias("auc"),
            (F.sum(squared_error) / F.sum(positives + negatives)).alias("brier_score"),
        )
    )
