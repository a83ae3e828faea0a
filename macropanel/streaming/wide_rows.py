"""Streaming analyses that update incrementally as rows of the wide table arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, inline

from macropanel.operators.cleaning import clean, to_wide_records
from macropanel.operators.decline import (
    filter_declining_countries,
    collect_country_tails,
    summarise_tails,
)
from macropanel.operators.filters import exclude_aggregates, drop_null_keys
from macropanel.operators.ordering import top_n_per_group
from macropanel.operators.rankings import RANKING_LENGTH
from macropanel.operators.series import clean_series, trim_series_to_tails
from macropanel.settings import DEFAULTS, Settings
from macropanel.sinks.batches import KeyedTable
from macropanel.streaming.job import StreamJob, SummaryJob
from macropanel.workspace import cache_scope


class GlobalTrendStream(SummaryJob):
    """Maintain yearly totals for the configured range. The state holds one row per year."""

    schema = "year int, observations bigint, total_gdp_usd double"

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder)
        self.years = settings.years

    def plan(self, stream: DataFrame) -> DataFrame:
        return (
            exclude_aggregates(clean(stream, self.years))
            .groupBy("year")
            .agg(
                count("*").alias("observations"), F.sum("value").alias("total_gdp_usd")
            )
        )


class TopCountriesStream(SummaryJob):
    """Maintain each continent's top N countries by GDP in the ranking year.

    Spark keeps each country's sum in state and emits those that changed. Sums never decrease, so
    only the previous top N and the updated countries need to be ranked again.
    """

    output_mode = "update"
    schema = "continent string, rank int, country_name string, gdp_usd double"

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder)
        self.year = settings.top_n_year

    def plan(self, stream: DataFrame) -> DataFrame:
        return (
            drop_null_keys(clean(stream, [self.year]), "continent", "country_name")
            .groupBy("continent", "country_name")
            .agg(F.sum("value").alias("gdp_usd"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates = (
            self.result()
            .drop("rank")
            .unionByName(batch_df)
            .groupBy("continent", "country_name")
            .agg(F.max("gdp_usd").alias("gdp_usd"))
        )
        sort_order = [desc("gdp_usd"), "country_name"]
        super().store(
            top_n_per_group(candidates, ["continent"], sort_order, RANKING_LENGTH),
            batch_id,
        )


class DeclineWatchStream(StreamJob):
    """Track countries in consistent decline, allowing rows to arrive out of order.

    The stored table holds each country's latest observations and its count of trailing declines.
    Each batch upserts the affected countries, which can add them to or remove them from the result.
    """

    schema = (
        "country_name string, continent string, year int, value double, trailing_declines bigint, "
        "tail array<struct<year int, row_id bigint, value double, continent string>>"
    )

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder)
        self.steps = settings.decline_years
        self.countries = KeyedTable(self.output, ["country_name"], self.schema)

    def plan(self, stream: DataFrame) -> DataFrame:
        tails = trim_series_to_tails(clean_series(to_wide_records(stream)))
        return tails.select("row_id", "country_name", "continent", "year", "value")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cache_scope() as cache:
            new_tails = cache(collect_country_tails(batch_df, self.steps))
            stored_tails = self.countries.lookup(new_tails).select(*new_tails.columns)
            observations = new_tails.union(stored_tails).select(
                "country_name", inline("tail")
            )
            self.countries.update(
                batch_id,
                summarise_tails(collect_country_tails(observations, self.steps)),
            )

    def result(self) -> DataFrame:
        return filter_declining_countries(self.countries.current(), self.steps)
