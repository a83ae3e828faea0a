"""Execute many runs from a table of settings files, with shared scans and resumable progress.

Runs execute in batches. Each batch is a single Spark plan keyed by ``config_id``: each file is
parsed once and each source aggregated once, regardless of how many runs read it. Batches are
committed atomically, so a restart executes only the pending runs.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    create_map,
    desc,
    explode,
    lit,
    when,
)

from macropanel.operators.decline import summarise_country_declines
from macropanel.operators.joins import lookup_join
from macropanel.operators.ordering import last_row_per_group, with_hot_key_blocks
from macropanel.operators.series import (
    clean_series,
    explode_series,
    trim_series_to_tails,
)
from macropanel.plans.analyses import (
    UNUSED_COLUMNS,
    build_analysis_tables,
    sum_by_continent_year,
)
from macropanel.results import ANALYSES, COLUMN_TYPES, STACKED_SCHEMA, union_tables
from macropanel.settings import DEFAULTS, SETTINGS_SCHEMA, Settings
from macropanel.sinks.batches import AtomicBatchStore
from macropanel.sinks.tables import read_output_table, write_table
from macropanel.sources import deliveries
from macropanel.sources.settings_files import (
    STATUS_VALID,
    resolve_settings,
    to_settings,
)
from macropanel.sources.tables import create_small_df
from macropanel.workspace import Materializer, cache_scope, checkpoint

RUNS_PER_BATCH = 64

SETTINGS_FILES_SCHEMA = (
    f"config_id bigint, file_path string, status string, {SETTINGS_SCHEMA}"
)
RUNS_SCHEMA = f"config_id bigint, outcome string, {SETTINGS_SCHEMA}"


def _literal_lookup(mapping: Mapping[int, object], key_column: str) -> Column:
    """Look up each row's key in a small mapping embedded in the plan as a map literal."""
    return create_map(*(lit(x) for entry in mapping.items() for x in entry))[
        col(key_column)
    ]


def _matches_source(source_format: str, source_path: str) -> Column:
    return (col("source_format") == source_format) & deliveries.is_under_path(
        source_path
    )


def _sort_small_tables_in_one_partition(
    tables: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Sort the small tables (ten rows, or one per year or continent, per run) in one partition.

    A distributed sort would compute each table a second time to sample range partition bounds.
    ``avg_continent`` is left unchanged because it is sorted by means that are not in its output.
    """
    sort_keys_by_table = {
        "top_10": ["rank"],
        "bottom_10": ["rank"],
        "global_trend": ["year"],
        "fastest": [desc("growth_rate_pct"), "continent"],
        "contribution": [desc("contribution_pct"), "continent"],
    }
    sorted_tables = {
        name: tables[name].repartition(1).orderBy("config_id", *sort_keys)
        for name, sort_keys in sort_keys_by_table.items()
    }
    return {**tables, **sorted_tables}


class RunBatch:
    """A batch of runs that share one plan. Each distinct source is identified by ``source_no``."""

    def __init__(self, runs: Mapping[int, Settings]) -> None:
        self.runs = runs
        self.readers: dict[tuple[str, str], list[int]] = {}
        for config_id, run in runs.items():
            self.readers.setdefault((run.input_format, run.data_source), []).append(
                config_id
            )

    def own_files(self, files: DataFrame) -> DataFrame:
        """Filter to the files read by any run. The filter is pushed down to each format's scan."""
        return files.filter(
            reduce(or_, (_matches_source(*source) for source in self.readers))
        )

    def sources_of_file(self) -> Column:
        """Return the ``source_no`` of each source containing a file. Source paths may be nested."""
        matches = (
            when(_matches_source(*source), source_no)
            for source_no, source in enumerate(self.readers)
        )
        return array_compact(array(*matches))

    def log(self, parsed: DataFrame) -> DataFrame:
        """Return each run's settings and outcome, given the parsed files of each ``source_no``."""
        sources = parsed.groupBy("source_no").agg(
            bool_or(col("status") == deliveries.STATUS_ACCEPTED)
        )
        outcomes = {
            source_no: "done" if any_accepted else "no_accepted_file"
            for source_no, any_accepted in sources.collect()
        }
        rows = (
            {
                "config_id": config_id,
                "outcome": outcomes.get(source_no, "missing_source"),
            }
            | vars(self.runs[config_id])
            for source_no, config_ids in enumerate(self.readers.values())
            for config_id in config_ids
        )
        return create_small_df(parsed.sparkSession, rows, RUNS_SCHEMA)

    def results(self, series: DataFrame, share: Materializer) -> DataFrame:
        """Union the analyses of all runs, given the cleaned series of each ``source_no``."""
        config_ids = _literal_lookup(
            dict(enumerate(self.readers.values())), "source_no"
        )

        def explode_by_run(df: DataFrame) -> DataFrame:
            return df.withColumn("config_id", explode(config_ids))

        setting_columns = {
            name: _literal_lookup(
                {key: getattr(run, name) for key, run in self.runs.items()}, "config_id"
            )
            for name in (
                "continent",
                "start_year",
                "end_year",
                "top_n_year",
                "decline_years",
            )
        }
        max_decline_years = max(run.decline_years for run in self.runs.values())
        declines = summarise_country_declines(
            trim_series_to_tails(series), max_decline_years, by=["source_no"]
        ).drop("tail")
        min_decline_years = {
            source_no: min(self.runs[key].decline_years for key in keys)
            for source_no, keys in enumerate(self.readers.values())
        }
        declining = declines.filter(
            col("trailing_declines") >= _literal_lookup(min_decline_years, "source_no")
        )
        tables = build_analysis_tables(
            panel=explode_series(explode_by_run(with_hot_key_blocks(series))),
            sums=explode_by_run(
                share(sum_by_continent_year(explode_series(series), by=["source_no"]))
            ),
            endings=explode_by_run(share(declining)),
            settings=SimpleNamespace(**setting_columns),
            by=["config_id"],
            share=share,
        )
        return union_tables(
            _sort_small_tables_in_one_partition(tables), by=["config_id"]
        )


class ConfiguredRunStore:
    """An output directory for many runs, keyed by ``config_id``.

    A run is complete once it has succeeded with its current settings. A run that had no readable
    input, or whose settings have changed, is rerun by the next call. Only its latest attempt is
    returned.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.waves = AtomicBatchStore(spark, folder)

    def run(
        self, configs: DataFrame, files: DataFrame, runs_per_wave: int = RUNS_PER_BATCH
    ) -> None:
        """Validate all settings files, then execute every valid run that is still pending.

        Args:
            configs: ``config_id``, ``file_path`` and ``body`` of each settings file.
            files: The input files with their ``source_format``. A run reads the files in its
                format whose path is at or under its ``data_source``.
            runs_per_wave: The batch size: the number of runs that share one plan and one commit.
        """
        write_table(resolve_settings(configs), self.folder, "settings_files")
        valid_configs = self.settings_files().filter(col("status") == STATUS_VALID)
        is_processed = (col("outcome") == "done") | (
            col("batch") >= self.waves.next_batch()
        )
        while True:
            processed = self._latest_attempts().filter(is_processed)
            pending = valid_configs.join(
                processed, ["config_id", *vars(DEFAULTS)], "left_anti"
            )
            sorted_pending = pending.orderBy("input_format", "data_source", "config_id")
            batch_rows = sorted_pending.take(runs_per_wave)
            if batch_rows:
                self._run_wave(
                    RunBatch({row.config_id: to_settings(row) for row in batch_rows}),
                    files,
                )
            if len(batch_rows) < runs_per_wave:
                return

    def _run_wave(self, batch: RunBatch, files: DataFrame) -> None:
        source_numbers = batch.sources_of_file()
        parsed = deliveries.parse_mixed_files(batch.own_files(files))
        with cache_scope() as persist:
            cleaned = persist(clean_series(parsed).drop(*UNUSED_COLUMNS))
            per_source = cleaned.withColumn("source_no", explode(source_numbers))
            series = deliveries.accepted_records(per_source).drop("source_format")
            tables = {
                "runs": batch.log(per_source),
                "results": batch.results(series, checkpoint),
                "rejected_files": deliveries.rejected_files(cleaned),
            }
            partition_columns = {
                "results": ["config_id", "analysis"],
                "runs": ["config_id"],
            }
            self.waves.commit(self.waves.next_batch(), tables, partition_columns)

    def _latest_attempts(self) -> DataFrame:
        return last_row_per_group(
            self.waves.read("runs", RUNS_SCHEMA), ["config_id"], ["batch"]
        )

    def settings_files(self) -> DataFrame:
        """Return each settings file from the last ``run`` call with its status, even if invalid."""
        return read_output_table(
            self.spark, self.folder, "settings_files", SETTINGS_FILES_SCHEMA
        )

    def runs(self) -> DataFrame:
        """Return the finished runs with their settings and outcome.

        The outcome is ``done``, ``no_accepted_file`` or ``missing_source``.
        """
        return self._latest_attempts().drop("batch")

    def results(self) -> DataFrame:
        """Return the unioned analyses of all finished runs."""
        stored = self.waves.read("results", f"config_id bigint, {STACKED_SCHEMA}")
        latest_batches = self._latest_attempts().select("config_id", "batch")
        current = lookup_join(
            stored, latest_batches, latest_batches.columns, "left_semi"
        )
        return current.select("config_id", "analysis", *COLUMN_TYPES)

    def tables(self, config_id: int) -> dict[str, DataFrame]:
        """Return the eight tables of one run. Each table scans only its own partition."""
        run_results = self.results().filter(col("config_id") == config_id)
        return {
            name: run_results.filter(col("analysis") == name).select(*columns)
            for name, columns in ANALYSES.items()
        }
