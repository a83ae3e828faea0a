"""The main job: read a settings file and CSV or JSON input, then write the analyses."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from macropanel.operators.series import clean_series
from macropanel.plans.analyses import UNUSED_COLUMNS, analyse_series
from macropanel.results import Results
from macropanel.settings import Settings
from macropanel.sinks.charts import chart_tables
from macropanel.sinks.report import report_tables
from macropanel.sinks.result_tables import result_tables
from macropanel.sinks.runs import QUARANTINE_TABLE, write_run
from macropanel.sinks.tables import validate_format, write_table
from macropanel.sources import deliveries
from macropanel.sources.files import READERS
from macropanel.sources.settings_files import load_settings
from macropanel.workspace import cache_scope, checkpoint, run_concurrently

OutputBuilder = Callable[[Results], dict[str, DataFrame]]

PRESENTATION_BUILDERS: dict[str, OutputBuilder] = {
    "console": report_tables,
    "graphics": chart_tables,
}
FAILED_RUN = "failed_run"


def presentation_tables(results: Results) -> dict[str, DataFrame]:
    """Build the report or chart tables, depending on the ``output`` setting."""
    return PRESENTATION_BUILDERS[results.settings.output_kind](results)


ALL_OUTPUT_BUILDERS = (result_tables, presentation_tables)


def _materialize_summaries(results: Results) -> Results:
    """Checkpoint the seven tables reused by reports and charts: all except ``growth_rate``."""
    summaries = {
        name: df for name, df in results.tables.items() if name != "growth_rate"
    }
    spark = results.latest_growth.sparkSession
    checkpointed = run_concurrently(
        spark, (partial(checkpoint, df) for df in summaries.values())
    )
    return replace(
        results, tables={**results.tables, **dict(zip(summaries, checkpointed))}
    )


def publish_analyses(
    parsed: DataFrame,
    settings: Settings,
    output_dir: str,
    *,
    products: Sequence[OutputBuilder] = ALL_OUTPUT_BUILDERS,
    file_format: str = "parquet",
) -> None:
    """Clean and analyse parsed files, and overwrite the run in ``output_dir`` with the results.

    Each file is parsed once. Rejected files are quarantined in ``rejected_files`` with their reason
    and excluded from the analyses. If no file is accepted, the last successful results are
    preserved and the rejected files are written to the ``failed_run`` directory.

    Raises:
        MissingSourceError: If there are no input files.
        UnreadableSourceError: If no file is accepted.
    """
    with cache_scope() as persist:
        cleaned = persist(clean_series(parsed).drop(*UNUSED_COLUMNS))
        rejected = deliveries.rejected_files(cleaned)
        if cleaned.filter(col("status") == deliveries.STATUS_ACCEPTED).isEmpty():
            if rejected.isEmpty():
                raise deliveries.MissingSourceError(settings.data_source)
            write_table(
                rejected, f"{output_dir}/{FAILED_RUN}", QUARANTINE_TABLE, file_format
            )
            raise deliveries.UnreadableSourceError(settings.data_source)

        series = deliveries.accepted_records(cleaned).drop("source_format")
        results = analyse_series(series, settings, checkpoint)
        if len(products) > 1:
            results = _materialize_summaries(results)
        tables = {
            name: df for builder in products for name, df in builder(results).items()
        }
        write_run(tables | {QUARANTINE_TABLE: rejected}, output_dir, file_format)


def run_job(
    spark: SparkSession,
    settings_path: str,
    output_dir: str,
    *,
    products: Sequence[OutputBuilder] = ALL_OUTPUT_BUILDERS,
    file_format: str = "parquet",
) -> Settings:
    """Read the source configured in a settings file and pass it to ``publish_analyses``.

    Args:
        spark: The Spark session.
        settings_path: Path to a JSON settings file; see ``sources.settings_files``.
        output_dir: The directory to write the tables to.
        products: Builders for the output tables. By default, the job writes the eight analysis
            tables, ``config``, and the report or charts.
        file_format: ``parquet``, ``csv`` or ``json``.

    Returns:
        The resolved settings.

    Raises:
        FileNotFoundError: If the settings file is missing, or its source contains no files.
        ValueError: If the settings or the file format are invalid, or no file is accepted.
    """
    validate_format(file_format)
    settings = load_settings(spark, settings_path)
    parsed = READERS[settings.input_format](spark, settings.data_source)
    publish_analyses(
        parsed, settings, output_dir, products=products, file_format=file_format
    )
    return settings
