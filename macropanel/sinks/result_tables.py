"""Read and write the result tables of the eight analyses and their run config."""

from pyspark.sql import DataFrame, SparkSession

from macropanel.results import ANALYSES, Results, get_table_schema
from macropanel.sinks.runs import require_complete_run, write_run
from macropanel.sinks.tables import read_output_table


def result_tables(results: Results) -> dict[str, DataFrame]:
    """Return the eight result tables and the single-row ``config``, keyed by output table name."""
    return {**results.tables, "config": results.config}


def write_results(results: Results, folder: str, file_format: str = "parquet") -> None:
    """Overwrite the run in ``folder`` with the tables from ``result_tables``."""
    write_run(result_tables(results), folder, file_format)


def read_results(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Read the eight result tables written by ``write_results``."""
    require_complete_run(spark, folder)
    return {
        name: read_output_table(
            spark, folder, name, get_table_schema(name), file_format
        )
        for name in ANALYSES
    }
