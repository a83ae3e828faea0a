"""Batch and streaming readers for the input tables, stored as ``NAME.parquet`` in a data directory."""

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macropanel.filesystem import is_directory, list_directory, size_in_bytes

WIDE_TABLE = "gdp_wide"
REVISIONS_TABLE = "gdp_revisions"
SETTINGS_TABLE = "job_configs"
DELIVERY_TABLES = {"csv": "csv_files", "json": "json_files"}

DELIVERY_SCHEMA = (
    "file_id bigint, file_path string, received_at timestamp_ntz, body string"
)

# The wide table is omitted because its year columns vary; its schema is inferred from its files.
SCHEMAS = {
    **dict.fromkeys(DELIVERY_TABLES.values(), DELIVERY_SCHEMA),
    SETTINGS_TABLE: "config_id bigint, file_path string, body string",
    REVISIONS_TABLE: (
        "revision_id bigint, country_name string, country_code string, indicator_name string, "
        "indicator_code string, continent string, obs_year int, raw_value string, "
        "published_at timestamp_ntz, received_at timestamp_ntz"
    ),
}

STREAM_BATCH_BYTES = 2**40
LARGE_TASK_BYTES = 6 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which is a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def _has_few_large_row_groups(df: DataFrame, path: str) -> bool:
    spark = df.sparkSession
    half_parallelism = spark.sparkContext.defaultParallelism // 2
    size = (
        size_in_bytes(spark, path)
        if len(list_directory(spark, path)) <= half_parallelism
        else 0
    )
    if size <= LARGE_TASK_BYTES:
        return False
    non_empty_partitions = df.select(spark_partition_id()).distinct().count()
    return (
        non_empty_partitions <= half_parallelism
        and size > non_empty_partitions * LARGE_TASK_BYTES
    )


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with one row per delivered file.

    Row groups are not splittable, and parsing a file costs far more than shuffling it. A table with
    only a few large row groups, typical of single-node writers, is repartitioned across all cores.
    """
    df = spark.read.schema(DELIVERY_SCHEMA).parquet(path)
    if _has_few_large_row_groups(df, path):
        return df.repartition(spark.sparkContext.defaultParallelism, "file_id")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return spark.read.load(table_path(data_dir, name), "parquet", SCHEMAS.get(name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = STREAM_BATCH_BYTES
) -> DataFrame:
    """Stream a table's existing and new files. A backlog is split into multiple micro-batches."""
    path = table_path(data_dir, name)
    if not is_directory(spark, path):
        # The file source requires a directory or a glob, so pass a single file as a glob.
        path = table_path(data_dir, "{" + name + "}")
    # By default Spark ignores a new file whose timestamp is over a week older than the latest file's.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    schema = read_table(spark, data_dir, name).schema
    return spark.readStream.load(path, "parquet", schema, **options)


def union_deliveries(files_by_format: Mapping[str, DataFrame]) -> DataFrame:
    """Union delivered files of several formats, tagging each row with its ``source_format``."""
    tagged_dfs = (
        files.withColumn("source_format", lit(name))
        for name, files in files_by_format.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or model parameters, without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
