"""Readers for input tables, each stored as a file or directory at `<data_dir>/<name>.parquet`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epimart.feeds import FEEDS, Feed
from epimart.operators.rows import union_all
from epimart.schemas import DIMENSIONS, TABLE_SCHEMAS, to_ddl
from epimart.sources.files import HadoopFolder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for raw data and schema checks."""
    return spark.read.parquet(table_path(data_dir, name))


def read_if_exists(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read a table with `read_with_inferred_schema`, or return None if it does not exist."""
    table_exists = HadoopFolder(spark, table_path(data_dir, name)).exists(".")
    return read_with_inferred_schema(spark, data_dir, name) if table_exists else None


def read_dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three dimension tables, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in DIMENSIONS}


def read_reports(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Read each feed's typed report table."""
    return {feed: read_table(spark, data_dir, feed.report_table) for feed in FEEDS}


def read_responses(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Read each feed's landed responses."""
    return {feed: read_table(spark, data_dir, feed.landed_table) for feed in FEEDS}


def map_and_union_report_tables(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame, Feed], DataFrame],
) -> DataFrame:
    """Apply `transform` to each feed's typed report table and union the results."""
    return union_all(
        transform(df, feed) for feed, df in read_reports(spark, data_dir).items()
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a streaming file source with its declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    # The file source requires a plain path to be a directory, but a glob may also match a file.
    pattern = table_path(data_dir, "{" + name + "}")
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
