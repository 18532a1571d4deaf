"""Readers for response and extract files that a download tool wrote to a landing directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.errors import JobError, MissingInputError
from epimart.sources.files import HadoopFolder

# Sort keys added by `read_raw_csv` to recover a file's line order.
LINE_ORDER_COLUMNS = ["block_start", "line_id"]


def _load_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    if not HadoopFolder(spark, directory).exists("."):
        raise MissingInputError(f"no folder {directory}")
    reader = spark.read.format("binaryFile")
    return reader.load(directory, recursiveFileLookup="true", pathGlobFilter=pattern)


def _has_unclosed_quote() -> Column:
    line = F.col("value")
    open_quote_regex = r'"(?:[^"]++|"")*+'
    field_regex = rf'(?:{open_quote_regex}"|(?!"))[^,]*+'
    return line.contains('"') & line.rlike(
        rf"^(?:{field_regex},)*+{open_quote_regex}\z"
    )


def find_latest_csv(spark: SparkSession, directory: str) -> str:
    """Return the most recently modified CSV under `directory`, breaking ties by greatest path."""
    files_df = _load_files(spark, directory, "*.csv")
    latest_path = files_df.agg(
        F.max(F.struct("modificationTime", "path"))["path"]
    ).first()[0]
    if latest_path is None:
        raise MissingInputError(f"no CSV file under {directory}")
    return latest_path


def read_raw_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read one CSV file as string columns named by its header, and add `LINE_ORDER_COLUMNS`.

    Large files are read in parallel splits, so line numbers are unavailable. The block offset and
    a monotonically increasing ID give the line order instead. Splitting requires one record per
    line, so a line with an unclosed quote raises an error. With `multi_line`, quoted values may
    contain newlines and a single task reads the file.
    """
    if (
        not multi_line
        and not spark.read.text(path).filter(_has_unclosed_quote()).isEmpty()
    ):
        raise JobError(
            f"a line of {path} leaves a quote open; read the file as multi-line"
        )
    df = spark.read.csv(path, header=True, escape='"', multiLine=multi_line)
    order_exprs = [F.col("_metadata.file_block_start"), F.monotonically_increasing_id()]
    return df.withColumns(dict(zip(LINE_ORDER_COLUMNS, order_exprs)))


def read_response_files(
    spark: SparkSession, directory: str, pattern: str, id_column: str
) -> DataFrame:
    """Read each file as one response body, using its modification time as `fetched_at`."""
    return _load_files(spark, directory, pattern).select(
        F.xxhash64("path").alias(id_column),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("content").cast("string").alias("body"),
    )
