"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from epimart.errors import MissingInputError
from epimart.sources.files import HadoopFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can access."""
    return f"{_get_checkpoint_dir(spark)}/epimart/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(table: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    A reused DataFrame is then computed only once and survives executor loss, and Spark has
    accurate size statistics when it chooses a join strategy.
    """
    return _read_materialized(table, new_scratch_path(table.sparkSession, prefix))


@contextmanager
def materialized(table: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exit so that micro-batches do not leak them."""
    folder = HadoopFolder(
        table.sparkSession, f"{_get_checkpoint_dir(table.sparkSession)}/epimart"
    )
    with folder.workbench() as temp_dir:
        yield _read_materialized(table, folder / f"{temp_dir}/rows")


def _read_materialized(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise MissingInputError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="epimart-"))
    return sc.getCheckpointDir()
