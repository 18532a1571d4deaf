"""Parquet upserts that rewrite only the affected partitions."""

from collections import deque
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.operators.latest import keep_latest
from epimart.schemas import ColumnTypes, to_ddl
from epimart.sources.files import HadoopFolder, to_sql_path_literal
from epimart.sources.scratch import materialized
from epimart.sources.versions import VersionedDataset

PERIOD_SETTING = "spark.epimart.partitionDays"

PARTITION_COLUMN = "part"

# Retain superseded files for this many further commits so that in-flight readers can finish.
GRACE_CHANGES = 20

_MAX_BUCKETS = 512


def period_partition_expr(spark: SparkSession, day: str) -> str:
    """Return a partition expression for date ranges of `PERIOD_SETTING` days (default 28)."""
    return f"floor(unix_date({day}) / {int(spark.conf.get(PERIOD_SETTING, '28'))})"


def hash_partition_expr(spark: SparkSession, column: str) -> str:
    """Return a hash partition expression for tables whose keys include no date.

    Uses one bucket per shuffle partition, up to `_MAX_BUCKETS`.
    """
    num_buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_BUCKETS)
    return f"pmod(hash({column}), {num_buckets})"


def write_partitions(
    df: DataFrame, root: HadoopFolder, name: str, order: Sequence[str] = ()
) -> dict[int, str]:
    """Write `df` to a new subdirectory by `PARTITION_COLUMN` and return each partition's path."""
    rebalanced_df = df.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
        PARTITION_COLUMN, *order
    )
    rebalanced_df.write.partitionBy(PARTITION_COLUMN).parquet(root / name)
    return {
        int(part_dir.rpartition("=")[2]): part_dir
        for part_dir in root.matching(f"{name}/{PARTITION_COLUMN}=*")
    }


def sync_catalog_partitions(
    spark: SparkSession,
    table: str,
    paths: Mapping[int, str],
    before: Mapping[int, str] | None,
) -> None:
    """Add, relocate and drop an external table's catalog partitions to match `paths`.

    `before` holds the currently registered partitions. If None, they are listed from the catalog.
    """
    if before is None:
        partition_rows = spark.sql(f"SHOW PARTITIONS {table}").collect()
        before = {int(row[0].rpartition("=")[2]): "" for row in partition_rows}
    specs = {
        part: f"PARTITION ({PARTITION_COLUMN} = {part})" for part in {*paths, *before}
    }
    if to_add := paths.keys() - before.keys():
        clauses = (
            f"{specs[part]} LOCATION {to_sql_path_literal(paths[part])}"
            for part in to_add
        )
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(clauses)}")
    for part in paths.keys() & before.keys():
        if paths[part] != before[part]:
            spark.sql(
                f"ALTER TABLE {table} {specs[part]} SET LOCATION {to_sql_path_literal(paths[part])}"
            )
    if to_drop := before.keys() - paths.keys():
        spark.sql(
            f"ALTER TABLE {table} DROP {', '.join(specs[part] for part in to_drop)}"
        )


class WrittenFolderTracker:
    """Tracks the directories a long-running writer creates and deletes them once superseded.

    Directories from earlier runs are never deleted.
    """

    def __init__(self, root: HadoopFolder):
        self._root = root
        self._in_use: set[str] = set()
        self._replaced: deque[set[str]] = deque()

    def add(self, written_dirs: Iterable[str]) -> None:
        """Register directories that this writer has just created."""
        self._in_use.update(written_dirs)

    def keep_only(self, current_dirs: Iterable[str]) -> None:
        """Record a commit. Directories it superseded are deleted `GRACE_CHANGES` commits later."""
        self._replaced.append(self._in_use.difference(current_dirs))
        self._in_use -= self._replaced[-1]
        if len(self._replaced) > GRACE_CHANGES:
            for expired_dir in self._replaced.popleft():
                self._root.discard(expired_dir)


class PartitionedTable:
    """A versioned Parquet table partitioned by an integer-valued SQL expression.

    Each write puts the affected partitions in a new version, whose commit metadata maps every
    partition to its current directory. All partitions therefore switch atomically, which dynamic
    partition overwrite does not guarantee. The partition expression is fixed by the first write.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: ColumnTypes, partitioning: str
    ):
        self.spark = spark
        self.columns = columns
        self._versions = VersionedDataset(spark, path)
        self.partitioning = self._note().get("partitioning", partitioning)
        self._own_folders = WrittenFolderTracker(self._versions.folder)

    def partitions(self) -> dict[int, str]:
        """Return the current directory of each partition."""
        part_dirs = self._note().get("partitions", {})
        return {
            int(part): self._versions.folder / part_dir
            for part, part_dir in part_dirs.items()
        }

    def progress(self) -> dict:
        """Return the progress metadata of the last commit, such as the input consumed so far."""
        return self._note().get("progress", {})

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to `partitions` without listing the others."""
        paths = [
            path
            for part, path in self.partitions().items()
            if partitions is None or part in partitions
        ]
        return self.spark.read.schema(to_ddl(self.columns)).parquet(*paths)

    def replace(
        self, rows: DataFrame, partitions: Collection[int], progress: dict | None = None
    ) -> set[int]:
        """Overwrite `partitions` and every partition present in `rows`, and return all of them."""
        existing = self._note().get("partitions", {})
        retained = {
            int(part): part_dir
            for part, part_dir in existing.items()
            if int(part) not in partitions
        }
        output_df = rows.select(*self.columns, self._label())
        with self._versions.new() as version:
            written = write_partitions(output_df, self._versions.folder, version.name)
            version.note.update(
                partitioning=self.partitioning,
                partitions=retained | written,
                progress=progress or {},
            )
        self._own_folders.add(written.values())
        self._own_folders.keep_only((retained | written).values())
        return {*partitions, *written}

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        progress: dict | None = None,
    ) -> set[int]:
        """Rewrite the partitions affected by `changes_df` and return them.

        `merge_fn` takes the union of their existing rows and the changes, and returns the new rows.
        """
        changes_df = changes_df.select(*self.columns)
        if not self.partitions():
            return self.replace(merge_fn(changes_df), (), progress)
        with materialized(changes_df) as changes_df:
            affected = self.partitions_of(changes_df)
            return self.replace(
                merge_fn(self.read(affected).unionByName(changes_df)),
                affected,
                progress,
            )

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> set[int]:
        """Upsert `changes_df`, keeping the latest row per key by `order`. Idempotent on replay."""
        return self.merge(changes_df, lambda df: keep_latest(df, keys, order))

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Collect the distinct partitions of `rows`, bounded by the date range or bucket count."""
        return {
            row[PARTITION_COLUMN]
            for row in rows.select(self._label()).distinct().collect()
        }

    def _note(self) -> dict:
        current_version = self._versions.current()
        return current_version.note if current_version else {}

    def _label(self) -> Column:
        return F.expr(self.partitioning).alias(PARTITION_COLUMN)
