"""The raw archive, which stores each feed extract unmodified in its own snapshot directory.

    <archive>/feed=cdc/run_date=2025-05-10/snapshot=<stamp>/part=rows/      raw rows, CSV
                                                            part=accepted/  complete responses
                                                            part=rejected/  failed responses

Snapshots are written to a staging directory, published with a single rename and then immutable.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from epimart.errors import MissingInputError
from epimart.operators.rows import union_all
from epimart.schemas import ColumnTypes, to_ddl
from epimart.session import map_concurrently
from epimart.sources.csv_files import csv_reader, csv_writer
from epimart.sources.files import HadoopFolder

ROWS = "rows"
ACCEPTED = "accepted"
REJECTED = "rejected"

_PARTITION_COLUMNS = {"run_date": "date", "snapshot": "string", "part": "string"}
_SNAPSHOT_PATTERN = "run_date=*/snapshot=*"


@dataclass(frozen=True, order=True)
class Snapshot:
    """Identifies an archived extract. `stamp` consists of letters, digits, `_` and `-`."""

    run_date: date
    stamp: str

    @property
    def folder(self) -> str:
        """The snapshot directory, relative to the feed's archive root."""
        return f"run_date={self.run_date}/snapshot={self.stamp}"

    @classmethod
    def at(cls, path: str) -> "Snapshot":
        """Parse a snapshot from the partition values in an archive path."""
        partition_values = dict(
            segment.split("=", 1) for segment in path.split("/") if "=" in segment
        )
        return cls(
            date.fromisoformat(partition_values["run_date"]),
            partition_values["snapshot"],
        )


class SnapshotArchive:
    """Reads and writes the archived snapshots of one feed."""

    def __init__(self, spark: SparkSession, path: str, feed_code: str):
        self.spark = spark
        self.folder = HadoopFolder(spark, f"{path}/feed={feed_code}")

    def snapshots(self) -> list[Snapshot]:
        """List all snapshots, sorted by run date and then stamp."""
        return [Snapshot.at(path) for path in self.folder.matching(_SNAPSHOT_PATTERN)]

    def holds(self, snapshot: Snapshot, part: str) -> bool:
        """Return whether a snapshot contains the given part (`ROWS`, `ACCEPTED` or `REJECTED`)."""
        return self.folder.exists(f"{snapshot.folder}/part={part}")

    def newest(self) -> Snapshot:
        """Return the latest snapshot that contains rows."""
        for snapshot in reversed(self.snapshots()):
            if self.holds(snapshot, ROWS):
                return snapshot
        raise MissingInputError(f"no snapshot with rows under {self.folder.path}")

    def add(self, df: DataFrame) -> list[Snapshot]:
        """Archive any number of snapshots in one pass and return the newly added ones.

        `run_date` and `snapshot` identify each row's snapshot. Existing snapshots are skipped.
        """
        with self.folder.workbench() as staging_dir:
            self._write_rows(df, staging_dir)
            return self._move_in(staging_dir)

    def add_responses(
        self, responses_df: DataFrame, extract_rows: Callable[[DataFrame], DataFrame]
    ) -> list[Snapshot]:
        """Like `add`, but for responses whose `part` column marks them as accepted or rejected.

        The responses are written first and `extract_rows` runs on the stored accepted ones, so
        no response body is validated or shuffled twice.
        """
        with self.folder.workbench() as staging_dir:
            path = self.folder / f"{staging_dir}/parquet"
            responses_df.write.partitionBy(*_PARTITION_COLUMNS).parquet(path)
            staged_df = self.spark.read.schema(responses_df.schema).parquet(path)
            self._write_rows(
                extract_rows(staged_df.filter(F.col("part") == ACCEPTED)), staging_dir
            )
            for part_dir in self.folder.matching(
                f"{staging_dir}/parquet/{_SNAPSHOT_PATTERN}/part=*"
            ):
                self.folder.move(part_dir, part_dir.replace("/parquet/", "/csv/", 1))
            return self._move_in(staging_dir)

    def rows_by_header(self, snapshots: Iterable[Snapshot]) -> DataFrame:
        """Read snapshots as strings and union them by header name; missing columns are null."""

        def read_header(snapshot: Snapshot) -> tuple[str, ...]:
            path = self.folder / f"{snapshot.folder}/part={ROWS}"
            return tuple(csv_reader(self.spark).load(path).columns)

        non_empty_snapshots = (
            snapshot for snapshot in snapshots if self.holds(snapshot, ROWS)
        )
        by_header = {(): []}
        for snapshot, header in map_concurrently(
            self.spark, non_empty_snapshots, read_header
        ).items():
            by_header.setdefault(header, []).append(snapshot)
        return union_all(
            self.rows(by_header[header], dict.fromkeys(header, "string"))
            for header in by_header
        )

    def rows(self, snapshots: Iterable[Snapshot], columns: ColumnTypes) -> DataFrame:
        """Read raw rows with `run_date` and `snapshot`, scanning only the given snapshots."""
        return self._read(
            csv_reader(self.spark, {**columns, **_PARTITION_COLUMNS}), snapshots, ROWS
        )

    def responses(
        self, snapshots: Iterable[Snapshot], part: str, columns: ColumnTypes
    ) -> DataFrame:
        """Read the accepted or rejected responses of the given snapshots."""
        reader = self.spark.read.format("parquet").schema(
            to_ddl({**columns, **_PARTITION_COLUMNS})
        )
        return self._read(reader, snapshots, part)

    def _write_rows(self, df: DataFrame, staging_dir: str) -> None:
        writer = csv_writer(df.withColumn("part", F.lit(ROWS)))
        writer.partitionBy(*_PARTITION_COLUMNS).save(self.folder / f"{staging_dir}/csv")

    def _move_in(self, staging_dir: str) -> list[Snapshot]:
        staged = map(
            Snapshot.at, self.folder.matching(f"{staging_dir}/csv/{_SNAPSHOT_PATTERN}")
        )
        new_snapshots = [
            snapshot for snapshot in staged if not self.folder.exists(snapshot.folder)
        ]
        for snapshot in new_snapshots:
            self.folder.move(f"{staging_dir}/csv/{snapshot.folder}", snapshot.folder)
        return new_snapshots

    def _read(
        self, reader: DataFrameReader, snapshots: Iterable[Snapshot], part: str
    ) -> DataFrame:
        paths = [
            self.folder / f"{snapshot.folder}/part={part}"
            for snapshot in snapshots
            if self.holds(snapshot, part)
        ]
        if paths:
            reader = reader.option("basePath", self.folder.path)
        return reader.load(paths).drop("part")
