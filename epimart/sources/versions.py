"""Atomic dataset replacement using versioned directories.

An in-place overwrite deletes the old rows before the new ones exist. Instead, each replacement is
written to a new numbered directory, and a commit file written last makes it the current version.
Readers ignore uncommitted directories left by failed jobs. Assumes a single writer per dataset.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from epimart.sources.files import HadoopFolder

_VERSION_PATTERN = "v" + "[0-9]" * 8
_COMMIT_FILE = "_COMMIT.json"


@dataclass
class Version:
    """A dataset version's directory and its commit metadata (`note`)."""

    name: str
    path: str
    note: dict = field(default_factory=dict)


class VersionedDataset:
    """Manages the numbered versions of the dataset at `path`. Old versions are retained."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = HadoopFolder(spark, path)
        self._taken: list[str] = []
        self._looking = Lock()

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        self._look_for_newer()
        for name in reversed(self._taken):
            commit_file = f"{name}/{_COMMIT_FILE}"
            if self.folder.exists(commit_file):
                return Version(
                    name, self.folder / name, self.folder.read_note(commit_file)
                )
        return None

    def begin(self) -> Version:
        """Return the next version without creating its directory."""
        self._look_for_newer()
        return Version(self._next_name(), self.folder / self._next_name())

    def commit(self, version: Version) -> None:
        """Write the version's commit file, making it the current version."""
        self.folder.write_note(f"{version.name}/{_COMMIT_FILE}", version.note)

    @contextmanager
    def new(self) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block succeeds."""
        version = self.begin()
        yield version
        self.commit(version)

    def _next_name(self) -> str:
        return f"v{int(self._taken[-1][1:]) + 1 if self._taken else 1:08d}"

    def _look_for_newer(self) -> None:
        # Streaming adds a version per micro-batch, so list the directory only once and then probe
        # for newer versions.
        with self._looking:
            self._taken = self._taken or self.folder.matching(_VERSION_PATTERN)
            while self._taken and self.folder.exists(self._next_name()):
                self._taken.append(self._next_name())


def replace_parquet(df: DataFrame, path: str) -> DataFrame:
    """Commit `df` as the current version of the Parquet dataset at `path`, and read it back."""
    spark = df.sparkSession
    with VersionedDataset(spark, path).new() as version:
        df.write.parquet(version.path)
    return spark.read.schema(df.schema).parquet(version.path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append `df` to a Parquet directory, adding no files if it is empty.

    Files are written to a staging directory and then moved into place. Spark's append mode would
    also commit leftover task output from a killed job, and would add a file even for zero rows.
    """
    spark = df.sparkSession
    folder = HadoopFolder(spark, path)
    with folder.workbench() as staging_dir:
        df.write.parquet(folder / f"{staging_dir}/rows")
        if (
            not spark.read.schema(df.schema)
            .parquet(folder / f"{staging_dir}/rows")
            .isEmpty()
        ):
            for staged_file in folder.matching(f"{staging_dir}/rows/*.parquet"):
                folder.move(staged_file, staged_file.rpartition("/")[2])
