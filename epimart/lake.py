"""Directory layout of the data lake.

raw/         unmodified source extracts
curated/     cleaned datasets, as sorted CSV
previews/    the first rows of each curated dataset
quarantine/  raw rows rejected during curation
audits/      counts of rows kept and dropped by curation, per snapshot
recovered/   snapshots reprocessed with additional date formats
history/     all hospital snapshots merged
warehouse/   the star schema
runs/        the run log of the daily refresh
streams/     tables and checkpoints of the streaming jobs
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from epimart.feeds import Feed
from epimart.sources.archive import SnapshotArchive
from epimart.sources.csv_files import CsvDataset
from epimart.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class Lake:
    """A data lake under `root`, which must be accessible from every executor."""

    spark: SparkSession
    root: str

    @classmethod
    def trial(cls, spark: SparkSession, label: str) -> "Lake":
        """Create an empty scratch lake, for running a job without modifying production data."""
        return cls(spark, new_scratch_path(spark, label))

    def __truediv__(self, name: str) -> str:
        return f"{self.root}/{name}"

    def archive(self, feed: Feed) -> SnapshotArchive:
        """Return the feed's raw snapshot archive."""
        return SnapshotArchive(self.spark, self / "raw", feed.code)

    def curated(self, feed: Feed) -> CsvDataset:
        """Return the feed's curated CSV dataset."""
        return CsvDataset(self.spark, self / f"curated/{feed.dataset}", feed.columns)

    def preview(self, feed: Feed) -> CsvDataset:
        """Return the preview dataset, which holds the first rows of the feed's curated CSV."""
        return CsvDataset(self.spark, self / f"previews/{feed.dataset}", feed.columns)
