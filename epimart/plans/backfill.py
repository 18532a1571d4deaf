"""Backfill of the curated files and the warehouse from every snapshot in the raw archive.

A daily load contains only the latest extract. This pipeline recovers the periods that have since
dropped out of the extracts, taking each from the latest snapshot that contains it.
"""

from dataclasses import dataclass

from epimart.curation.export import export_curated
from epimart.curation.revisions import get_latest_records
from epimart.feeds import FEEDS, Feed
from epimart.ingest import snapshots
from epimart.plans.refresh import PipelineSpec
from epimart.session import map_concurrently
from epimart.sources.tables import read_with_inferred_schema, read_table
from epimart.warehouse.catalog import Warehouse


@dataclass(frozen=True)
class BackfillPipeline(PipelineSpec):
    """Pipeline that builds both analytics views from the raw snapshots in a data directory."""

    def to_warehouse(self, warehouse: Warehouse) -> None:
        """Archive and curate both feeds, load the warehouse, then run the smoke test."""
        map_concurrently(self.lake.spark, FEEDS, self._archive_and_curate)
        self.load(warehouse)
        self.smoke_test(warehouse)

    def _archive_and_curate(self, feed: Feed) -> None:
        manifest_df = read_table(self.lake.spark, self.data_dir, "raw_snapshots")
        raw_df = read_with_inferred_schema(
            self.lake.spark, self.data_dir, feed.raw_table
        )
        snapshots.archive_snapshots(raw_df, manifest_df, feed, self.lake)
        archived_df = snapshots.read_archive(self.lake, feed)
        latest_df = get_latest_records(archived_df, manifest_df, feed, self.calendar)
        export_curated(latest_df.select(*feed.columns), feed, self.lake, self.selection)
