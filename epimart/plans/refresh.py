"""Pipeline that curates a run's landed responses and optionally loads them into the warehouse."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import KW_ONLY, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epimart.curation.export import curate_archived
from epimart.errors import CheckFailedError, MissingInputError
from epimart.feeds import FEEDS, Feed
from epimart.functions.dates import WeekCalendar
from epimart.ingest import landing
from epimart.ingest.extracts import Selection
from epimart.lake import Lake
from epimart.quality.reports import raise_on_violations
from epimart.quality.smoke import smoke_test_views
from epimart.quality.validation import validate_files
from epimart.session import map_concurrently
from epimart.sources.archive import ROWS, Snapshot
from epimart.sources.tables import read_responses, read_table
from epimart.warehouse.catalog import Warehouse
from epimart.warehouse.load import load_extracts
from epimart.warehouse.staging import require_rows

log = logging.getLogger(__name__)


def get_latest_run_date(spark: SparkSession, data_dir: str) -> date:
    """Return the latest date on which either feed was fetched, or today if there is none."""
    return max(
        landing.list_run_dates(read_responses(spark, data_dir).values()),
        default=date.today(),
    )


@dataclass(frozen=True)
class PipelineSpec:
    """Shared configuration and post-curation stages for pipelines from `data_dir` into a lake.

    Execution errors always raise. An empty feed or a failed check raises only if `strict`;
    otherwise it is logged and the run continues with the available data.
    """

    lake: Lake
    data_dir: str
    _: KW_ONLY
    calendar: WeekCalendar = WeekCalendar.ISO
    selection: Selection = Selection()
    strict: bool = True

    def load(self, warehouse: Warehouse) -> None:
        """Load the curated CSVs, checking for empty feeds before writing to the warehouse."""

        def read_curated(feed: Feed) -> DataFrame:
            curated_df = self.lake.curated(feed).read()
            with self._findings():
                require_rows(curated_df, feed)
            return curated_df

        load_extracts(warehouse, map_concurrently(self.lake.spark, FEEDS, read_curated))

    def validate(self) -> None:
        """Validate the curated CSVs."""
        with self._findings():
            raise_on_violations(validate_files(self.lake))

    def smoke_test(self, warehouse: Warehouse) -> None:
        """Validate the curated CSVs and check that both views are non-empty."""
        with self._findings():
            raise_on_violations(validate_files(self.lake), smoke_test_views(warehouse))

    @contextmanager
    def _findings(self) -> Iterator[None]:
        try:
            yield
        except (CheckFailedError, MissingInputError) as exc:
            if self.strict:
                raise
            log.warning("%s", exc)


@dataclass(frozen=True)
class RefreshPipeline(PipelineSpec):
    """Pipeline for one run date's landed responses, runnable end to end or stage by stage."""

    run_date: date

    def to_files(self) -> None:
        """Ingest and curate both feeds, then validate the files."""
        self._ingest_and_curate()
        self.validate()

    def to_warehouse(self, warehouse: Warehouse) -> None:
        """Ingest and curate both feeds, load the warehouse, then run the smoke test."""
        self._ingest_and_curate()
        self.load(warehouse)
        self.smoke_test(warehouse)

    def ingest(self, feed: Feed, timestamp: str) -> Snapshot:
        """Archive the feed's responses for this run as one snapshot."""
        responses_df = read_table(self.lake.spark, self.data_dir, feed.landed_table)
        landing.ingest(
            landing.filter_by_run_date(responses_df, self.run_date),
            feed,
            self.lake,
            timestamp,
        )
        snapshot = Snapshot(self.run_date, timestamp)
        with self._findings():
            if not self.lake.archive(feed).holds(snapshot, ROWS):
                raise MissingInputError(
                    f"no '{feed.code}' response of {self.run_date} is usable"
                )
        return snapshot

    def curate(self, snapshots: Mapping[Feed, Snapshot]) -> None:
        """Overwrite the curated CSVs and previews from archived snapshots."""

        def curate_feed(feed: Feed) -> None:
            curate_archived(
                self.lake, feed, snapshots[feed], self.calendar, self.selection
            )

        map_concurrently(self.lake.spark, snapshots, curate_feed)

    def _ingest_and_curate(self) -> None:
        timestamp = landing.new_snapshot_timestamp()
        self.curate(
            map_concurrently(
                self.lake.spark, FEEDS, lambda feed: self.ingest(feed, timestamp)
            )
        )
