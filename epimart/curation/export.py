"""The curate job: export a curated table as sorted CSV with a preview and a summary report."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from epimart.curation.clean import curate
from epimart.feeds import FEEDS, Feed
from epimart.functions.dates import WeekCalendar
from epimart.ingest import landing
from epimart.ingest.extracts import Selection
from epimart.lake import Lake
from epimart.quality.profiles import profile_dataset
from epimart.session import run_concurrently
from epimart.sources.archive import Snapshot
from epimart.sources.csv_files import read_typed_csv
from epimart.sources.scratch import materialized

log = logging.getLogger(__name__)

PREVIEW_ROWS = 100


@dataclass(frozen=True)
class CurationReport:
    """Curation summary for one snapshot. Dropped rows were invalid, superseded or filtered out."""

    dataset: str
    path: str
    rows_dropped: int
    rows_kept: int
    states: int
    first_date: date | None
    last_date: date | None

    def __str__(self) -> str:
        return (
            f"{self.dataset}: kept {self.rows_kept} rows, dropped {self.rows_dropped}; "
            f"{self.states} states, {self.first_date} to {self.last_date}; in {self.path}"
        )


def sort_for_export(curated: DataFrame, feed: Feed) -> DataFrame:
    """Sort by state and date. Range partitioning preserves the order across part files."""
    return curated.orderBy(*feed.grain)


def write_csv(curated: DataFrame, feed: Feed, lake: Lake) -> str:
    """Overwrite the feed's curated CSV and return the output directory."""
    return lake.curated(feed).replace(sort_for_export(curated, feed))


def write_preview(curated: DataFrame, feed: Feed, lake: Lake) -> str:
    """Overwrite the feed's preview with the first rows in export order; return its directory."""
    return lake.preview(feed).replace(
        sort_for_export(curated, feed).limit(PREVIEW_ROWS)
    )


def load_samples(lake: Lake, samples_dir: str | None = None) -> None:
    """Replace the curated datasets with sample data, for demos without access to the feeds.

    Reads `<dataset>*.csv` from `samples_dir` if given, otherwise the lake's existing previews.
    """

    def read_sample(feed: Feed) -> DataFrame:
        if samples_dir is None:
            return lake.preview(feed).read()
        pattern = f"{samples_dir}/{feed.dataset}*.csv"
        return read_typed_csv(lake.spark, pattern, feed.columns, line_end=None)

    samples = {feed: read_sample(feed) for feed in FEEDS}
    for feed, sample in samples.items():
        write_csv(sample, feed, lake)
        write_preview(sample, feed, lake)


def curate_raw(
    raw: DataFrame,
    feed: Feed,
    lake: Lake,
    order_by: Sequence[str] = ("row_id",),
    calendar: WeekCalendar = WeekCalendar.ISO,
    selection: Selection = Selection(),
) -> CurationReport:
    """Curate the rows of one snapshot and overwrite the feed's CSV and preview."""
    return _publish(
        curate(raw, feed, order_by, calendar=calendar), feed, lake, selection, raw.count
    )


def curate_archived(
    lake: Lake,
    feed: Feed,
    snapshot: Snapshot,
    calendar: WeekCalendar = WeekCalendar.ISO,
    selection: Selection = Selection(),
) -> CurationReport:
    """Curate an archived snapshot and overwrite the feed's CSV and preview."""

    def count_raw_rows() -> int:
        accepted = landing.read_accepted_responses(lake, feed, [snapshot])
        return accepted.agg(F.sum("row_count")).first()[0] or 0

    raw = landing.read_archived_rows(lake, feed, [snapshot])
    curated = curate(raw, feed, feed.landing_order, calendar=calendar)
    return _publish(curated, feed, lake, selection, count_raw_rows)


def export_curated(
    curated: DataFrame, feed: Feed, lake: Lake, selection: Selection
) -> Row:
    """Overwrite the feed's CSV and preview with the selected rows and return their profile.

    All three outputs share one materialized copy of the typed rows to avoid re-reading the CSV.
    """
    with materialized(selection.apply(curated, feed)) as selected:
        profile, *_ = run_concurrently(
            lake.spark,
            profile_dataset(selected, feed).first,
            lambda: write_csv(selected, feed, lake),
            lambda: write_preview(selected, feed, lake),
        )
    return profile


def _publish(
    curated: DataFrame,
    feed: Feed,
    lake: Lake,
    selection: Selection,
    count_raw_rows: Callable[[], int],
) -> CurationReport:
    raw_count, profile = run_concurrently(
        lake.spark,
        count_raw_rows,
        lambda: export_curated(curated, feed, lake, selection),
    )
    report = CurationReport(
        dataset=feed.dataset,
        path=lake.curated(feed).path(),
        rows_dropped=raw_count - profile.row_count,
        rows_kept=profile.row_count,
        states=profile.states,
        first_date=profile.first_date,
        last_date=profile.last_date,
    )
    log.info("%s", report)
    return report
