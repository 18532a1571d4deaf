"""The ingest job: validate a feed's landed responses and archive them with their raw rows."""

import logging
from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.feeds import FLU, HOSPITAL, Feed
from epimart.ingest import verdicts
from epimart.ingest.downloads import accepted_records, download_records, judge_downloads
from epimart.ingest.envelopes import accepted_entries, judge_payloads, payload_entries
from epimart.lake import Lake
from epimart.operators.rows import all_of, union_all
from epimart.schemas import TABLE_SCHEMAS, ColumnTypes
from epimart.sources.archive import ACCEPTED, REJECTED, Snapshot

log = logging.getLogger(__name__)

_RESPONSE_VALIDATORS = {FLU: judge_payloads, HOSPITAL: judge_downloads}
_EXTRACTORS = {FLU: payload_entries, HOSPITAL: download_records}
_ACCEPTED_ROW_READERS = {FLU: accepted_entries, HOSPITAL: accepted_records}


def validated_response_columns(feed: Feed) -> ColumnTypes:
    """Return the output schema of `validate_responses`."""
    validation_columns = {"verdict": "string", "message": "string", "row_count": "int"}
    return {**TABLE_SCHEMAS[feed.landed_table], **validation_columns}


def landing_order_columns(feed: Feed) -> ColumnTypes:
    """Return the names and types of the columns that order landed rows."""
    return dict(zip(feed.landing_order, ("timestamp_ntz", "bigint", "int")))


def validate_responses(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Validate responses, adding `verdict`, `message` and `row_count`."""
    return _RESPONSE_VALIDATORS[feed](responses_df).select(
        *validated_response_columns(feed)
    )


def extract_raw_rows(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Extract the raw rows of the accepted responses, including their landing order columns."""
    return _EXTRACTORS[feed](responses_df)


def extract_accepted_rows(accepted_df: DataFrame, feed: Feed) -> DataFrame:
    """Like `extract_raw_rows`, but for already accepted responses, so it skips validation and the shuffle."""
    return _ACCEPTED_ROW_READERS[feed](accepted_df)


def list_run_dates(response_dfs: Iterable[DataFrame]) -> list[date]:
    """Return the distinct fetch dates in ascending order. Each date's responses form one run."""
    dates_df = union_all(
        df.select(F.to_date("fetched_at").alias("day")) for df in response_dfs
    )
    return sorted(row.day for row in dates_df.distinct().collect())


def filter_by_run_date(responses_df: DataFrame, run_date: date) -> DataFrame:
    """Filter a file-backed table of responses to a single run.

    Parquet predicate pushdown does not support `timestamp_ntz`, so a plain filter would read every
    response body. A first pass over `fetched_at` alone finds the min and max file name and
    modification time for the run, which are then used to prune all files outside those ranges.
    """
    run_df = responses_df.filter(F.to_date("fetched_at") == run_date)
    metadata_cols = [
        F.col("_metadata.file_name"),
        F.unix_micros("_metadata.file_modification_time"),
    ]
    ranges = run_df.agg(
        *(F.array(F.min(col), F.max(col)) for col in metadata_cols)
    ).first()
    return run_df.filter(
        all_of(col.between(*bounds) for col, bounds in zip(metadata_cols, ranges))
    )


def new_snapshot_timestamp() -> str:
    """Return the current UTC time as a snapshot timestamp that sorts chronologically."""
    return datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S_%f")


def ingest(
    responses_df: DataFrame, feed: Feed, lake: Lake, snapshot_timestamp: str
) -> list[Snapshot]:
    """Archive responses as one snapshot per run date, and return the snapshots that were added.

    A snapshot contains the full accepted bodies, their rows as CSV, and each rejected response with
    its verdict and message. Idempotent: rerunning with the same timestamp adds nothing.
    """
    partition_cols = {
        "run_date": F.to_date("fetched_at"),
        "snapshot": F.lit(snapshot_timestamp),
    }
    status_partition = F.when(F.col("verdict") == verdicts.OK, ACCEPTED).otherwise(
        REJECTED
    )
    archive = lake.archive(feed)
    snapshots = archive.add_responses(
        validate_responses(responses_df, feed).withColumns(
            {**partition_cols, "part": status_partition}
        ),
        lambda accepted_df: extract_accepted_rows(accepted_df, feed).withColumns(
            partition_cols
        ),
    )
    for snapshot in snapshots:
        snapshot_dir = archive.folder / snapshot.folder
        log.info("archived %s", snapshot_dir)
        if archive.holds(snapshot, REJECTED):
            log.warning(
                "rejected responses are listed in %s/part=%s", snapshot_dir, REJECTED
            )
    return snapshots


def read_archived_rows(
    lake: Lake, feed: Feed, snapshots: Iterable[Snapshot]
) -> DataFrame:
    """Read the raw rows of ingested snapshots from their CSV files."""
    string_columns = dict.fromkeys([*feed.raw_columns, *feed.raw_extras], "string")
    return lake.archive(feed).rows(
        snapshots, {**landing_order_columns(feed), **string_columns}
    )


def read_accepted_responses(
    lake: Lake, feed: Feed, snapshots: Iterable[Snapshot]
) -> DataFrame:
    """Read the accepted responses of ingested snapshots, including their bodies for replay."""
    return lake.archive(feed).responses(
        snapshots, ACCEPTED, validated_response_columns(feed)
    )


def read_rejected_responses(
    lake: Lake, feed: Feed, snapshots: Iterable[Snapshot]
) -> DataFrame:
    """Read the rejected responses of ingested snapshots, with their validation results."""
    return lake.archive(feed).responses(
        snapshots, REJECTED, validated_response_columns(feed)
    )
