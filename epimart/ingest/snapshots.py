"""Raw snapshots stored as tables: a file manifest and each feed's raw rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epimart.errors import MissingInputError
from epimart.feeds import Feed
from epimart.lake import Lake
from epimart.operators.rows import with_optional_columns

# Files can be rewritten later, so neither the id nor the run date identifies the latest one.
_RECENCY_COLUMNS = ("modified_at", "file_path")


def list_csv_snapshots(manifest_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's completed CSV files with a `recency` rank, where 1 is the latest."""
    recency_window = Window.partitionBy("feed").orderBy(*map(F.desc, _RECENCY_COLUMNS))
    return _filter_completed_files(manifest_df, feed).withColumn(
        "recency", F.row_number().over(recency_window)
    )


def get_latest_snapshot_ids(
    manifest_df: DataFrame, feed: Feed, count: int
) -> list[int]:
    """Return the ids of the feed's `count` latest CSV files, newest first.

    Filtering on these ids as literals lets Parquet predicate pushdown skip the other snapshots.
    """
    latest_rows = (
        _filter_completed_files(manifest_df, feed)
        .orderBy(*map(F.desc, _RECENCY_COLUMNS))
        .take(count)
    )
    return [row.snapshot_id for row in latest_rows]


def get_latest_snapshot(
    raw_df: DataFrame, manifest_df: DataFrame, feed: Feed
) -> DataFrame:
    """Return the raw rows of the feed's latest CSV file. Raise `MissingInputError` if there is none."""
    snapshot_ids = get_latest_snapshot_ids(manifest_df, feed, 1)
    if not snapshot_ids:
        raise MissingInputError(f"feed '{feed.code}' has no CSV snapshot")
    return raw_df.filter(F.col("snapshot_id") == snapshot_ids[0])


def archive_snapshots(
    raw_df: DataFrame, manifest_df: DataFrame, feed: Feed, lake: Lake
) -> DataFrame:
    """Incrementally archive the feed's CSV files by snapshot id, then read all of them back.

    `row_id` is written with the rows so that line order can be restored after a parallel write.
    """
    archive = lake.archive(feed)
    existing_ids = [
        int(snapshot.stamp)
        for snapshot in archive.snapshots()
        if _is_snapshot_id(snapshot.stamp)
    ]
    pending_df = _filter_completed_files(manifest_df, feed).filter(
        ~F.col("snapshot_id").isin(existing_ids)
    )
    column_types = dict(raw_df.drop("snapshot_id").dtypes)
    archive.add(
        raw_df.join(pending_df.select("snapshot_id", "run_date"), "snapshot_id").select(
            *column_types, "run_date", F.col("snapshot_id").alias("snapshot")
        )
    )
    archived_snapshots = [
        snapshot for snapshot in archive.snapshots() if _is_snapshot_id(snapshot.stamp)
    ]
    return archive.rows(archived_snapshots, column_types).withColumn(
        "snapshot_id", F.col("snapshot").cast("bigint")
    )


def read_archive(lake: Lake, feed: Feed) -> DataFrame:
    """Read all raw rows written by `archive_snapshots`, parsing each file with its own header."""
    archive = lake.archive(feed)
    raw_df = archive.rows_by_header(
        snapshot for snapshot in archive.snapshots() if _is_snapshot_id(snapshot.stamp)
    )
    id_columns = {"row_id": F.col("row_id"), "snapshot_id": F.col("snapshot")}
    conformed_df = with_optional_columns(raw_df, ["row_id", *feed.raw_columns])
    return conformed_df.withColumns(
        {name: col.cast("bigint") for name, col in id_columns.items()}
    )


def compute_control_totals(
    archived_df: DataFrame, manifest_df: DataFrame, feed: Feed
) -> DataFrame:
    """Compute control totals per CSV file, including empty files, to verify archive integrity."""
    totals_df = archived_df.groupBy("snapshot_id").agg(
        F.count("*").alias("row_count"),
        F.sum(F.length(feed.raw_state)).alias("code_chars"),
        F.max("row_id").alias("last_row_id"),
    )
    return (
        list_csv_snapshots(manifest_df, feed)
        .join(totals_df, "snapshot_id", "left")
        .fillna(0, ["row_count", "code_chars"])
        .select(
            "snapshot_id",
            "feed",
            "run_date",
            *totals_df.columns[1:],
            (F.col("recency") == 1).alias("is_newest"),
        )
    )


def _filter_completed_files(manifest_df: DataFrame, feed: Feed) -> DataFrame:
    return manifest_df.filter(
        (F.col("feed") == feed.code) & F.col("file_path").endswith(".csv")
    )


def _is_snapshot_id(snapshot_name: str) -> bool:
    return snapshot_name.removeprefix("-").isdigit()
