"""Ingestion queries over the tables in a data directory. All writes go to a scratch lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.feeds import FEEDS, FLU, HOSPITAL, Feed
from epimart.functions.numbers import parse_number
from epimart.ingest import extracts, landing, snapshots
from epimart.lake import Lake
from epimart.operators.rows import union_all
from epimart.quality.profiles import profile_entry_fields
from epimart.schemas import RAW_CONFIRMED, RAW_ICU, RAW_SUSPECTED
from epimart.session import map_concurrently
from epimart.sources.tables import read_with_inferred_schema, read_table


def ingest_cdc_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the weekly feed's JSON responses and return the entries of the accepted ones."""
    numeric_columns = [FLU.raw_period, *FLU.raw_measures]
    return _ingest_and_read_back(spark, data_dir, FLU).select(
        "payload_id",
        "entry_no",
        "run_date",
        "region",
        *(parse_number(F.col(name)).alias(name) for name in numeric_columns),
    )


def archive_entry_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the weekly entries with all their fields and profile the fields present in each run."""
    return profile_entry_fields(_ingest_and_read_back(spark, data_dir, FLU))


def ingest_hhs_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the daily feed's CSV downloads and return the records of the accepted ones as strings."""
    column_renames = {
        "date": "date_text",
        "inpatient_beds": "beds_text",
        "inpatient_beds_used": "used_text",
        RAW_ICU: "icu_text",
        RAW_CONFIRMED: "confirmed_text",
        RAW_SUSPECTED: "suspected_text",
    }
    return (
        _ingest_and_read_back(spark, data_dir, HOSPITAL)
        .select("download_id", "record_no", "run_date", *HOSPITAL.raw_columns)
        .withColumnsRenamed(column_renames)
    )


def archive_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every raw extract by run date, compute control totals and flag each feed's latest."""
    lake = Lake.trial(spark, "archive")
    manifest_df = read_table(spark, data_dir, "raw_snapshots")

    def archive_feed(feed: Feed) -> DataFrame:
        raw_df = read_with_inferred_schema(spark, data_dir, feed.raw_table)
        archived_df = snapshots.archive_snapshots(raw_df, manifest_df, feed, lake)
        return snapshots.compute_control_totals(archived_df, manifest_df, feed)

    return union_all(map_concurrently(spark, FEEDS, archive_feed).values())


def filter_regions_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw weekly rows for the default regions and epiweek range."""
    raw_df = read_with_inferred_schema(spark, data_dir, FLU.raw_table)
    return extracts.select_regions_and_weeks(raw_df).select(
        "row_id", "snapshot_id", *FLU.raw_columns
    )


def newest_hospital_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw hospital rows, up to the feed's default row limit."""
    return extracts.select_latest_rows(
        read_with_inferred_schema(spark, data_dir, HOSPITAL.raw_table)
    ).select(
        "row_id",
        "snapshot_id",
        "report_date",
        "state",
        "inpatient_beds",
        "inpatient_beds_used",
    )


def _ingest_and_read_back(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = Lake.trial(spark, "ingest")
    responses_df = read_table(spark, data_dir, feed.landed_table)
    new_snapshots = landing.ingest(
        responses_df, feed, lake, landing.new_snapshot_timestamp()
    )
    return landing.read_archived_rows(lake, feed, new_snapshots)
