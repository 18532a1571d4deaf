"""Shared readers that load query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from epimart.curation.clean import deduplicate_reports
from epimart.curation.revisions import curate_snapshots
from epimart.feeds import Feed
from epimart.ingest.snapshots import get_latest_snapshot
from epimart.sources.tables import read_with_inferred_schema, read_table


def read_current_reports(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the feed's typed reports, deduplicated to the latest per state and date."""
    return deduplicate_reports(read_table(spark, data_dir, feed.report_table), feed)


def read_latest_snapshot(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the raw rows of the feed's latest CSV snapshot."""
    raw = read_with_inferred_schema(spark, data_dir, feed.raw_table)
    return get_latest_snapshot(raw, read_table(spark, data_dir, "raw_snapshots"), feed)


def read_curated_snapshots(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all of the feed's CSV snapshots and curate each one independently."""
    raw = read_with_inferred_schema(spark, data_dir, feed.raw_table)
    return curate_snapshots(raw, read_table(spark, data_dir, "raw_snapshots"), feed)
