"""Curation queries over the tables in a data directory. Any writes go to a scratch lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.curation import audit, export, history, recovery, revisions
from epimart.curation.clean import curate
from epimart.curation.inputs import (
    read_current_reports,
    read_latest_snapshot,
    read_curated_snapshots,
)
from epimart.feeds import FEEDS, FLU, HOSPITAL, Feed
from epimart.functions.dates import WeekCalendar, week_ending
from epimart.lake import Lake
from epimart.operators.ranking import top_k
from epimart.operators.rows import union_all
from epimart.session import map_concurrently
from epimart.sources.tables import read_with_inferred_schema, read_table

BACKTEST_DAY = date(2026, 4, 10)
US_DATE_LAYOUT = "MM/DD/YYYY"


def curate_flu_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the latest flu snapshot to one row per state and week, and export it."""
    return _curate_and_read_back(spark, data_dir, FLU)


def curate_hospital_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the latest hospital snapshot to one row per state and day, and export it."""
    return _curate_and_read_back(spark, data_dir, HOSPITAL)


def curate_flu_weekly_mmwr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the flu feed on its native MMWR (Sunday-Saturday) calendar, adding the ISO offset."""
    curated = curate(
        read_latest_snapshot(spark, data_dir, FLU), FLU, calendar=WeekCalendar.MMWR
    )
    iso_saturday = week_ending(F.col("epiweek"), WeekCalendar.ISO)
    return curated.withColumn("iso_shift_days", F.datediff("week_ending", iso_saturday))


def curated_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current hospital reports as sorted CSV and read them back with their schema."""
    lake = Lake.trial(spark, "export")
    # Exclude empty state codes, which most CSV readers would interpret as null.
    export.write_csv(
        read_current_reports(spark, data_dir, HOSPITAL).filter("state != ''"),
        HOSPITAL,
        lake,
    )
    return lake.curated(HOSPITAL).read()


def preview_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first sorted rows of both datasets as previews and return them."""
    lake = Lake.trial(spark, "previews")

    def build_preview(feed: Feed) -> DataFrame:
        export.write_preview(read_current_reports(spark, data_dir, feed), feed, lake)
        preview = lake.preview(feed).read()
        return top_k(preview, export.PREVIEW_ROWS, *feed.grain, place="row_no").select(
            F.lit(feed.dataset).alias("dataset"),
            "row_no",
            "state",
            F.col(feed.date).alias("full_date"),
            F.col(feed.headline).alias("pct"),
        )

    return union_all(map_concurrently(spark, FEEDS, build_preview).values())


def curation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each snapshot's kept, superseded and invalid rows, and quarantine the invalid ones."""
    lake = Lake.trial(spark, "audit")

    def audit_feed(feed: Feed) -> DataFrame:
        return audit.audit_snapshots(
            read_with_inferred_schema(spark, data_dir, feed.raw_table), feed, lake
        )

    return union_all(map_concurrently(spark, FEEDS, audit_feed).values())


def recover_dropped_hospital_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover hospital rows with MM/DD/YYYY dates and return the outcome of each non-ISO row."""
    raw = read_with_inferred_schema(spark, data_dir, HOSPITAL.raw_table)
    return recovery.recover_dates(raw, Lake.trial(spark, "recovery"), [US_DATE_LAYOUT])


def hospital_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added, removed or revised between the two latest hospital snapshots."""
    raw = read_with_inferred_schema(spark, data_dir, HOSPITAL.raw_table)
    return revisions.diff_latest_snapshots(
        raw, read_table(spark, data_dir, "raw_snapshots")
    )


def hospital_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all hospital snapshots into a history table that retains aged-out dates."""
    lake = Lake.trial(spark, "history")
    raw = read_with_inferred_schema(spark, data_dir, HOSPITAL.raw_table)
    history.merge_snapshots(raw, read_table(spark, data_dir, "raw_snapshots"), lake)
    return history.history_table(lake).read()


def flu_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published version of each weekly flu record with its validity interval."""
    return revisions.build_revision_history(
        read_curated_snapshots(spark, data_dir, FLU)
    )


def flu_as_known_on(
    spark: SparkSession, data_dir: str, day: date = BACKTEST_DAY
) -> DataFrame:
    """Return the weekly flu records as of `day`, for point-in-time backtesting."""
    raw = read_with_inferred_schema(spark, data_dir, FLU.raw_table)
    return revisions.get_records_as_of(
        raw, read_table(spark, data_dir, "raw_snapshots"), FLU, day
    )


def flu_backfill_by_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly flu values with their latest published values, by reporting lag."""
    return revisions.backfill_by_lag(read_curated_snapshots(spark, data_dir, FLU))


def _curate_and_read_back(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = Lake.trial(spark, "curate")
    export.curate_raw(read_latest_snapshot(spark, data_dir, feed), feed, lake)
    return lake.curated(feed).read()
