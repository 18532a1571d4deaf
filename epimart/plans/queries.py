"""Queries that run the end-to-end pipelines on a data directory, writing to a scratch lake."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.feeds import FEEDS, Feed
from epimart.lake import Lake
from epimart.operators.rows import union_all
from epimart.plans.backfill import BackfillPipeline
from epimart.plans.daily import DailyRefreshRunner
from epimart.plans.refresh import RefreshPipeline, get_latest_run_date
from epimart.schemas import DIMENSIONS
from epimart.warehouse.catalog import Warehouse


def refresh_curated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the latest run's responses into validated CSVs and summarize them per state."""
    lake = Lake.trial(spark, "refresh")
    RefreshPipeline(
        lake, data_dir, get_latest_run_date(spark, data_dir), strict=False
    ).to_files()

    def summarize_feed(feed: Feed) -> DataFrame:
        by_state = (
            lake.curated(feed)
            .read()
            .groupBy(F.lit(feed.dataset).alias("dataset"), "state")
        )
        return by_state.agg(
            F.count("*").alias("row_count"),
            F.min(feed.date).alias("first_date"),
            F.max(feed.date).alias("last_date"),
            F.count(feed.headline).alias("pct_count"),
            F.avg(feed.headline).alias("mean_pct"),
        )

    return union_all(map(summarize_feed, FEEDS))


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest run's responses into the star schema and return the rows of both views."""
    lake = Lake.trial(spark, "refresh")
    warehouse = Warehouse.copy_of(lake, data_dir, DIMENSIONS)
    RefreshPipeline(
        lake, data_dir, get_latest_run_date(spark, data_dir), strict=False
    ).to_warehouse(warehouse)
    return _union_analytics_views(warehouse)


def backfill_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from all raw snapshots and return the rows of both views."""
    lake = Lake.trial(spark, "backfill")
    warehouse = Warehouse.trial(lake)
    BackfillPipeline(lake, data_dir, strict=False).to_warehouse(warehouse)
    return _union_analytics_views(warehouse)


def daily_refresh_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh for every run date and return each run's final status."""
    lake = Lake.trial(spark, "daily")
    runner = DailyRefreshRunner(
        lake, Warehouse.trial(lake), data_dir, retry_delay=timedelta(0)
    )
    runner.run_all()
    return runner.run_log.summaries()


def _union_analytics_views(warehouse: Warehouse) -> DataFrame:
    def read_normalized_view(feed: Feed) -> DataFrame:
        column_mapping = {
            feed.date: "full_date",
            feed.headline: "pct",
            feed.part: "part_count",
            feed.total: "total_count",
        }
        renamed_df = warehouse.view(feed).withColumnsRenamed(column_mapping)
        return renamed_df.withColumn("view_name", F.lit(feed.dataset))

    key_cols = ["view_name", "state", "full_date"]
    return union_all(map(read_normalized_view, FEEDS)).select(
        *key_cols, "epiweek", "pct", "part_count", "total_count", "source_name"
    )
