"""Queries that run each streaming job over all files in a data directory, using a temporary lake."""

from pyspark.sql import DataFrame, SparkSession

from epimart.lake import Lake
from epimart.schemas import DIMENSIONS
from epimart.streaming import monitors, upserts, weekly
from epimart.warehouse.catalog import Warehouse


def stream_flu_payload_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed JSON responses into the curated weekly flu table."""
    return upserts.FluPayloadUpsert(Lake.trial(spark, "stream")).run(data_dir)


def stream_hospital_download_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed CSV downloads into the curated hospital table."""
    return upserts.HospitalDownloadUpsert(Lake.trial(spark, "stream")).run(data_dir)


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hospital facts in micro-batches against a copy of the existing dimensions."""
    lake = Lake.trial(spark, "stream")
    return upserts.WarehouseLoad(
        lake, Warehouse.copy_of(lake, data_dir, DIMENSIONS)
    ).run(data_dir)


def stream_weekly_bed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute national weekly bed totals, with corrections superseding earlier reports."""
    return weekly.WeeklyBedTotals(Lake.trial(spark, "stream")).run(data_dir)


def stream_flu_hospital_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the daily hospital stream to the weekly flu stream on state and week."""
    return weekly.FluHospitalJoin(Lake.trial(spark, "stream")).run(data_dir)


def stream_strain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize high-utilization reports into one alert per state and session."""
    return monitors.StrainAlerts(Lake.trial(spark, "stream")).run(data_dir)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, late and incomplete hospital reports per arrival date."""
    return monitors.FeedHealth(Lake.trial(spark, "stream")).run(data_dir)


def stream_silent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's latest weekly report and whether the state has stopped reporting."""
    return monitors.SilentLocations(Lake.trial(spark, "stream")).run(data_dir)
