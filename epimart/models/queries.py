"""Queries that fit models to the tables in a data directory. They write only to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from epimart.curation.inputs import read_current_reports, read_curated_snapshots
from epimart.feeds import FLU, HOSPITAL
from epimart.models import (
    baseline,
    capacity,
    effects,
    forecast,
    imputation,
    intensity,
    nowcast,
    seasons,
    strain,
)
from epimart.sources.tables import read_table


def similar_flu_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar earlier seasons, from any state, for each state and season."""
    return seasons.find_similar_seasons(read_current_reports(spark, data_dir, FLU))


def cluster_flu_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all states' seasons into four clusters by curve shape."""
    return seasons.cluster_seasons(read_current_reports(spark, data_dir, FLU))


def coverage_adjusted_wili(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a national weekly curve and per-state factors, adjusted for changes in state coverage."""
    return effects.fit_week_and_state_effects(
        read_current_reports(spark, data_dir, FLU)
    )


def capacity_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each state's periods of stable bed capacity."""
    return capacity.detect_capacity_periods(
        read_current_reports(spark, data_dir, HOSPITAL)
    )


def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each state's seasonal illness baseline and the upper threshold for anomalous weeks."""
    return baseline.fit_seasonal_baselines(read_current_reports(spark, data_dir, FLU))


def forecast_wili(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two-week illness forecasts for the last season, alongside the actual values."""
    return forecast.backtest_forecasts(read_current_reports(spark, data_dir, FLU))


def predict_bed_strain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily probability of hospital strain a week ahead, with the actual outcome."""
    return strain.backtest_strain(
        read_current_reports(spark, data_dir, HOSPITAL),
        read_current_reports(spark, data_dir, FLU),
    )


def nowcast_wili(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return newly published weekly values adjusted for backfill, with their latest revisions."""
    return nowcast.backtest_nowcasts(read_curated_snapshots(spark, data_dir, FLU))


def impute_beds_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing occupied-bed counts, as well as known counts held out for validation."""
    return imputation.backtest_imputation(
        read_current_reports(spark, data_dir, HOSPITAL)
    )


def epidemic_intensity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the current season's weeks against thresholds from each state's past seasons."""
    season = intensity.get_current_season(read_table(spark, data_dir, FLU.report_table))
    return intensity.grade_season_intensity(
        read_current_reports(spark, data_dir, FLU), season
    )
