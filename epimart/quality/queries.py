"""Data quality queries over a data directory's tables. They return reports and never raise."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.curation.inputs import read_current_reports
from epimart.feeds import FEEDS, FLU, HOSPITAL, Feed
from epimart.ingest.envelopes import judge_payloads
from epimart.operators.rows import union_all
from epimart.quality import (
    consistency,
    constraints,
    downloads,
    profiles,
    smoke,
    validation,
)
from epimart.sources.tables import (
    map_and_union_report_tables,
    read_with_inferred_schema,
    read_dimensions,
    read_if_exists,
    read_table,
)
from epimart.warehouse.catalog import Warehouse


def validate_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both typed datasets: emptiness, missing columns, bad dates, duplicates, null states."""
    tables = _read_typed_datasets(spark, data_dir)
    return union_all(
        validation.validate_dataset(spark, tables[feed], feed) for feed in FEEDS
    )


def smoke_test_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both typed datasets pass validation and both analytics views are non-empty."""
    dataset_checks_df = smoke.smoke_test_datasets(
        spark, _read_typed_datasets(spark, data_dir)
    )
    return dataset_checks_df.unionByName(dq_views_non_empty(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each typed dataset's row count, distinct state count and date range."""
    return map_and_union_report_tables(spark, data_dir, profiles.profile_dataset)


def dq_envelope_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each landed JSON response, with any failure reason."""
    status_df = judge_payloads(read_table(spark, data_dir, FLU.landed_table))
    return status_df.select(
        "payload_id", "verdict", "message", F.col("row_count").alias("entries")
    )


def dq_download_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed hospital CSV individually."""
    return downloads.check_downloads(read_table(spark, data_dir, HOSPITAL.landed_table))


def download_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hospital feed's columns and their header positions for each run."""
    return downloads.detect_header_drift(
        read_table(spark, data_dir, HOSPITAL.landed_table)
    )


def dq_key_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the primary-key, unique and not-null constraints of the five warehouse tables."""
    return union_all(
        constraints.check_keys(read_table(spark, data_dir, name), name)
        for name in constraints.KEY_CONSTRAINTS
    )


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every fact's date, location and source exist in their dimensions."""
    dimensions = read_dimensions(spark, data_dir)
    return union_all(
        constraints.check_foreign_keys(
            read_table(spark, data_dir, name), name, dimensions
        )
        for name in (feed.fact_table for feed in FEEDS)
    )


def dq_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for raw states and counts that do not fit the warehouse's column types."""
    return _map_and_union_raw_tables(spark, data_dir, constraints.check_type_bounds)


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, distinguishing identical resends from corrections."""
    return map_and_union_report_tables(spark, data_dir, consistency.repeated_keys)


def dq_measure_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports with impossible counts or a percentage that does not match the counts."""
    return map_and_union_report_tables(
        spark, data_dir, consistency.inconsistent_measures
    )


def dq_state_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find states in the typed reports whose case or padding would create duplicate locations."""
    return map_and_union_report_tables(spark, data_dir, consistency.spelling_variants)


def dq_frozen_bed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which a state reports identical bed counts."""
    return consistency.find_stale_counts(
        read_current_reports(spark, data_dir, HOSPITAL)
    )


def dq_views_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both analytics views resolve and have rows, without scanning typed datasets."""
    return smoke.smoke_test_views(Warehouse.over(spark, data_dir))


def raw_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the numeric, blank and unparseable raw values per snapshot and measure."""
    return _map_and_union_raw_tables(spark, data_dir, profiles.profile_raw_measures)


def approx_snapshot_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct states and state-days per hospital snapshot and overall."""
    raw_df = read_with_inferred_schema(spark, data_dir, HOSPITAL.raw_table)
    return profiles.estimate_cardinality(raw_df, HOSPITAL)


def approx_heavy_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the locations whose resends make up a large share of the raw hospital archive."""
    return profiles.find_heavy_hitters(
        read_with_inferred_schema(spark, data_dir, HOSPITAL.raw_table), HOSPITAL
    )


def _read_typed_datasets(
    spark: SparkSession, data_dir: str
) -> dict[Feed, DataFrame | None]:
    return {feed: read_if_exists(spark, data_dir, feed.report_table) for feed in FEEDS}


def _map_and_union_raw_tables(
    spark: SparkSession, data_dir: str, step: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    return union_all(
        step(read_with_inferred_schema(spark, data_dir, feed.raw_table), feed)
        for feed in FEEDS
    )
