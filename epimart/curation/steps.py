"""Individual curation steps exposed as queries, for inspecting their effect on real input.

Queries for value-level rules return each distinct input, its cleaned value and its row count.
Use them to detect new spelling variants or malformed values in a feed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.curation import export
from epimart.curation.clean import clean, clean_keys
from epimart.curation.inputs import read_current_reports
from epimart.feeds import FLU, HOSPITAL, Feed
from epimart.functions import dates, numbers, text
from epimart.functions.dates import WeekCalendar
from epimart.ingest.landing import extract_raw_rows
from epimart.lake import Lake
from epimart.operators.rows import drop_null_keys
from epimart.sources.tables import read_with_inferred_schema, read_table


def normalize_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw region to its normalized state code."""
    state = text.normalize_code(F.col("region")).alias("state")
    return _profile_raw_values(spark, data_dir, FLU, ["region"], state)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw bed count to its parsed numeric value."""
    number = _number("inpatient_beds").alias("number")
    return _profile_raw_values(spark, data_dir, HOSPITAL, ["inpatient_beds"], number)


def coerce_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw case count to its stored integer value."""
    count = numbers.to_count(_number("num_ili")).alias("ili_cases")
    return _profile_raw_values(spark, data_dir, FLU, ["num_ili"], count)


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw weighted ILI percentage to its value rounded to three decimals."""
    rounded = numbers.round_half_even(_number("wili"), 3).alias("wili_pct")
    return _profile_raw_values(spark, data_dir, FLU, ["wili"], rounded)


def safe_ratio_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw pair of used and total beds to its utilization percentage."""
    bed_columns = [HOSPITAL.part, HOSPITAL.total]
    utilization = numbers.rounded_percent(*map(_number, bed_columns)).alias(
        "bed_utilization_pct"
    )
    return _profile_raw_values(spark, data_dir, HOSPITAL, bed_columns, utilization)


def parse_date_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw date string to its parsed date."""
    parsed_date = dates.parse_day(F.col("date")).alias("report_date")
    return _profile_raw_values(spark, data_dir, HOSPITAL, ["date"], parsed_date)


def epiweek_to_week_ending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw epiweek to its Saturday in the ISO calendar."""
    return _profile_raw_values(
        spark, data_dir, FLU, ["epiweek"], _week_ending_column(WeekCalendar.ISO)
    )


def epiweek_to_week_ending_mmwr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw epiweek to its Saturday in the MMWR (Sunday-Saturday) calendar."""
    return _profile_raw_values(
        spark, data_dir, FLU, ["epiweek"], _week_ending_column(WeekCalendar.MMWR)
    )


def filter_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned keys of raw hospital rows that have a valid state and date."""
    raw = read_with_inferred_schema(spark, data_dir, HOSPITAL.raw_table)
    return drop_null_keys(
        clean_keys(raw, HOSPITAL, ["snapshot_id", "row_id"]), HOSPITAL.grain
    )


def project_flu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project valid raw flu rows to the curated schema, without deduplicating."""
    return clean(
        read_with_inferred_schema(spark, data_dir, FLU.raw_table),
        FLU,
        ["snapshot_id", "row_id"],
    )


def project_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project valid raw hospital rows to the curated schema, without deduplicating."""
    raw = read_with_inferred_schema(spark, data_dir, HOSPITAL.raw_table)
    return clean(raw, HOSPITAL, ["snapshot_id", "row_id"])


def project_optional_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project valid downloaded records to the curated schema, with nulls for missing columns."""
    records = extract_raw_rows(
        read_table(spark, data_dir, HOSPITAL.landed_table), HOSPITAL
    )
    return clean(records, HOSPITAL, ["download_id", "record_no"])


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest hospital report for each state and date."""
    return read_current_reports(spark, data_dir, HOSPITAL)


def sort_by_state_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current flu reports in export order."""
    return export.sort_for_export(read_current_reports(spark, data_dir, FLU), FLU)


def sink_curated_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current flu reports as CSV and read them back with their schema."""
    lake = Lake.trial(spark, "export")
    export.write_csv(read_current_reports(spark, data_dir, FLU), FLU, lake)
    return lake.curated(FLU).read()


def _profile_raw_values(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    inputs: Sequence[str],
    outcome: Column,
) -> DataFrame:
    value_counts = (
        read_with_inferred_schema(spark, data_dir, feed.raw_table)
        .groupBy(*inputs)
        .count()
    )
    return value_counts.select(*inputs, outcome, F.col("count").alias("row_count"))


def _number(name: str) -> Column:
    return numbers.parse_number(F.col(name))


def _week_ending_column(calendar: WeekCalendar) -> Column:
    return dates.week_ending(dates.to_epiweek(_number("epiweek")), calendar).alias(
        "week_ending"
    )
