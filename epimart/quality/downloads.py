"""Data quality checks for the daily feed's downloads, before they are merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.curation.clean import clean_keys
from epimart.feeds import HOSPITAL
from epimart.functions import csv_text
from epimart.ingest.downloads import download_records, judge_downloads
from epimart.ingest.verdicts import request_succeeded
from epimart.operators.rows import all_of
from epimart.quality.reports import count_duplicate_rows, total
from epimart.sources.scratch import materialize


def check_downloads(downloads_df: DataFrame) -> DataFrame:
    """Validate each successful download. A check that depends on a missing column returns null."""
    successful_df = downloads_df.filter(request_succeeded())
    violations_df = (
        clean_keys(download_records(successful_df), HOSPITAL, ["download_id"])
        .groupBy("download_id", *HOSPITAL.grain)
        .count()
        .groupBy("download_id")
        .agg(
            total(F.when(F.isnull("report_date"), F.col("count"))).alias(
                "invalid_dates"
            ),
            total(F.when(F.isnull("state"), F.col("count"))).alias("null_states"),
            count_duplicate_rows("count").alias("duplicate_rows"),
        )
    )
    required_cols = F.lit(HOSPITAL.raw_columns)
    metadata_df = judge_downloads(successful_df).select(
        "download_id",
        F.col("row_count").cast("bigint").alias("records"),
        F.coalesce(F.array_except(required_cols, "header"), required_cols).alias(
            "absent"
        ),
    )

    violation_cols = violations_df.columns[1:]
    has_date, has_state = (
        ~F.array_contains("absent", name) for name in ("date", "state")
    )
    record_count = F.col("records")
    missing_col_count = F.array_size("absent")
    passed = (
        (record_count > 0)
        & (missing_col_count == 0)
        & all_of(F.col(name) == 0 for name in violation_cols)
    )
    return (
        metadata_df.join(violations_df, "download_id", "left")
        .fillna(0, violation_cols)
        .select(
            "download_id",
            "records",
            missing_col_count.alias("missing_columns"),
            F.when(has_date, F.col("invalid_dates")).alias("invalid_dates"),
            F.when(has_date, F.col("invalid_dates") == record_count).alias(
                "all_dates_invalid"
            ),
            F.when(has_state, F.col("null_states")).alias("null_states"),
            F.when(has_date & has_state, F.col("duplicate_rows")).alias(
                "duplicate_rows"
            ),
            passed.alias("passed"),
        )
    )


def detect_header_drift(downloads_df: DataFrame) -> DataFrame:
    """Return, per run and column ever seen, how many headers contain it and at which positions.

    A column missing from all of a run's headers gets a count of zero, exposing dropped columns.
    """
    headers_df = (
        downloads_df.filter(request_succeeded())
        .withColumn("line", csv_text.first_line(F.col("body")))
        .groupBy(F.to_date("fetched_at").alias("run_date"), "line")
        .agg(
            F.count("line").alias("downloads"), F.min("download_id").alias("header_id")
        )
        .filter("downloads > 0")
        .withColumn("header", csv_text.fields(F.col("line")))
    )
    column_stats_df = (
        headers_df.select("*", F.posexplode("header").alias("index", "column_name"))
        .groupBy("run_date", "column_name", "header_id", "downloads")
        .agg((F.min("index") + 1).alias("first"), (F.max("index") + 1).alias("last"))
        .groupBy("run_date", "column_name")
        .agg(
            F.sum("downloads").alias("with_column"),
            total(F.when(F.col("first") == 1, F.col("downloads"))).alias("as_first"),
            F.min("first").alias("min_position"),
            F.max("last").alias("max_position"),
        )
    )
    materialized_df = materialize(column_stats_df, "header-names")

    # Each header has exactly one first column, so summing `as_first` counts the downloads.
    # The collected list stays small, with at most one run per calendar day.
    runs_df = materialized_df.groupBy("run_date").agg(
        F.sum("as_first").alias("downloads")
    )
    all_runs = runs_df.agg(F.collect_list(F.struct("run_date", "downloads"))).scalar()
    return (
        materialized_df.select("column_name")
        .distinct()
        .withColumn("runs", all_runs)
        .select("column_name", F.inline("runs"))
        .join(materialized_df, ["run_date", "column_name"], "left")
        .fillna(0, ["with_column"])
        .select(
            "run_date",
            "column_name",
            "downloads",
            "with_column",
            "min_position",
            "max_position",
        )
    )
