"""Ingestion steps exposed as standalone queries, for inspecting each step's output on real input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.feeds import FLU, HOSPITAL
from epimart.ingest import landing, snapshots
from epimart.lake import Lake
from epimart.sources.tables import read_with_inferred_schema, read_table


def scan_json_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of accepted JSON responses with all fields as strings, including unknown ones."""
    return landing.extract_raw_rows(read_table(spark, data_dir, FLU.landed_table), FLU)


def scan_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each accepted CSV download with its own header and return the records, including extra columns."""
    return landing.extract_raw_rows(
        read_table(spark, data_dir, HOSPITAL.landed_table), HOSPITAL
    )


def scan_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows of the latest hospital snapshot, which is the input to curation."""
    raw_df = read_with_inferred_schema(spark, data_dir, HOSPITAL.raw_table)
    return snapshots.get_latest_snapshot(
        raw_df, read_table(spark, data_dir, "raw_snapshots"), HOSPITAL
    )


def sink_raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all weekly snapshots to the CSV archive and read their rows back."""
    raw_df = read_with_inferred_schema(spark, data_dir, FLU.raw_table)
    manifest_df = read_table(spark, data_dir, "raw_snapshots")
    archived_df = snapshots.archive_snapshots(
        raw_df, manifest_df, FLU, Lake.trial(spark, "archive")
    )
    return archived_df.select(*raw_df.columns)


def sink_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the JSON responses and read back the accepted ones, each with a SHA-256 hash of its body."""
    lake = Lake.trial(spark, "ingest")
    payloads_df = read_table(spark, data_dir, FLU.landed_table)
    new_snapshots = landing.ingest(
        payloads_df, FLU, lake, landing.new_snapshot_timestamp()
    )
    return landing.read_accepted_responses(lake, FLU, new_snapshots).select(
        "payload_id", "run_date", "row_count", F.sha2("body", 256).alias("body_sha256")
    )
