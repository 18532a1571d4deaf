"""Recover hospital rows dropped for unparseable dates by trying additional date formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.curation.audit import quarantine_bad_keys
from epimart.curation.clean import clean_keys, project_curated_columns
from epimart.feeds import HOSPITAL
from epimart.functions.dates import parse_date_with_formats
from epimart.lake import Lake
from epimart.operators.rows import all_not_null, with_optional_columns
from epimart.session import run_concurrently
from epimart.sources.scratch import materialize
from epimart.sources.versions import replace_parquet

_DEDUP_KEYS = ["snapshot_id", *HOSPITAL.grain]


def recover_dates(
    raw: DataFrame, lake: Lake, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Reprocess all snapshots with additional date formats and return the dropped rows' outcomes.

    Curated rows are written to `recovered/` in the lake, and rows whose keys are still invalid are
    quarantined. The result has one row per raw row without an ISO date. Its `outcome` is
    `bad_date`, `bad_state`, `superseded` (by a later row in the same snapshot), `replaces` (it
    supersedes a row that was already valid) or `added`.
    """
    with_measures = with_optional_columns(raw, HOSPITAL.raw_measures)
    keyed = clean_keys(
        with_measures, HOSPITAL, [*HOSPITAL.raw_columns[1:], "row_id", "snapshot_id"]
    )
    parsed_date = F.coalesce(
        "report_date", parse_date_with_formats(F.col("date"), date_formats)
    )
    reparsed = keyed.withColumns(
        {"was_dropped": F.isnull("report_date"), "report_date": parsed_date}
    )
    passthrough_columns = ["row_id", "snapshot_id", "was_dropped"]
    typed, _ = run_concurrently(
        lake.spark,
        lambda: materialize(
            project_curated_columns(reparsed, HOSPITAL, passthrough_columns), "reread"
        ),
        lambda: quarantine_bad_keys(raw, HOSPITAL, lake, date_formats),
    )

    latest_values = [F.max_by(name, "row_id").alias(name) for name in HOSPITAL.measures]
    curated = (
        typed.filter(all_not_null(HOSPITAL.grain))
        .groupBy(*_DEDUP_KEYS)
        .agg(
            *latest_values,
            F.max("row_id").alias("winner"),
            F.every("was_dropped").alias("is_new"),
        )
    )
    curated = replace_parquet(curated, lake / f"recovered/{HOSPITAL.dataset}")
    outcome = (
        F.when(F.isnull("report_date"), "bad_date")
        .when(F.isnull("state"), "bad_state")
        .when(F.col("row_id") < F.col("winner"), "superseded")
        .when(F.col("is_new"), "added")
        .otherwise("replaces")
    )
    return (
        typed.filter("was_dropped")
        .join(curated.select(*_DEDUP_KEYS, "winner", "is_new"), _DEDUP_KEYS, "left")
        .withColumn("outcome", outcome)
        .select(
            "row_id",
            "snapshot_id",
            "report_date",
            "state",
            "bed_utilization_pct",
            "outcome",
        )
    )
