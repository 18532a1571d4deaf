"""Test that mid-task failures, such as a lost executor, neither duplicate nor drop rows."""

import pytest
from pyspark import TaskContext

from epimart.feeds import FLU, HOSPITAL
from epimart.ingest import landing
from epimart.sources.tables import read_table
from epimart.warehouse.load import load_extracts
from epimart.warehouse.staging import build_staging_rows
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def flaky(tmp_path):
    """Yield a DataFrame wrapper that makes each task's first attempt emit its rows, then fail."""
    failures_dir = tmp_path / "failures"
    failures_dir.mkdir()

    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (failures_dir / str(task_context.taskAttemptId())).touch()
            raise OSError("lost for the test")

    yield lambda df: df.repartition(3).mapInArrow(fail_first_attempt, df.schema)
    assert any(failures_dir.iterdir())


def test_ingest_archives_each_row_exactly_once(spark, lake, sample_dir, flaky):
    payloads_df = read_table(spark, sample_dir, FLU.landed_table)
    ingested = landing.ingest(flaky(payloads_df), FLU, lake, "stamp")
    expected_df = landing.extract_raw_rows(payloads_df, FLU)
    archived_df = landing.read_archived_rows(lake, FLU, ingested)
    assert_same_rows(
        collect_sorted_rows(archived_df, *expected_df.columns), expected_df.collect()
    )


def test_warehouse_loads_each_fact_exactly_once(spark, warehouse, sample_dir, flaky):
    reports_df = read_table(spark, sample_dir, HOSPITAL.report_table)
    rejected_counts = load_extracts(warehouse, {HOSPITAL: flaky(reports_df)})
    expected_df = build_staging_rows(reports_df, HOSPITAL).drop("row_id")
    assert_same_rows(
        collect_sorted_rows(warehouse.view(HOSPITAL), *expected_df.columns),
        expected_df.collect(),
    )
    assert rejected_counts[HOSPITAL] == reports_df.count() - expected_df.count()
