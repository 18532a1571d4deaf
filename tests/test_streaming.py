"""Test that streams match batch results regardless of batching, arrival order and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from epimart.equivalent_sql import load_equivalent_sql
from epimart.feeds import HOSPITAL
from epimart.schemas import DIMENSIONS
from epimart.sources.partitioned import PERIOD_SETTING
from epimart.streaming import monitors, upserts, weekly
from epimart.warehouse.catalog import Warehouse
from tests.support import (
    query_duckdb,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
)

NUM_CHUNKS = 4

JOBS = {
    "stream_flu_payload_upsert": upserts.FluPayloadUpsert,
    "stream_hospital_download_upsert": upserts.HospitalDownloadUpsert,
    "stream_weekly_bed_totals": weekly.WeeklyBedTotals,
    "stream_flu_hospital_join": weekly.FluHospitalJoin,
    "stream_strain_alerts": monitors.StrainAlerts,
    "stream_feed_health": monitors.FeedHealth,
    "stream_silent_locations": monitors.SilentLocations,
}
REJECTED_IDS_SQL = {
    "stream_flu_payload_upsert": "SELECT payload_id FROM envelopes WHERE verdict <> 'ok'",
    "stream_hospital_download_upsert": (
        "SELECT download_id FROM hhs_downloads ANTI JOIN records USING (download_id)"
    ),
}


@pytest.fixture(autouse=True)
def short_partitions(spark):
    spark.conf.set(PERIOD_SETTING, "5")
    yield
    spark.conf.unset(PERIOD_SETTING)


def write_landing_chunk(table_names, source_dir, landing_dir, chunk_index):
    """Write one chunk of each table's shuffled rows to the landing directory as a new file."""
    for name in table_names:
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
        table_dir = landing_dir / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            table.take(shuffled_indices[chunk_index::NUM_CHUNKS]),
            table_dir / f"{chunk_index}.parquet",
        )


def run_with_interruption(job_factory, source_dir, landing_dir):
    """Run one micro-batch, fail the next just before Spark commits it, then restart and finish."""
    job = job_factory()
    write_landing_chunk(job.inputs, source_dir, landing_dir, 0)
    first_run_rows = job.run(str(landing_dir)).collect()

    job = job_factory()
    original_handle = job.handle

    def handle_then_fail(batch_df, batch_id):
        original_handle(batch_df, batch_id)
        raise OSError("stopped for the test")

    job.handle = handle_then_fail
    write_landing_chunk(job.inputs[-1:], source_dir, landing_dir, 1)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job.run(str(landing_dir))

    write_landing_chunk(job.inputs[:-1], source_dir, landing_dir, 1)
    for chunk_index in range(2, NUM_CHUNKS):
        write_landing_chunk(job.inputs, source_dir, landing_dir, chunk_index)
    return first_run_rows, job_factory().run(str(landing_dir), files_per_batch=1)


@pytest.mark.parametrize("name", JOBS)
def test_interrupted_stream_matches_batch_result(lake, awkward_dir, tmp_path, name):
    first_run_rows, result_df = run_with_interruption(
        lambda: JOBS[name](lake), awkward_dir, tmp_path
    )
    assert first_run_rows
    assert_matches_sql(
        result_df, connect_duckdb(awkward_dir), load_equivalent_sql()[name]
    )
    if name in REJECTED_IDS_SQL:
        job = JOBS[name](lake)
        quarantined_ids = collect_sorted_rows(
            job.quarantine.read(), job.feed.response_id
        )
        assert_same_rows(
            quarantined_ids, query_duckdb(awkward_dir, REJECTED_IDS_SQL[name])
        )


def test_interrupted_warehouse_load_writes_members_and_facts_exactly_once(
    lake, awkward_dir, tmp_path
):
    warehouse = Warehouse.copy_of(lake, awkward_dir, DIMENSIONS)
    first_run_rows, facts_df = run_with_interruption(
        lambda: upserts.WarehouseLoad(lake, warehouse), awkward_dir, tmp_path
    )
    expected_sql = """
        SELECT state, report_date, strftime(report_date, '%Y%m%d')::BIGINT,
               inpatient_beds, inpatient_beds_used, bed_utilization_pct
        FROM staged_hospital"""
    assert_same_rows(
        facts_df.drop("location_id").collect(), query_duckdb(awkward_dir, expected_sql)
    )

    for reader in (warehouse, Warehouse.trial(lake).open()):
        view_df = reader.view(HOSPITAL).drop("source_name")
        assert_same_rows(
            view_df.collect(), collect_sorted_rows(facts_df, *view_df.columns)
        )

    existing_members = set(query_duckdb(awkward_dir, "FROM dim_location"))
    members = collect_sorted_rows(warehouse.table("dim_location"))
    assert len(members) == len(dict(members)) == len(set(dict(members).values()))
    assert existing_members | {
        (row.location_id, row.state) for row in first_run_rows
    } <= set(members)
    assert min(set(members) - existing_members)[0] > max(existing_members)[0]
