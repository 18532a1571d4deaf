"""Tests for warehouse loads and merges: stable surrogate keys, idempotency and failure recovery."""

from datetime import date

import pytest

from epimart.errors import CheckFailedError, JobError
from epimart.feeds import FEEDS, FLU, HOSPITAL
from epimart.lake import Lake
from epimart.schemas import DIMENSIONS, FACTS
from epimart.sources.tables import read_table
from epimart.sources.versions import VersionedDataset
from epimart.warehouse import queries, steps
from epimart.warehouse.catalog import Warehouse
from epimart.warehouse.dimensions import repair_dim_date
from epimart.warehouse.facts import with_natural_keys
from epimart.warehouse.load import load_extracts
from epimart.warehouse.merge import merge_facts, upsert_newer, add_retained_facts
from epimart.warehouse.repair import repair_facts
from epimart.warehouse.staging import build_staging_rows
from tests.support import (
    query_duckdb,
    assert_same_rows,
    to_local_path,
    collect_sorted_rows,
    make_input_df,
)

NOV_30 = date(2024, 11, 30)
DEC_7 = date(2024, 12, 7)
DEC_8 = date(2024, 12, 8)


def make_extracts(spark, flu_rows, hospital_rows):
    flu_records = [
        dict(zip(("state", "week_ending", "epiweek"), row)) for row in flu_rows
    ]
    hospital_records = [
        dict(zip(("state", "report_date"), row)) for row in hospital_rows
    ]
    return {
        FLU: make_input_df(spark, "flu_reports", flu_records),
        HOSPITAL: make_input_df(spark, "hospital_reports", hospital_records),
    }


def collect_warehouse_tables(warehouse):
    table_names = (
        *DIMENSIONS,
        *(name for feed in FEEDS for name in (feed.dataset, feed.staging_table)),
    )
    return {name: collect_sorted_rows(warehouse.table(name)) for name in table_names}


def merge_hospital_reports(warehouse, reports_df):
    outcomes_df = merge_facts(warehouse, {HOSPITAL: reports_df})[HOSPITAL]
    return add_retained_facts(warehouse, outcomes_df, HOSPITAL)


def read_quarantined_rows(warehouse, table_name):
    version = VersionedDataset(
        warehouse.spark, warehouse.folder / f"set_aside/{table_name}"
    ).current()
    return warehouse.spark.read.parquet(version.path)


def assert_location_ids_valid(state_id_pairs, data_dir):
    existing_ids = dict(
        query_duckdb(data_dir, "SELECT state_code, location_id FROM dim_location")
    )
    ids_by_state = dict(state_id_pairs)
    assert (
        len(set(state_id_pairs)) == len(ids_by_state) == len(set(ids_by_state.values()))
    )
    for state, location_id in ids_by_state.items():
        assert location_id == existing_ids.get(state, location_id)
        assert state in existing_ids or location_id > max(existing_ids.values())


def test_load_appends_dimensions_and_overwrites_facts(spark, warehouse):
    initial_extracts = make_extracts(
        spark, [("NY", NOV_30, 202448)], [("CA", NOV_30), ("CA", DEC_7)]
    )
    load_extracts(warehouse, initial_extracts)
    initial_tables = collect_warehouse_tables(warehouse)
    assert initial_tables["dim_source"] == [
        (1, "cdc_fluview", "CDC FluView (ILI)"),
        (2, "hhs_hospital", "HHS Hospital Capacity"),
    ]
    assert initial_tables["dim_date"] == [
        (20241130, NOV_30, 202448, 2024, 11),
        (20241207, DEC_7, None, 2024, 12),
    ]
    load_extracts(warehouse, initial_extracts)
    assert collect_warehouse_tables(warehouse) == initial_tables

    load_extracts(
        warehouse, make_extracts(spark, [("AK", DEC_7, 202449)], [("CA", DEC_8)])
    )
    locations = collect_sorted_rows(warehouse.table("dim_location"))
    assert locations[:2] == initial_tables["dim_location"] and locations[2][1] == "AK"
    assert collect_sorted_rows(
        warehouse.view(FLU), "state", "week_ending", "epiweek"
    ) == [("AK", DEC_7, None)]
    assert collect_sorted_rows(warehouse.view(HOSPITAL), *HOSPITAL.grain) == [
        ("CA", DEC_8)
    ]
    assert collect_sorted_rows(warehouse.table("stg_hospital_daily")) == [
        (DEC_8, "CA", None, None, None)
    ]


def test_rows_rejected_by_staging_are_quarantined(spark, warehouse):
    hospital_rows = [
        ("CA", DEC_7),
        ("CA", DEC_7),
        (None, DEC_7),
        ("CA", None),
        ("X" * 11, DEC_7),
    ]
    assert load_extracts(warehouse, make_extracts(spark, [], hospital_rows)) == {
        FLU: 0,
        HOSPITAL: 4,
    }
    assert collect_sorted_rows(
        read_quarantined_rows(warehouse, "stg_hospital_daily"), "row_id", "reason"
    ) == [
        (1, "superseded"),
        (3, "null_state"),
        (4, "null_date"),
        (5, "state_too_long"),
    ]


def test_failed_quality_check_leaves_warehouse_unchanged(spark, warehouse):
    load_extracts(
        warehouse, make_extracts(spark, [("NY", NOV_30, 202448)], [("CA", NOV_30)])
    )
    tables_before = collect_warehouse_tables(warehouse)
    duplicate_extracts = make_extracts(
        spark, [("TX", DEC_7, 202449)], [("CA", DEC_7), ("CA", DEC_7)]
    )
    with pytest.raises(CheckFailedError, match="unique"):
        load_extracts(
            warehouse,
            {feed: df.drop("row_id") for feed, df in duplicate_extracts.items()},
        )
    assert collect_warehouse_tables(warehouse) == tables_before


@pytest.mark.parametrize(
    ("step", "table", "committed"),
    [("draft", "dim_date", False), ("_register", HOSPITAL.fact_table, True)],
)
def test_interrupted_load_is_atomic_across_tables(
    spark, lake, monkeypatch, step, table, committed
):
    interrupted = Warehouse.trial(lake)
    load_extracts(
        interrupted, make_extracts(spark, [("NY", NOV_30, 202448)], [("NY", NOV_30)])
    )
    tables_before = collect_warehouse_tables(interrupted)
    original_step = getattr(interrupted, step)

    def fail_on_table(name, *args):
        if name == table:
            raise OSError("stopped for the test")
        return original_step(name, *args)

    monkeypatch.setattr(interrupted, step, fail_on_table)
    extracts = make_extracts(spark, [("TX", DEC_7, 202449)], [("CA", DEC_7)])
    with pytest.raises(OSError):
        load_extracts(interrupted, extracts)

    restarted = Warehouse.trial(lake).open()
    tables_at_restart = collect_warehouse_tables(restarted)
    load_extracts(restarted, extracts)
    assert tables_at_restart == (
        collect_warehouse_tables(restarted) if committed else tables_before
    )
    assert collect_sorted_rows(restarted.view(HOSPITAL), *HOSPITAL.grain) == [
        ("CA", DEC_7)
    ]


def corrupt_partition(warehouse, period):
    """Overwrite one fact partition's files with invalid Parquet so that any read of it fails."""
    partition_dir = warehouse.entry(HOSPITAL.fact_table)["partitions"][period]
    for file in to_local_path(warehouse.folder / partition_dir).glob("*.parquet"):
        file.write_text("not Parquet")


def test_date_filter_and_merge_prune_monthly_partitions(spark, warehouse):
    hospital_rows = [("CA", date(2024, 10, 1)), ("CA", NOV_30), ("CA", DEC_7)]
    merge_facts(warehouse, make_extracts(spark, [], hospital_rows))
    warehouse.create_views()
    old_partitions = warehouse.entry(HOSPITAL.fact_table)["partitions"]
    corrupt_partition(warehouse, "202410")

    outcomes = merge_facts(
        warehouse, make_extracts(spark, [], [("CA", NOV_30), ("NY", DEC_8)])
    )
    assert collect_sorted_rows(outcomes[HOSPITAL], "outcome") == [
        ("inserted",),
        ("unchanged",),
    ]
    new_partitions = warehouse.entry(HOSPITAL.fact_table)["partitions"]
    assert [
        month
        for month in new_partitions
        if new_partitions[month] != old_partitions[month]
    ] == ["202412"]
    december_df = warehouse.view(HOSPITAL).filter(
        "report_date BETWEEN '2024-12-01' AND '2024-12-31'"
    )
    assert collect_sorted_rows(december_df, *HOSPITAL.grain) == [
        ("CA", DEC_7),
        ("NY", DEC_8),
    ]


def test_streaming_upsert_rewrites_only_changed_daily_partitions(spark, warehouse):
    def upsert_batch(*reports):
        columns = "row_id", "state", "report_date", "inpatient_beds"
        batch_df = make_input_df(
            spark, "hospital_reports", [dict(zip(columns, row)) for row in reports]
        )
        upsert_newer(warehouse, build_staging_rows(batch_df, HOSPITAL), HOSPITAL)
        return warehouse.entry(HOSPITAL.fact_table)["partitions"]

    load_extracts(warehouse, make_extracts(spark, [], [("CA", NOV_30), ("CA", DEC_7)]))
    old_partitions = upsert_batch((9, "CA", DEC_7, 90), (8, "CA", DEC_8, 80))
    new_partitions = upsert_batch((5, "CA", DEC_7, 50), (6, "NY", DEC_8, 60))
    assert [
        day for day in new_partitions if new_partitions[day] != old_partitions[day]
    ] == ["20241208"]
    assert collect_sorted_rows(warehouse.view(HOSPITAL), "inpatient_beds") == [
        (None,),
        (60,),
        (80,),
        (90,),
    ]
    assert (
        len(
            set(
                collect_sorted_rows(
                    warehouse.table(HOSPITAL.fact_table), HOSPITAL.fact_id
                )
            )
        )
        == 4
    )


def test_repair_facts_preserves_row_values_and_is_idempotent(lake, awkward_dir):
    warehouse = Warehouse.copy_of(lake, awkward_dir, (*DIMENSIONS, *FACTS))
    for feed, removed_df in repair_facts(warehouse).items():
        all_facts_df = warehouse.table(feed.fact_table).unionByName(
            removed_df.drop("reason")
        )
        assert_same_rows(
            all_facts_df.collect(), query_duckdb(awkward_dir, f"FROM {feed.fact_table}")
        )
    assert all(removed_df.isEmpty() for removed_df in repair_facts(warehouse).values())


def test_append_ignores_uncommitted_output_of_killed_job(spark, warehouse):
    warehouse.create_tables()
    location_df = make_input_df(spark, "dim_location", [{"state_code": "CA"}])
    warehouse.replace("dim_location", location_df)
    (committed_file,) = to_local_path(warehouse.folder.path).rglob("*.parquet")

    # Spark stages a finished task's output here until the job commits.
    orphaned_task_dir = (
        committed_file.parent / "_temporary/0/task_202501010000_0001_m_000000"
    )
    orphaned_task_dir.mkdir(parents=True)
    (orphaned_task_dir / "part-00000-left-behind.parquet").write_bytes(
        committed_file.read_bytes()
    )

    warehouse.append("dim_location", location_df.limit(0))
    warehouse.append(
        "dim_location", location_df.selectExpr("2 AS location_id", "'NY' AS state_code")
    )
    assert collect_sorted_rows(warehouse.table("dim_location")) == [
        (1, "CA"),
        (2, "NY"),
    ]
    assert len(warehouse.table("dim_location").inputFiles()) == 2


def test_create_tables_rejects_names_owned_by_another_warehouse(spark, lake, tmp_path):
    Warehouse(lake, "shared_").create_tables()
    Warehouse(lake, "shared_").create_tables()
    with pytest.raises(JobError, match="another warehouse"):
        Warehouse(Lake(spark, str(tmp_path / "other")), "shared_").create_tables()


def test_new_locations_get_surrogate_keys_above_existing_max(spark, data_dir):
    members_df = queries.dim_location_upsert(spark, data_dir)
    expected_sql = """
        SELECT state_code, location_id FROM dim_location
        FULL JOIN (SELECT DISTINCT state AS state_code FROM staged_keys) USING (state_code)"""
    assert_same_rows(
        collect_sorted_rows(members_df, "state_code", "stored_id"),
        query_duckdb(data_dir, expected_sql),
    )
    assert_location_ids_valid(
        collect_sorted_rows(members_df, "state_code", "location_id"), data_dir
    )
    new_members = collect_sorted_rows(
        members_df.filter("stored_id IS NULL"), "state_code", "location_id"
    )
    assert collect_sorted_rows(steps.surrogate_keys(spark, data_dir)) == new_members


@pytest.mark.parametrize(
    ("query", "feed", "staged"),
    [
        (queries.reload_flu_facts, FLU, "staged_flu"),
        (queries.reload_hospital_facts, HOSPITAL, "staged_hospital"),
    ],
)
def test_reload_produces_one_fact_per_staged_row(spark, data_dir, query, feed, staged):
    facts_df = query(spark, data_dir)
    expected_sql = f"""
        SELECT state, {feed.date}, strftime({feed.date}, '%Y%m%d')::BIGINT,
               (SELECT source_id FROM dim_source WHERE source_code = '{feed.source_code}'),
               {", ".join(feed.fact_measures)}
        FROM {staged}"""
    assert_same_rows(
        facts_df.drop(feed.fact_id, "location_id").collect(),
        query_duckdb(data_dir, expected_sql),
    )
    assert_location_ids_valid(
        collect_sorted_rows(facts_df, "state", "location_id"), data_dir
    )
    fact_ids = collect_sorted_rows(facts_df, feed.fact_id)
    assert len(set(fact_ids) - {(None,)}) == len(fact_ids)


def test_merge_preserves_ids_and_accounts_for_all_existing_facts(spark, lake, data_dir):
    warehouse = Warehouse.copy_of(lake, data_dir, (*DIMENSIONS, *FACTS))
    reports_df = read_table(spark, data_dir, HOSPITAL.report_table)
    outcomes_df = merge_hospital_reports(warehouse, reports_df)

    expected_sql = """
        WITH stored AS (
            SELECT * RENAME (state_code AS state, full_date AS report_date),
                   (inpatient_beds, inpatient_beds_used, bed_utilization_pct) AS old
            FROM hospital_star WHERE source_code = 'hhs_hospital'
            QUALIFY row_number() OVER (
                PARTITION BY state_code, full_date ORDER BY hospital_fact_id DESC) = 1
        ), staged AS (
            SELECT *, (inpatient_beds, inpatient_beds_used, bed_utilization_pct) AS new
            FROM staged_hospital
        )
        SELECT state, report_date, hospital_fact_id,
               CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'retained'
                    WHEN old IS DISTINCT FROM new THEN 'updated' ELSE 'unchanged' END,
               unnest(coalesce(new, old))
        FROM stored FULL JOIN staged USING (state, report_date)"""
    rows = outcomes_df.collect()
    masked_rows = [
        (*row[:2], None if row.outcome == "inserted" else row[2], *row[3:])
        for row in rows
    ]
    assert_same_rows(masked_rows, query_duckdb(data_dir, expected_sql))
    existing_ids = collect_sorted_rows(
        read_table(spark, data_dir, HOSPITAL.fact_table), HOSPITAL.fact_id
    )
    new_ids = [(row.hospital_fact_id,) for row in rows if row.outcome == "inserted"]
    assert len(set(new_ids)) == len(new_ids) and min(new_ids) > max(existing_ids)

    merged_df = warehouse.table(HOSPITAL.fact_table)
    feed_facts_df = with_natural_keys(merged_df, HOSPITAL, warehouse.dimensions())
    expected_df = outcomes_df.drop("outcome")
    assert_same_rows(
        collect_sorted_rows(feed_facts_df, *expected_df.columns), expected_df.collect()
    )
    all_facts_df = merged_df.unionByName(
        read_quarantined_rows(warehouse, HOSPITAL.fact_table)
    )
    assert set(collect_sorted_rows(all_facts_df, HOSPITAL.fact_id)) == {
        *existing_ids,
        *new_ids,
    }
    unmatched_df = all_facts_df.join(outcomes_df, HOSPITAL.fact_id, "left_anti")
    merged_ids = {row.hospital_fact_id for row in rows}
    assert all_facts_df.count() == unmatched_df.count() + len(rows)
    assert_same_rows(
        unmatched_df.collect(),
        [
            fact
            for fact in query_duckdb(data_dir, "FROM fact_hospital_daily")
            if fact[0] not in merged_ids
        ],
    )

    rerun_df = merge_hospital_reports(warehouse, reports_df)
    assert set(collect_sorted_rows(rerun_df, "outcome")) == {
        ("retained",),
        ("unchanged",),
    }
    assert_same_rows(
        rerun_df.drop("outcome").collect(), [(*row[:3], *row[4:]) for row in rows]
    )


def test_interrupted_merge_preserves_existing_facts(
    spark, lake, awkward_dir, monkeypatch
):
    def fail_publish(*drafts):
        raise OSError("stopped for the test")

    warehouse = Warehouse.copy_of(lake, awkward_dir, (*DIMENSIONS, *FACTS))
    monkeypatch.setattr(warehouse, "publish", fail_publish)
    with pytest.raises(OSError):
        merge_hospital_reports(
            warehouse, read_table(spark, awkward_dir, HOSPITAL.report_table)
        )

    facts_df = warehouse.table(HOSPITAL.fact_table)
    assert_same_rows(
        facts_df.collect(), query_duckdb(awkward_dir, "FROM fact_hospital_daily")
    )

    monkeypatch.undo()
    merge_hospital_reports(
        warehouse, read_table(spark, awkward_dir, HOSPITAL.report_table)
    )
    orphaned_ids_sql = """
        SELECT location_id FROM fact_hospital_daily ANTI JOIN dim_location USING (location_id)"""
    assert set(query_duckdb(awkward_dir, orphaned_ids_sql)).isdisjoint(
        collect_sorted_rows(warehouse.table("dim_location"), "location_id")
    )


def test_repair_dim_date_backfills_only_missing_saturday_epiweeks(lake, data_dir):
    warehouse = Warehouse.copy_of(lake, data_dir, ["dim_date"])
    assert not repair_dim_date(warehouse).isEmpty()
    expected_sql = """
        SELECT * REPLACE (
            coalesce(epiweek, if(isodow(full_date) = 6, yearweek(full_date), NULL)) AS epiweek
        ) FROM dim_date"""
    assert_same_rows(
        warehouse.table("dim_date").collect(), query_duckdb(data_dir, expected_sql)
    )
    assert repair_dim_date(warehouse).isEmpty()
