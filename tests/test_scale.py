"""Test physical plan properties that matter at scale but do not show up in small results."""

import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from epimart.analytics import queries as analytics
from epimart.curation.clean import clean, curate
from epimart.curation.inputs import read_latest_snapshot
from epimart.equivalent_sql import load_equivalent_sql
from epimart.feeds import FEEDS, FLU
from epimart.ingest import landing
from epimart.lake import Lake
from epimart.named_queries import named_queries
from epimart.operators.latest import keep_latest
from epimart.quality import queries as quality
from epimart.sources.tables import read_table
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    connect_duckdb,
    make_flu_body,
    collect_sorted_rows,
    write_tables,
)

# The JVM does not JIT-compile methods above this size, and interpreting them is several times slower.
JIT_LIMIT_BYTES = 8000

QUERIES = named_queries()
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ in (analytics.__name__, quality.__name__)
]
JOBS = (
    """archive_entry_fields archive_raw_snapshots flu_as_known_on flu_revision_history
    hospital_history_merge hospital_snapshot_diff recover_dropped_hospital_rows refresh_warehouse
    merge_hospital_facts repair_fact_tables impute_beds_used epidemic_intensity_thresholds
    seasonal_baseline nowcast_wili stream_warehouse_load""".split()
)


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_plan)
    return plans


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a session with auto-broadcast joins and AQE disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.parametrize("name", READ_ONLY_QUERIES + JOBS)
def test_plans_have_no_forced_broadcasts_cross_joins_or_python_udfs(
    as_if_large, awkward_dir, explain, written_plans, name
):
    plan = explain(QUERIES[name](as_if_large, awkward_dir))
    assert not re.search("Broadcast|Cartesian|Python", "".join([plan, *written_plans]))


@pytest.mark.parametrize(
    "name", ["view_hospital_daily", "load_warehouse", "weekly_state_ranking"]
)
def test_results_match_sql_without_broadcast_joins(as_if_large, awkward_dir, name):
    result_df = QUERIES[name](as_if_large, awkward_dir)
    assert_matches_sql(
        result_df, connect_duckdb(awkward_dir), load_equivalent_sql()[name]
    )


@pytest.mark.parametrize("order", [["id"], ["value", "id"]])
def test_hot_keys_are_reduced_before_shuffle(as_if_large, explain, order):
    df = as_if_large.range(1000).withColumns(
        {"key": F.col("id") % 3, "value": F.rand()}
    )
    _, before_shuffle = explain(keep_latest(df, ["key"], order), "simple").split(
        "Exchange"
    )
    assert re.search(
        r"HashAggregate.*partial_max_by|WindowGroupLimit.*Partial", before_shuffle
    )


def test_ranking_prunes_unused_columns(spark, sample_dir, explain):
    plan = explain(analytics.top_wili_weeks(spark, sample_dir))
    assert "struct<row_id:bigint,week_ending:date,state:string,wili_pct:double>" in plan


def test_snapshot_filter_is_pushed_down_to_scan(spark, sample_dir, explain):
    snapshot_df = curate(read_latest_snapshot(spark, sample_dir, FLU), FLU)
    assert re.search(r"PushedFilters: .*EqualTo\(snapshot_id", explain(snapshot_df))


def test_run_date_filter_skips_files_from_other_runs(spark, tmp_path):
    table_dir = tmp_path / "cdc_payloads.parquet"
    table_dir.mkdir()
    for day in (1, 2, 3):
        rows = [
            {
                "fetched_at": datetime(2025, 5, day),
                "body": make_flu_body(("ca", 202501, day)),
            }
        ]
        pq.write_table(
            make_arrow_table("cdc_payloads", rows), table_dir / f"day {day}.parquet"
        )
    run_df = landing.filter_by_run_date(
        read_table(spark, str(tmp_path), "cdc_payloads"), date(2025, 5, 2)
    )

    # Corrupt the other runs' files so that the test fails if either is opened.
    for day in (1, 3):
        (table_dir / f"day {day}.parquet").write_text("not Parquet")
    assert collect_sorted_rows(landing.extract_raw_rows(run_df, FLU), "wili") == [
        ("2",)
    ]


def test_response_body_is_parsed_once_for_entries(spark, sample_dir, explain):
    plan = explain(
        landing.extract_raw_rows(read_table(spark, sample_dir, FLU.landed_table), FLU)
    )
    assert plan.count("from_json(StructField(result") == 1


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.code)
def test_ingest_shuffles_response_bodies_once(
    as_if_large, sample_dir, tmp_path, written_plans, feed
):
    responses_df = read_table(as_if_large, sample_dir, feed.landed_table)
    landing.ingest(responses_df, feed, Lake(as_if_large, str(tmp_path)), "stamp")
    assert "".join(written_plans).count("Exchange") == 1


def test_headers_are_extracted_before_any_shuffle(
    as_if_large, sample_dir, written_plans
):
    quality.download_schema_drift(as_if_large, sample_dir)
    (plan,) = written_plans
    assert "body#" not in plan.rpartition("Exchange")[0]


def test_load_deduplicates_each_feed_once(as_if_large, awkward_dir, written_plans):
    QUERIES["load_warehouse"](as_if_large, awkward_dir)
    assert sum("partial_max_by" in plan for plan in written_plans) == len(FEEDS)


def test_refresh_scans_each_curated_csv_once_during_load(
    spark, awkward_dir, written_plans
):
    QUERIES["refresh_warehouse"](spark, awkward_dir)
    scans = re.findall(
        r"FileScan csv \[(?:epiweek|report_date)#", "".join(written_plans)
    )
    assert len(scans) == len(FEEDS)


def test_as_of_query_skips_later_snapshots_and_their_revisions(
    spark, tmp_path, explain
):
    snapshot_times = [
        datetime(2026, 4, 9),
        datetime(2026, 4, 10, 23, 59),
        datetime(2026, 4, 11),
    ]
    raw_rows = [
        (1, "202601", "1"),
        (1, "202602", "2"),
        (2, "202602", "3"),
        (3, "202602", "4"),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_snapshots=[
            {"feed": "cdc", "file_path": f"{t}.csv", "modified_at": t}
            for t in snapshot_times
        ],
        raw_cdc=[
            dict(zip(("snapshot_id", "epiweek", "wili"), row), region="ca")
            for row in raw_rows
        ],
    )
    as_of_df = QUERIES["flu_as_known_on"](spark, data_dir)
    assert re.search(r"PushedFilters: .*In\(snapshot_id, \[1,2\]", explain(as_of_df))
    assert collect_sorted_rows(as_of_df, "wili_pct", "in_curated") == [
        (1.0, False),
        (3.0, True),
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.code)
@pytest.mark.parametrize("step", [clean, curate])
def test_cleaning_codegen_stays_below_jit_limit(
    as_if_large, sample_dir, explain, step, feed
):
    generated_code = explain(
        step(read_latest_snapshot(as_if_large, sample_dir, feed), feed), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < JIT_LIMIT_BYTES
    )
