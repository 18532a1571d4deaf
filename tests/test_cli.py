"""Tests for the CLI commands and their exit codes. The responses are synthetic."""

import os
import uuid
from datetime import date, datetime, timezone
from itertools import product

import pytest

from epimart.cli import main
from epimart.feeds import FEEDS, FLU, HOSPITAL
from epimart.sources.database import URL_SETTING, Database
from tests.support import (
    make_flu_body,
    make_hospital_body,
    collect_sorted_rows,
    write_tables,
)

FLU_BODY = make_flu_body(("ca", 202501, 1.5), ("ny", 202601, 2.5))
HOSPITAL_BODY = make_hospital_body("ca,2025-01-03,10,5", "CA,2025-01-03,10,9")


@pytest.fixture
def data(tmp_path):
    input_dir = write_tables(
        tmp_path / "data",
        cdc_payloads=[
            {"body": FLU_BODY},
            {"body": '{"result": -1, "message": "slow down"}'},
        ],
        hhs_downloads=[{"body": HOSPITAL_BODY}],
    )
    return ["--data", input_dir]


@pytest.fixture
def in_lake(lake):
    return ["--lake", lake.root]


@pytest.fixture
def in_warehouse(in_lake):
    return [*in_lake, "--prefix", f"test_{uuid.uuid4().hex}_"]


def test_pipeline_steps_run_individually(
    data, in_lake, in_warehouse, empty_dir, capsys
):
    for downstream_command in (
        ["curate", *in_lake],
        ["validate", *in_lake],
        ["load", *in_warehouse],
    ):
        assert main(downstream_command) == 1
    assert main(["ingest", *in_lake, *data]) == 0
    assert "slow down" in capsys.readouterr().out
    assert main(["curate", *in_lake]) == 0
    assert main(["use-samples", *in_lake]) == 0
    capsys.readouterr()
    assert main(["validate", *in_lake]) == 0
    assert "2026-01-03" in capsys.readouterr().out
    assert main(["smoke-test", *in_lake]) == 0
    assert main(["smoke-test", "--warehouse", *in_warehouse]) == 1
    assert main(["load", *in_warehouse]) == 0
    assert main(["repair-epiweeks", *in_warehouse]) == 0
    assert main(["load", "--merge", *in_warehouse]) == 0
    assert main(["repair-facts", *in_warehouse]) == 0
    assert main(["load", *in_warehouse, "--data", empty_dir]) == 1
    assert main(["smoke-test", "--warehouse", *in_warehouse]) == 0
    capsys.readouterr()
    statement = (
        f"SELECT bed_utilization_pct FROM {in_warehouse[-1]}analytics.hospital_daily"
    )
    assert main(["sql", statement, *in_warehouse]) == 0
    assert "90.0" in capsys.readouterr().out
    assert main(["load", *in_warehouse, "--data", empty_dir, "--allow-empty"]) == 0
    assert main(["smoke-test", "--warehouse", *in_warehouse]) == 1


def test_backfill_applies_region_week_and_row_limit_options(
    lake, in_warehouse, tmp_path
):
    snapshot_metadata = {
        "run_date": date(2025, 6, 1),
        "modified_at": datetime(2025, 6, 1),
    }
    input_dir = write_tables(
        tmp_path / "archive",
        raw_snapshots=[
            {"feed": f.code, "file_path": f"{f.code}.csv", **snapshot_metadata}
            for f in FEEDS
        ],
        raw_cdc=[
            {"snapshot_id": 1, "region": region, "epiweek": f"20250{week}"}
            for region, week in product(["ca", "ny"], "123")
        ],
        raw_hhs=[
            {"snapshot_id": 2, "state": state, "date": f"2025-01-0{day}"}
            for state, day in product(["CA", "NY"], "123")
        ],
    )
    command = [
        "backfill",
        *in_warehouse,
        "--data",
        input_dir,
        "--row-limit",
        "3",
        "--regions",
    ]
    assert main([*command, "tx"]) == 1
    assert (
        main([*command, "ny", "--first-week", "202502", "--last-week", "202502"]) == 0
    )
    assert collect_sorted_rows(lake.curated(FLU).read(), "state", "epiweek") == [
        ("NY", 202502)
    ]
    hospital_keys = collect_sorted_rows(lake.curated(HOSPITAL).read(), *HOSPITAL.grain)
    assert [(state, day.day) for state, day in hospital_keys] == [
        ("CA", 2),
        ("CA", 3),
        ("NY", 3),
    ]


def test_publish_after_refresh_requires_database_url(
    spark, data, in_lake, in_warehouse
):
    assert main(["refresh", "--warehouse", *in_warehouse, *data]) == 0
    assert main(["publish", *in_lake]) == 1
    spark.conf.set(URL_SETTING, Database.trial(spark).url)
    try:
        assert main(["publish", *in_lake]) == 0
    finally:
        spark.conf.unset(URL_SETTING)


def test_run_succeeds_only_for_dates_with_responses(
    lake, data, in_lake, in_warehouse, empty_dir
):
    assert main(["ingest", *in_lake, *data, "--run-date", "2025-05-31"]) == 1
    assert main(["refresh", *in_lake, "--data", empty_dir]) == 1
    daily_command = ["daily", *in_warehouse, *data, "--retry-delay", "0", "--run-date"]
    assert main([*daily_command, "2025-05-31"]) == 1
    assert main([*daily_command, "2025-06-01", "--calendar", "MMWR"]) == 0
    assert (
        str(collect_sorted_rows(lake.curated(FLU).read(), "week_ending")[-1][0])
        == "2026-01-10"
    )


def test_validate_reports_all_failed_checks_before_exiting(spark, awkward_dir, capsys):
    assert main(["validate", "--data", awkward_dir]) == 1
    assert capsys.readouterr().err.count("violations=") == 6


def test_raw_files_can_be_ingested_or_curated_directly(lake, in_lake, tmp_path):
    for name, body in {
        "cdc/2025-06-01/a.json": FLU_BODY,
        "hhs/2025-06-01/a.csv": HOSPITAL_BODY,
    }.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(body)
        mtime = datetime(2025, 6, 1, 12, tzinfo=timezone.utc).timestamp()
        os.utime(tmp_path / name, (mtime, mtime))
    assert (
        main(["ingest", *in_lake, "--files", str(tmp_path), "--run-date", "2025-06-01"])
        == 0
    )
    assert main(["curate", *in_lake, "--feed", "cdc", "--calendar", "MMWR"]) == 0
    assert main(["curate", *in_lake, "--feed", "hhs", "--files", str(tmp_path)]) == 0
    weeks = collect_sorted_rows(lake.curated(FLU).read(), "week_ending")
    assert [str(week) for (week,) in weeks] == ["2025-01-04", "2026-01-10"]
    assert collect_sorted_rows(
        lake.curated(HOSPITAL).read(), "state", "inpatient_beds_used"
    ) == [("CA", 9)]


def test_audit_recover_merge_stream_and_query_commands(
    spark, in_lake, in_warehouse, awkward_dir, tmp_path
):
    data_args = ["--data", awkward_dir]
    output_path = str(tmp_path / "answer")
    assert main(["audit", *in_lake, *data_args, "--feed", "cdc"]) == 0
    assert main(["recover", *in_lake, *data_args]) == 0
    assert main(["recover", *in_lake, *data_args, "--date-layouts", "MM/YY"]) == 1
    assert main(["merge-history", *in_lake, *data_args]) == 0
    assert main(["stream", "hospital_facts", *in_warehouse, *data_args]) == 0
    assert main(["query", "top_wili_weeks", *data_args, "--output", output_path]) == 0
    assert spark.read.parquet(output_path).count() == 10
    assert main(["query", "top_wili_weeks", *data_args, "--output", output_path]) == 1
