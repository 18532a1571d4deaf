"""Tests for cleaning, exporting and merging raw snapshots. The dirty rows are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from epimart.curation import audit, export, history
from epimart.curation.clean import curate
from epimart.curation.inputs import read_latest_snapshot
from epimart.equivalent_sql import load_equivalent_sql
from epimart.errors import MissingInputError
from epimart.feeds import FEEDS, FLU, HOSPITAL
from epimart.functions.dates import WeekCalendar
from epimart.lake import Lake
from epimart.sources import csv_files
from epimart.sources.tables import read_with_inferred_schema, read_table
from tests.support import (
    assert_matches_sql,
    read_csv_lines,
    connect_duckdb,
    collect_sorted_rows,
)


@pytest.fixture
def raw_flu(spark):
    rows = [
        (1, " ca ", "202448", "4.4321", "10"),
        (2, "CA", "202448", "n/a", "11"),
        (3, "\tny", "202501.0", "1.0625", "3.0"),
        (4, "tx", "bad", "1", "1"),
        (5, None, "202448", "1", "1"),
        (6, "fl", "202553", "2", "1"),
        (7, "fl", "202601", "3", "2.5"),
    ]
    return spark.createDataFrame(
        rows, ["row_id", "region", "epiweek", "wili", "num_ili"]
    )


@pytest.fixture
def raw_hospital(spark):
    rows = [
        (1, "2024-04-27T00:00:00.000", "ak", "1000", "700"),
        (2, "2024-04-27T12:00:00.000", " AK", "800", "1"),
        (3, "2024-04-26T00:00:00.000", "AK", "0", "5"),
        (4, "2024-02-30T00:00:00.000", "AK", "10", "5"),
        (5, "2024-04-26", "CA", "2.5", "3000000000"),
    ]
    columns = ["row_id", "date", "state", "inpatient_beds", "inpatient_beds_used"]
    return spark.createDataFrame(rows, columns)


def test_curate_cleans_flu_rows_and_keeps_last_duplicate(raw_flu):
    assert collect_sorted_rows(curate(raw_flu, FLU)) == [
        (202448, date(2024, 11, 30), "CA", None, None, 11, None),
        (202501, date(2025, 1, 4), "NY", None, 1.062, 3, None),
        (202601, date(2026, 1, 3), "FL", None, 3.0, 3, None),
    ]


def test_mmwr_calendar_keeps_week_53_missing_from_iso(raw_flu):
    florida_df = curate(raw_flu, FLU, calendar=WeekCalendar.MMWR).filter("state = 'FL'")
    assert collect_sorted_rows(florida_df, "epiweek", "week_ending") == [
        (202553, date(2026, 1, 3)),
        (202601, date(2026, 1, 10)),
    ]


@pytest.mark.parametrize("column", ["region", "epiweek"])
def test_curate_raises_on_missing_key_column(raw_flu, column):
    with pytest.raises(MissingInputError, match=column):
        curate(raw_flu.drop(column), FLU)


def test_curate_raw_overwrites_output_and_returns_report(raw_hospital, lake):
    export.curate_raw(raw_hospital.filter("row_id = 1"), HOSPITAL, lake)
    report = export.curate_raw(raw_hospital, HOSPITAL, lake)
    assert (report.rows_kept, report.rows_dropped, report.states) == (3, 2, 2)
    assert (report.first_date, report.last_date) == (
        date(2024, 4, 26),
        date(2024, 4, 27),
    )
    expected = [
        ",".join(HOSPITAL.columns),
        "2024-04-26,AK,0,5,,,,",
        "2024-04-27,AK,800,1,0.12,,,",
        "2024-04-26,CA,3,,1.2E11,,,",
    ]
    assert (
        read_csv_lines(report.path)
        == read_csv_lines(lake.preview(HOSPITAL).path())
        == [expected]
    )


def test_export_is_globally_sorted_and_preview_has_first_rows(
    spark, tmp_path, sample_dir, monkeypatch
):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 300)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lake = Lake(session, str(tmp_path))
    report = export.curate_raw(
        read_latest_snapshot(session, sample_dir, FLU), FLU, lake
    )

    files = read_csv_lines(report.path)
    lines = [line for file in files for line in file[1:]]
    assert len(files) > 8 and len(lines) == report.rows_kept
    assert lines == sorted(
        lines, key=lambda line: (line.split(",")[2], line.split(",")[1])
    )
    assert read_csv_lines(lake.preview(FLU).path()) == [[files[0][0], *lines[:100]]]


def test_load_samples_copies_previews_to_curated_datasets(raw_flu, raw_hospital, lake):
    export.write_preview(curate(raw_flu, FLU), FLU, lake)
    with pytest.raises(MissingInputError):
        export.load_samples(lake)
    export.write_preview(curate(raw_hospital, HOSPITAL), HOSPITAL, lake)
    export.load_samples(lake)
    for feed in FEEDS:
        assert collect_sorted_rows(lake.curated(feed).read()) == collect_sorted_rows(
            lake.preview(feed).read()
        )


def test_load_samples_accepts_external_csv_files(lake, tmp_path):
    lines = {
        FLU: "202501,2025-01-04,CA,1.5,,3.0,200.0",
        HOSPITAL: "2025-01-04,CA,4,2,50.0,,1,0.0",
    }
    for feed, line in lines.items():
        header = ",".join(feed.columns)
        (tmp_path / f"{feed.dataset}_sample.csv").write_text(f"{header}\r\n{line}\r\n")
    export.load_samples(lake, str(tmp_path))
    expected_row = (202501, date(2025, 1, 4), "CA", 1.5, None, 3, 200)
    assert collect_sorted_rows(lake.curated(FLU).read()) == [expected_row]
    assert read_csv_lines(lake.preview(HOSPITAL).path())[0][1:] == [lines[HOSPITAL]]


def test_rows_with_bad_keys_are_quarantined_unchanged(raw_flu, lake):
    assert collect_sorted_rows(audit.quarantine_bad_keys(raw_flu, FLU, lake)) == [
        (4, "tx", "bad", "1", "1", "bad_period"),
        (5, None, "202448", "1", "1", "bad_state"),
        (6, "fl", "202553", "2", "1", "bad_period"),
    ]


def test_history_merge_is_incremental_and_order_independent(spark, lake, awkward_dir):
    raw_df = read_with_inferred_schema(spark, awkward_dir, "raw_hhs")
    manifest_df = read_table(spark, awkward_dir, "raw_snapshots")
    received_ids = []
    for snapshot_id in (22, 21, 23, 20):
        received_ids.append(snapshot_id)
        new_rows_df = raw_df.filter(F.col("snapshot_id") == snapshot_id)
        received_manifest_df = manifest_df.filter(
            F.col("snapshot_id").isin(received_ids)
        )
        assert history.merge_snapshots(new_rows_df, received_manifest_df, lake) == [
            snapshot_id
        ]
    assert history.merge_snapshots(raw_df, manifest_df, lake) == []
    expected_sql = load_equivalent_sql()["hospital_history_merge"]
    assert_matches_sql(
        history.history_table(lake).read(), connect_duckdb(awkward_dir), expected_sql
    )
