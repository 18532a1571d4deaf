"""Test queries on small synthetic inputs against hand-computed results."""

from datetime import date, datetime

import pytest

from epimart.feeds import HOSPITAL
from epimart.named_queries import named_queries
from tests.support import assert_same_rows, write_tables

JAN = {day: date(2025, 1, day) for day in range(1, 32)}
NOON = {day: datetime(2025, 1, day, 12) for day in JAN}


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query_name, **tables: named_queries()[query_name](
        spark, write_tables(tmp_path, **tables)
    )


def rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


def snapshots(feed, *days):
    values = ((feed, f"{day}.csv", JAN[day], NOON[day]) for day in days)
    return rows("feed file_path run_date modified_at", *values)


def test_latest_wili_uses_latest_week_even_when_null(answer):
    reports = rows(
        "state week_ending wili_pct",
        *[("A", JAN[4], 9.0), ("A", JAN[11], None), ("B", JAN[4], 8.0)],
        *[("C", JAN[11], 7.0), ("C", JAN[11], 2.0)],
    )
    assert_same_rows(
        answer("kpi_latest_wili", flu_reports=reports).collect(),
        [
            ("all", None, JAN[11], 2.0),
            ("state", "A", JAN[11], None),
            ("state", "B", JAN[4], 8.0),
            ("state", "C", JAN[11], 2.0),
        ],
    )


def test_spike_alert_fires_above_three_stddevs_from_baseline_week(answer):
    # Days 1 to 5 have mean 10 and stddev 2. Day 7's baseline window covers only four of them.
    admissions = {1: 8, 2: 8, 3: 10, 4: 12, 5: 12, 7: 99, 8: 16, 9: 17}
    reports = rows(
        "state report_date covid_admissions",
        *(("A", JAN[d], admissions[d]) for d in admissions),
    )
    alerts_df = answer("admission_spike_alerts", hospital_reports=reports)
    assert_same_rows(alerts_df.collect(), [("A", JAN[9], 17, 10.0, 16.0)])


def test_reporting_delay_uses_earliest_received_report(answer):
    arrivals = [(1, 30), (1, 2), (2, 4), (3, 2), (4, 14)]
    reports = rows(
        "state report_date received_at",
        *(("A", JAN[d], NOON[received]) for d, received in arrivals),
    )
    delays_df = answer("reporting_delay", hospital_reports=reports)
    assert_same_rows(delays_df.collect(), [("hospital_daily", "A", 4, 3.0, 1, 10, 10)])


def test_gaps_and_completeness_are_bounded_by_first_and_last_report(answer):
    report_keys = [("A", 4), ("A", 25), ("A", 25), ("B", 4), ("B", 11)]
    reports = rows(
        "state week_ending", *((state, JAN[day]) for state, day in report_keys)
    )
    gaps = answer("reporting_gaps", flu_reports=reports).collect()
    assert_same_rows(gaps, [("flu_weekly", "A", JAN[4], JAN[25], 2)])
    assert_same_rows(
        answer("reporting_completeness", flu_reports=reports).drop("dataset").collect(),
        [(JAN[4], 2, 2, 100.0), (JAN[11], 1, 2, 50.0), (JAN[25], 1, 1, 100.0)],
    )


def test_rollup_computes_mean_and_bed_weighted_utilization(answer):
    facts = rows(
        "date_id location_id source_id inpatient_beds inpatient_beds_used bed_utilization_pct",
        *[(1, 1, 1, 100, 20, 20.0), (1, 2, 1, 300, 180, 60.0), (1, 3, 1, 5, 5, 100.0)],
    )
    rollup_df = answer(
        "star_rollup",
        fact_hospital_daily=facts,
        dim_date=rows("full_date year month", (JAN[1], 2025, 1)),
        dim_location=rows("state_code", "A", "B"),
        dim_source=rows("source_code", "s"),
    )
    assert_same_rows(
        rollup_df.collect(),
        [
            ("source", "s", None, None, None, 2, 40.0, 50.0),
            ("year", "s", 2025, None, None, 2, 40.0, 50.0),
            ("month", "s", 2025, 1, None, 2, 40.0, 50.0),
            ("state", "s", 2025, 1, "A", 1, 20.0, 20.0),
            ("state", "s", 2025, 1, "B", 1, 60.0, 60.0),
        ],
    )


def test_as_of_join_uses_only_flu_reports_received_by_report_date(answer):
    flu_arrivals = [(4, 10, 1.0), (11, 17, 2.0), (4, 20, 3.0), (11, 22, 4.0)]
    joined_df = answer(
        "hospital_days_with_known_flu",
        hospital_reports=rows(
            "state report_date", *(("A", JAN[day]) for day in (9, 10, 21, 22))
        ),
        flu_reports=rows(
            "state week_ending received_at wili_pct",
            *(
                ("A", JAN[week], NOON[received], wili)
                for week, received, wili in flu_arrivals
            ),
        ),
    )
    assert_same_rows(
        joined_df.select("report_date", "wili_pct").collect(),
        [(JAN[9], None), (JAN[10], 1.0), (JAN[21], 2.0), (JAN[22], 4.0)],
    )


def test_revision_history_and_backfill_track_value_changes(answer):
    revisions = [(1, "2", "50"), (2, "2.0", "50"), (3, "3.5", "200")]
    tables = {
        "raw_snapshots": snapshots("cdc", 10, 17, 24),
        "raw_cdc": rows(
            "region epiweek snapshot_id wili num_patients",
            *(("a", "202501", *rev) for rev in revisions),
        ),
    }
    history_df = answer("flu_revision_history", **tables)
    assert_same_rows(
        history_df.select("version_no", "wili_pct", "valid_from", "valid_to").collect(),
        [(1, 2.0, NOON[10], NOON[24]), (2, 3.5, NOON[24], None)],
    )
    backfill_df = answer("flu_backfill_by_lag", **tables)
    assert_same_rows(
        backfill_df.collect(), [(0, 1, 1, 1.5, 0.25), (1, 1, 1, 1.5, 0.25)]
    )


def test_snapshot_diff_ignores_formatting_differences(answer):
    raw_rows = [
        (1, "a", "5"),
        (2, " A", "5.0"),
        (1, "B", "5"),
        (2, "B", "6"),
        (1, "C", "1"),
        (2, "D"),
    ]
    diff_df = answer(
        "hospital_snapshot_diff",
        raw_snapshots=snapshots("hhs", 2, 3),
        raw_hhs=rows(
            "date inpatient_beds snapshot_id state inpatient_beds_used",
            *(("2025-01-01", "10", *row) for row in raw_rows),
        ),
    )
    assert_same_rows(
        diff_df.drop("report_date").collect(),
        [
            ("B", "revised", 5, 6, 50.0, 60.0),
            ("C", "removed", 1, None, 10.0, None),
            ("D", "added", None, None, None, None),
        ],
    )


def test_download_checks_apply_to_available_columns(answer):
    bodies = [
        ",".join(HOSPITAL.raw_columns) + "\nA,2025-01-01",
        "date,state\n2025-01-01,A\n2025-01-01, a\nsoon,NA",
        "state\nA",
    ]
    assert_same_rows(
        answer(
            "dq_download_checks", hhs_downloads=rows("body", *zip(bodies))
        ).collect(),
        [
            (1, 1, 0, 0, False, 0, 0, True),
            (2, 3, 5, 1, False, 1, 2, False),
            (3, 1, 6, None, None, 0, None, False),
        ],
    )


def test_schema_drift_detects_dropped_and_reordered_columns(answer):
    downloads = rows(
        "fetched_at body",
        (NOON[1], '\N{BYTE ORDER MARK}\r\n\na,"b"\r\nx,y'),
        *[(NOON[1], "b,a"), (NOON[2], "b\nz"), (NOON[2], "\n")],
    )
    assert_same_rows(
        answer("download_schema_drift", hhs_downloads=downloads).collect(),
        [
            (JAN[1], "a", 2, 2, 1, 2),
            (JAN[1], "b", 2, 2, 1, 2),
            (JAN[2], "a", 1, 0, None, None),
            (JAN[2], "b", 1, 1, 1, 1),
        ],
    )
