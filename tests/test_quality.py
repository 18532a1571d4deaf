"""Test data quality checks on missing, incomplete or invalid data, and approximate query accuracy."""

from datetime import date, timedelta

import pytest

from epimart.curation import export
from epimart.errors import CheckFailedError
from epimart.feeds import FLU, HOSPITAL
from epimart.quality import queries
from epimart.quality.consistency import find_stale_counts
from epimart.quality.constraints import check_keys
from epimart.quality.reports import raise_on_violations
from epimart.quality.smoke import smoke_test_datasets, smoke_test_views
from epimart.quality.validation import validate_dataset, validate_files
from epimart.warehouse.catalog import Warehouse
from tests.support import (
    query_duckdb,
    assert_same_rows,
    collect_sorted_rows,
    make_input_df,
)

DAY = date(2025, 1, 4)


def get_violation_counts(report_df):
    return dict(collect_sorted_rows(report_df, "check_name", "violations"))


def test_missing_dataset_is_reported_as_single_violation(spark, tmp_path):
    assert collect_sorted_rows(queries.validate_curated(spark, str(tmp_path))) == [
        ("flu_weekly", "missing_dataset", 1, False),
        ("hospital_daily", "missing_dataset", 1, False),
    ]
    assert collect_sorted_rows(smoke_test_datasets(spark, {FLU: None})) == [
        ("curated.flu_weekly", 0, False)
    ]


def test_checks_are_skipped_when_required_columns_are_missing(spark):
    dates_df = spark.createDataFrame(
        [("2025-01-04",), ("soon",), (None,)], "report_date string"
    )
    assert get_violation_counts(validate_dataset(spark, dates_df, HOSPITAL)) == {
        "zero_rows": 0,
        "missing_columns": 7,
        "invalid_dates": 2,
        "all_dates_invalid": 0,
    }
    assert get_violation_counts(validate_dataset(spark, dates_df, FLU)) == {
        "zero_rows": 0,
        "missing_columns": 7,
    }


def test_every_row_with_duplicate_key_counts_as_violation(spark):
    keys = [(1, "CA")] * 2 + [(None, None)] * 3 + [(None, "NY"), (1, "ca")]
    rows = [
        {"epiweek": week, "state": state, "week_ending": DAY} for week, state in keys
    ]
    violations = get_violation_counts(
        validate_dataset(spark, make_input_df(spark, "flu_reports", rows), FLU)
    )
    assert (violations["duplicate_keys"], violations["null_state"]) == (5, 3)


def test_all_file_violations_are_raised_in_one_error(spark, lake):
    export.write_csv(make_input_df(spark, "flu_reports", []), FLU, lake)
    with pytest.raises(CheckFailedError) as exc_info:
        raise_on_violations(validate_files(lake))
    assert exc_info.value.findings == [
        "dataset=flu_weekly, check_name=all_dates_invalid, violations=1",
        "dataset=flu_weekly, check_name=missing_preview, violations=1",
        "dataset=flu_weekly, check_name=zero_rows, violations=1",
        "dataset=hospital_daily, check_name=missing_dataset, violations=1",
        "dataset=hospital_daily, check_name=missing_preview, violations=1",
    ]


def test_dimension_key_constraint_violations_are_counted(spark):
    rows = [
        (1, "a", "A"),
        (1, "b", None),
        (2, "b", "B"),
        (3, None, None),
        (4, None, "C"),
    ]
    sources_df = spark.createDataFrame(
        rows, ["source_id", "source_code", "source_name"]
    )
    expected = {"primary_key": 2, "unique": 2, "not_null": 3}
    assert get_violation_counts(check_keys(sources_df, "dim_source")) == expected


def test_stale_count_streak_ends_on_changed_or_null_value(spark):
    rows = [
        {
            "state": "CA",
            "report_date": DAY + timedelta(n),
            "inpatient_beds": 9,
            "inpatient_beds_used": beds_used,
        }
        for n, beds_used in enumerate([5, 5, 6, 5, 5, 5, None, 5, 5])
    ]
    streaks_df = find_stale_counts(make_input_df(spark, "hospital_reports", rows))
    assert collect_sorted_rows(streaks_df, "start_date", "day_count") == [
        (DAY + timedelta(3), 3)
    ]


def test_smoke_test_continues_after_missing_view(spark, sample_dir):
    warehouse = Warehouse.over(spark, sample_dir)
    spark.sql(f"DROP VIEW {warehouse.name(FLU.dataset)}")
    assert collect_sorted_rows(smoke_test_views(warehouse), "target", "passed") == [
        ("analytics.flu_weekly", False),
        ("analytics.hospital_daily", True),
    ]


def test_cardinality_estimates_are_within_tolerance(spark, data_dir):
    exact_counts_sql = """
        SELECT snapshot_id, count(*), count(DISTINCT state), count(DISTINCT (state, report_date))
        FROM typed_hospital WHERE NOT landed AND state IS NOT NULL AND report_date IS NOT NULL
        GROUP BY ROLLUP (snapshot_id)"""
    expected = {row[0]: row[1:] for row in query_duckdb(data_dir, exact_counts_sql)}
    actual = queries.approx_snapshot_cardinality(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for scope, snapshot_id, row_count, *estimates in actual:
        assert scope == ("all" if snapshot_id is None else "snapshot")
        assert row_count == expected[snapshot_id][0]
        assert estimates == pytest.approx(expected[snapshot_id][1:], rel=0.03)


def test_heavy_reporters_are_states_with_at_least_one_percent_of_rows(spark, data_dir):
    expected_sql = """
        SELECT state, count(*) AS n, (sum(count(*)) OVER ())::BIGINT AS total
        FROM typed_hospital WHERE NOT landed AND state IS NOT NULL
        GROUP BY state QUALIFY n * 100 >= total"""
    actual_df = queries.approx_heavy_reporters(spark, data_dir)
    assert_same_rows(actual_df.collect(), query_duckdb(data_dir, expected_sql))
