"""Tests for what SQL parity does not cover: ordering, parameters, approximations, other inputs."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

from epimart.analytics import blending, dashboard, flu, hospital, queries
from epimart.feeds import FLU
from epimart.warehouse.load import load_extracts
from tests.support import query_duckdb, collect_sorted_rows, make_input_df

SATURDAY = date(2025, 1, 4)


def make_flu_reports(spark, **wili_by_state):
    rows = [
        {"state": state, "week_ending": SATURDAY + timedelta(7 * n), "wili_pct": value}
        for state, values in wili_by_state.items()
        for n, value in enumerate(values)
    ]
    return make_input_df(spark, "flu_reports", rows)


def days(spark, utilization_pcts):
    rows = [
        {
            "state": "CA",
            "report_date": SATURDAY + timedelta(n),
            "bed_utilization_pct": value,
        }
        for n, value in enumerate(utilization_pcts)
    ]
    return make_input_df(spark, "hospital_reports", rows)


def test_mean_illness_by_state_sorts_descending_for_table_and_view(spark, warehouse):
    flu_df = make_flu_reports(spark, AK=[None], CA=[1.004, 1.006], NY=[2.0, None])
    load_extracts(warehouse, {FLU: flu_df})
    expected = [("NY", 2.0, 1), ("CA", 1.01, 2), ("AK", None, 0)]
    assert dashboard.mean_illness_by_state(flu_df).collect() == expected
    assert dashboard.mean_illness_by_state(warehouse.view(FLU)).collect() == expected


def test_chart_states_and_smoothing_weight_are_configurable(spark):
    flu_df = make_flu_reports(spark, WA=[1.0, 3.0], CA=[2.0])
    assert collect_sorted_rows(dashboard.illness_chart(flu_df, ["WA"]), "wili_wa") == [
        (1.0,),
        (3.0,),
    ]
    smoothed_df = flu.smooth_illness(flu_df.filter("state = 'WA'"), weight=0.5)
    assert collect_sorted_rows(smoothed_df, "smoothed") == [(1.0,), (2.0,)]


def test_strain_threshold_is_configurable(spark):
    episodes_df = hospital.find_strain_episodes(
        days(spark, [80.0, 85.0, 85.0, None, 99.0]), threshold=80
    )
    assert collect_sorted_rows(episodes_df, "day_count", "peak_date") == [
        (1, SATURDAY + timedelta(4)),
        (3, SATURDAY + timedelta(1)),
    ]


def test_correlation_is_null_for_constant_series_with_missing_days(spark):
    constant_df = days(spark, [70.1 if n % 11 else None for n in range(120)])
    aligned_df = blending.align_feeds_by_week(
        make_flu_reports(spark, CA=[float(n % 5) for n in range(20)]), constant_df
    )
    assert (
        collect_sorted_rows(
            blending.compute_lag_correlations(aligned_df), "correlation"
        )
        == [(None,)] * 5
    )


def test_approx_monthly_quantiles_are_within_rank_error(spark, data_dir):
    monthly_sql = """
        SELECT date_trunc('month', report_date)::DATE, list(pct ORDER BY pct)
        FROM utilization WHERE pct IS NOT NULL GROUP BY ALL"""
    values_by_month = dict(query_duckdb(data_dir, monthly_sql))
    actual = queries.approx_utilization_quantiles(spark, data_dir).collect()
    assert len(actual) == len(values_by_month)
    for month, count, *estimates in actual:
        values = values_by_month[month]
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.001) * count + 1
            assert bisect_right(values, estimate) >= (quantile - 0.001) * count - 1
