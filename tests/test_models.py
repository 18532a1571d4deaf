"""Test models against brute-force references and held-out data, and check for data leakage."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from epimart.curation.inputs import read_current_reports, read_curated_snapshots
from epimart.feeds import FLU, HOSPITAL
from epimart.models import (
    effects,
    forecast,
    imputation,
    intensity,
    nowcast,
    queries,
    regression,
    seasons,
    strain,
)
from tests.support import (
    query_duckdb,
    assert_same_rows,
    collect_sorted_rows,
    get_sample_data_dir,
    make_input_df,
)

SEASON_CURVES_SQL = """
    SELECT state, season::INT, list(mean ORDER BY month_no) FROM (
        SELECT state, year(week_ending - INTERVAL 9 MONTH) AS season,
               (month(week_ending) + 2) % 12 AS month_no, avg(wili_pct) AS mean
        FROM illness WHERE wili_pct IS NOT NULL GROUP BY ALL
    ) WHERE month_no < 7 GROUP BY ALL HAVING count(*) = 7
"""
NON_NULL_WEEKS_SQL = "FROM illness WHERE wili_pct IS NOT NULL ORDER BY ALL"


def make_flu_reports(spark, wili_by_state, first=date(2022, 10, 1)):
    rows = [
        {"state": state, "week_ending": first + timedelta(7 * n), "wili_pct": value}
        for state, values in wili_by_state.items()
        for n, value in enumerate(values)
    ]
    return make_input_df(spark, "flu_reports", rows)


def halve_column_where(df, column, condition):
    return df.withColumn(
        column, F.when(condition, F.col(column) * 0.5).otherwise(F.col(column))
    )


@pytest.mark.parametrize(("scale", "cell_size"), [("sf0.001", 1024), ("sf0.1", 30)])
def test_similar_seasons_match_brute_force(spark, scale, cell_size):
    data_dir = get_sample_data_dir(scale)
    curves = {
        (state, season): curve
        for state, season, curve in query_duckdb(data_dir, SEASON_CURVES_SQL)
    }
    actual = seasons.find_similar_seasons(
        read_current_reports(spark, data_dir, FLU), 5, cell_size
    ).collect()

    expected = []
    for (state, season), curve in curves.items():
        earlier_curves = (other for (_, year), other in curves.items() if year < season)
        nearest = sorted(math.dist(curve, other) for other in earlier_curves)[:5]
        expected += [
            (state, season, rank, distance)
            for rank, distance in enumerate(nearest, start=1)
        ]
    assert_same_rows(
        [(r.state, r.season, r.place, r.distance) for r in actual], expected
    )
    for row in actual:
        matched_curve = curves[row.match_state, row.match_season]
        assert row.distance == pytest.approx(
            math.dist(curves[row.state, row.season], matched_curve)
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_clusters_are_compact_and_converged(spark, scale):
    data_dir = get_sample_data_dir(scale)
    curves = sorted(query_duckdb(data_dir, SEASON_CURVES_SQL))
    actual = collect_sorted_rows(queries.cluster_flu_seasons(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in curves]

    normalized = np.array([np.array(curve) / sum(curve) for _, _, curve in curves])
    labels = np.array([row[2] for row in actual])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [normalized[labels == label].mean(axis=0) for label in range(4)]
    )
    distances = np.linalg.norm(normalized[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(normalized)), labels]
    assert [row[3] for row in actual] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (assigned_distances**2).sum() <= 0.5 * (
        (normalized - normalized.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_cluster_count_is_limited_by_distinct_curves(spark, distinct):
    duplicates = {f"copy{n}": [1.0] * 31 for n in range(300)}
    variants = {f"other{n}": [1.0 + 10.0**-n] + [1.0] * 30 for n in range(1, distinct)}
    clusters_df = seasons.cluster_seasons(
        make_flu_reports(spark, {**duplicates, **variants, "zero": [0.0] * 31})
    )
    assert clusters_df.count() == 299 + distinct
    assert clusters_df.select("cluster_id").distinct().count() == distinct


def assert_effects_fit(effect_rows, observed):
    observed_pdf = pd.DataFrame(observed, columns=["state", "week", "value"]).astype(
        {"week": str}
    )
    log_effects = {(row.kind, row.member): math.log(row.effect) for row in effect_rows}
    observed_pdf["residual"] = [
        math.log(value) - log_effects["state", state] - log_effects["week", week]
        for state, week, value in observed_pdf.itertuples(index=False)
    ]
    for kind in ("state", "week"):
        assert observed_pdf.groupby(kind).residual.mean().abs().max() < 1e-5
        counts = {
            row.member: row.observations for row in effect_rows if row.kind == kind
        }
        assert counts == observed_pdf.groupby(kind).size().to_dict()
    assert (
        abs(np.mean([log for (kind, _), log in log_effects.items() if kind == "state"]))
        < 1e-9
    )


def test_week_and_state_effects_have_zero_mean_residuals(spark, data_dir):
    actual = queries.coverage_adjusted_wili(spark, data_dir).collect()
    assert_effects_fit(
        actual, query_duckdb(data_dir, "FROM illness WHERE wili_pct > 0")
    )


def test_effects_fit_states_with_minimal_or_no_overlap(spark):
    staggered_series = {
        f"S{n}": [None] * n + [1.0 + n % 3, 5.0 - n % 2] for n in range(12)
    }
    flu_df = make_flu_reports(
        spark, {**staggered_series, "apart": [None] * 30 + [2.0, 7.0]}
    )
    observed = collect_sorted_rows(
        flu_df.where("wili_pct > 0"), "state", "week_ending", "wili_pct"
    )
    assert_effects_fit(effects.fit_week_and_state_effects(flu_df).collect(), observed)


def test_capacity_change_points_match_reference_dynamic_program(spark, data_dir):
    series = query_duckdb(
        data_dir,
        """SELECT state, list(report_date ORDER BY report_date),
                  list(inpatient_beds ORDER BY report_date)
           FROM hospital WHERE inpatient_beds > 0 GROUP BY state""",
    )
    expected = []
    for state, days, beds in series:
        sums, squares = (
            np.cumsum([0, *np.log(beds) ** power]).tolist() for power in (1, 2)
        )
        best = {0: (0.0, [0])}
        for end in range(7, len(beds) + 1):
            cost, boundaries = min(
                (
                    cost
                    + squares[end]
                    - squares[start]
                    - (sums[end] - sums[start]) ** 2 / (end - start),
                    boundaries,
                )
                for start, (cost, boundaries) in best.items()
                if end - start >= 7
            )
            best[end] = (cost + 0.05, [*boundaries, end])
        boundaries = best[len(beds)][1] if len(beds) >= 7 else [0, len(beds)]
        expected += [
            (
                state,
                days[start],
                days[end - 1],
                end - start,
                sum(beds[start:end]) / (end - start),
            )
            for start, end in zip(boundaries, boundaries[1:])
        ]
    assert_same_rows(
        queries.capacity_change_points(spark, data_dir).collect(), expected
    )


def test_seasonal_baselines_match_least_squares(spark, sample_dir):
    weekly_pdf = pd.DataFrame(
        query_duckdb(sample_dir, NON_NULL_WEEKS_SQL), columns=["state", "week", "value"]
    )
    expected = []
    for state, rows in weekly_pdf.groupby("state"):
        if len(rows) >= 52:
            t = np.array(
                [(week - date(2020, 1, 1)).days / 365.25 for week in rows.week]
            )
            design = np.column_stack(
                [t**0, t, np.sin(2 * np.pi * t), np.cos(2 * np.pi * t)]
            )
            fitted = design @ np.linalg.lstsq(design, rows.value, rcond=None)[0]
            margin = 1.645 * math.sqrt(
                ((rows.value - fitted) ** 2).sum() / (len(rows) - 4)
            )
            expected += zip(rows.state, rows.week, rows.value, fitted, fitted + margin)
    assert_same_rows(queries.seasonal_baseline(spark, sample_dir).collect(), expected)


def test_every_origin_week_has_a_forecast(spark, data_dir):
    forecasts_df = queries.forecast_wili(spark, data_dir)
    expected_sql = """
        SELECT i.state, i.week_ending, i.week_ending + 14, t.wili_pct FROM illness i
        LEFT JOIN illness t ON t.state = i.state AND t.week_ending = i.week_ending + 14
        WHERE i.wili_pct IS NOT NULL AND i.week_ending >= '2025-07-01'"""
    assert_same_rows(
        forecasts_df.drop("forecast").collect(), query_duckdb(data_dir, expected_sql)
    )
    assert all(0 <= row.forecast < math.inf for row in forecasts_df.collect())


def test_forecasts_beat_persistence_baseline_without_leakage(spark, sample_dir):
    flu_df = read_current_reports(spark, sample_dir, FLU)
    forecasts = forecast.backtest_forecasts(flu_df).collect()
    observed = {
        (state, week): value
        for state, week, value in query_duckdb(sample_dir, NON_NULL_WEEKS_SQL)
    }
    scored = [row for row in forecasts if row.actual is not None]
    error = sum(abs(row.forecast - row.actual) for row in scored)
    assert error < 0.85 * sum(
        abs(observed[row.state, row.origin_week] - row.actual) for row in scored
    )

    cutoff = date(2025, 7, 12)
    perturbed_df = forecast.backtest_forecasts(
        halve_column_where(flu_df, "wili_pct", F.col("week_ending") > cutoff)
    )
    assert_same_rows(
        perturbed_df.where(F.col("origin_week") <= cutoff).drop("actual").collect(),
        [row[:4] for row in forecasts if row.origin_week <= cutoff],
    )


def test_every_day_with_utilization_has_a_strain_probability(spark, data_dir):
    predictions_df = queries.predict_bed_strain(spark, data_dir)
    expected_sql = """
        SELECT u.state, u.report_date, t.pct >= 90 FROM utilization u
        LEFT JOIN utilization t ON t.state = u.state AND t.report_date = u.report_date + 7
        WHERE u.pct IS NOT NULL AND u.report_date >= '2024-12-01'"""
    assert_same_rows(
        predictions_df.drop("probability").collect(),
        query_duckdb(data_dir, expected_sql),
    )
    assert all(0 <= row.probability <= 1 for row in predictions_df.collect())


def test_strain_model_meets_auc_and_brier_targets_without_leakage(spark, sample_dir):
    hospital_df, flu_df = (
        read_current_reports(spark, sample_dir, feed) for feed in (HOSPITAL, FLU)
    )
    predictions_df = strain.backtest_strain(hospital_df, flu_df)
    scored = (
        predictions_df.join(hospital_df, HOSPITAL.grain)
        .dropna(subset="strained")
        .toPandas()
    )
    labels = scored.strained.astype(float)
    positives = labels.sum()
    negatives = (1 - labels).sum()
    rank_sum = scored.probability.rank()[scored.strained].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (positives * negatives) >= 0.9
    persistence_error = ((scored.bed_utilization_pct >= 90) != scored.strained).mean()
    assert ((scored.probability - labels) ** 2).mean() < persistence_error

    cutoff = date(2024, 12, 3)
    perturbed_df = strain.backtest_strain(
        halve_column_where(
            hospital_df, "bed_utilization_pct", F.col("report_date") > cutoff
        ),
        halve_column_where(
            flu_df, "wili_pct", F.col("week_ending") > cutoff - timedelta(7)
        ),
    )
    truncated_dfs = [
        df.where(F.col("report_date") <= cutoff).drop("strained")
        for df in (predictions_df, perturbed_df)
    ]
    assert_same_rows(truncated_dfs[0].collect(), truncated_dfs[1].collect())


def test_nowcasts_beat_initial_reports_without_revision_leakage(spark, sample_dir):
    expected = query_duckdb(
        sample_dir,
        """SELECT state, epiweek, first(wili_pct ORDER BY age DESC) AS first_wili,
                  first(wili_pct ORDER BY age), first(run_date - week_ending ORDER BY age)
           FROM published_flu WHERE week_ending >= '2026-03-14' GROUP BY ALL
           HAVING first_wili IS NOT NULL
              AND first(run_date - week_ending ORDER BY age DESC) BETWEEN 0 AND 14""",
    )
    snapshots_df = read_curated_snapshots(spark, sample_dir, FLU)
    nowcasts = nowcast.backtest_nowcasts(snapshots_df).collect()
    assert_same_rows(
        [(*row[:3], row.latest_wili) for row in nowcasts], [row[:4] for row in expected]
    )

    finalized_keys = {
        row[:2] for row in expected if row[3] is not None and row[4] >= 42
    }
    scored = [row for row in nowcasts if row[:2] in finalized_keys]
    error = sum(abs(row.nowcast - row.latest_wili) for row in scored)
    assert error <= 0.5 * sum(abs(row.first_wili - row.latest_wili) for row in scored)

    is_revision = F.expr(
        "week_ending >= '2026-03-14' AND datediff(run_date, week_ending) > 14"
    )
    perturbed_df = nowcast.backtest_nowcasts(
        halve_column_where(snapshots_df, "wili_pct", is_revision)
    )
    assert_same_rows(
        perturbed_df.drop("latest_wili").collect(), [row[:4] for row in nowcasts]
    )


def test_every_missing_bed_count_is_imputed(spark, data_dir):
    imputed_df = queries.impute_beds_used(spark, data_dir)
    expected_sql = """
        SELECT state, report_date, inpatient_beds, inpatient_beds_used FROM hospital
        WHERE inpatient_beds > 0 AND (inpatient_beds_used IS NULL OR day(report_date) = 15)"""
    assert_same_rows(
        imputed_df.drop("estimate").collect(), query_duckdb(data_dir, expected_sql)
    )
    assert all(0 <= row.estimate < math.inf for row in imputed_df.collect())


def test_imputation_beats_state_mean_without_holdout_leakage(spark, sample_dir):
    state_means_sql = """
        SELECT state, avg(inpatient_beds_used / inpatient_beds) FROM hospital
        WHERE inpatient_beds > 0 AND day(report_date) <> 15 GROUP BY state"""
    state_means = dict(query_duckdb(sample_dir, state_means_sql))
    hospital_df = read_current_reports(spark, sample_dir, HOSPITAL)
    estimates = imputation.backtest_imputation(hospital_df).collect()
    scored = [
        row
        for row in estimates
        if row.actual is not None and state_means.get(row.state)
    ]
    error = sum(abs(row.estimate - row.actual) / row.inpatient_beds for row in scored)
    assert error <= 0.7 * sum(
        abs(state_means[r.state] - r.actual / r.inpatient_beds) for r in scored
    )

    for column in ("inpatient_beds_used", "bed_utilization_pct"):
        hospital_df = halve_column_where(
            hospital_df, column, F.dayofmonth("report_date") == 15
        )
    perturbed_df = imputation.backtest_imputation(hospital_df)
    assert_same_rows(
        perturbed_df.drop("actual").collect(), [row[:4] for row in estimates]
    )


def moving_epidemic_thresholds(past_seasons):
    pre_epidemic, epidemic = [], []
    top_n = math.ceil(30 / len(past_seasons))
    for values in past_seasons:
        rolling_sums = [
            np.convolve(values, np.ones(n), "valid") for n in range(1, len(values) + 1)
        ]
        gains = np.diff([sums.max() for sums in rolling_sums])
        length = 1 + int(np.argmax(np.append(gains, 0) < 0.028 * sum(values)))
        start = int(rolling_sums[length - 1].argmax())
        pre_epidemic += sorted(values[:start], reverse=True)[:top_n]
        epidemic += sorted(values[start : start + length], reverse=True)[:top_n]
    log_values = np.log([value for value in epidemic if value > 0])
    if len(log_values) < 3:
        return np.full(4, math.nan)
    onset = (
        np.mean(pre_epidemic) + 1.645 * np.std(pre_epidemic, ddof=1)
        if len(pre_epidemic) >= 3
        else math.nan
    )
    thresholds = np.exp(
        log_values.mean() + np.array([-0.253, 1.282, 1.960]) * log_values.std(ddof=1)
    )
    return np.maximum.accumulate([onset, *thresholds])


def test_intensity_thresholds_match_reference_implementation(spark, sample_dir):
    past_seasons_sql = """
        SELECT state, list(weeks) FROM (
            SELECT state, list(wili_pct ORDER BY week_ending) AS weeks FROM illness
            WHERE wili_pct >= 0 AND week_ending < '2025-10-01'
            GROUP BY state, year(week_ending - INTERVAL 9 MONTH)
        ) GROUP BY state"""
    expected = {
        state: moving_epidemic_thresholds(past)
        for state, past in query_duckdb(sample_dir, past_seasons_sql)
    }
    actual = queries.epidemic_intensity_thresholds(spark, sample_dir).collect()

    current_season_sql = (
        "FROM illness WHERE wili_pct >= 0 AND week_ending >= '2025-10-01'"
    )
    weeks = [(row.state, row.week_ending, row.wili_pct) for row in actual]
    assert_same_rows(weeks, query_duckdb(sample_dir, current_season_sql))
    for row in actual:
        thresholds = [row[name] for name in intensity.THRESHOLDS]
        has_state_thresholds = (
            row.state in expected and not np.isnan(expected[row.state]).any()
        )
        assert row.basis == ("state" if has_state_thresholds else "pooled")
        assert not has_state_thresholds or thresholds == pytest.approx(
            expected[row.state]
        )
        assert (
            row.intensity == intensity.GRADES[sum(row.wili_pct > t for t in thresholds)]
        )


def test_onset_requires_two_weeks_and_new_states_use_pooled_thresholds(spark):
    past = [1.0, 1.1, 0.9] * 4 + [5.0, 7.0, 9.0, 7.0, 5.0] + [1.0] * 36
    current = [1.0, 3.0, 1.0, 4.0, 8.0, 30.0]
    flu_df = make_flu_reports(
        spark, {"OLD": past + current, "NEW": [None] * len(past) + current}
    )
    actual = (
        intensity.grade_season_intensity(flu_df)
        .orderBy("state", "week_ending")
        .collect()
    )
    expected_grades = ["baseline", "low", "baseline", "low", "medium", "very_high"]
    assert [row.intensity for row in actual] == expected_grades * 2
    assert [row.is_onset for row in actual] == [
        False,
        False,
        False,
        True,
        False,
        False,
    ] * 2
    assert {(row.state, row.basis) for row in actual} == {
        ("OLD", "state"),
        ("NEW", "pooled"),
    }

    first_season_df = intensity.grade_season_intensity(
        make_flu_reports(spark, {"NEW": current})
    )
    assert set(
        collect_sorted_rows(first_season_df, "basis", "intensity", "is_onset")
    ) == {("none", None, False)}


@pytest.mark.parametrize("states", [10, 11])
def test_current_season_starts_with_one_state_and_ignores_mistyped_year(spark, states):
    flu_df = make_flu_reports(
        spark, {f"S{n}": [1.0] * (53 + 5 * (n == 0)) for n in range(states)}
    )
    flu_df = flu_df.unionByName(
        make_flu_reports(spark, {"S1": [1.0]}, first=date(2202, 10, 2))
    )
    graded_df = intensity.grade_season_intensity(
        flu_df, intensity.get_current_season(flu_df)
    )
    assert collect_sorted_rows(graded_df, "state", "season") == [("S0", 2023)] * 5


def test_thresholds_use_all_past_seasons(spark):
    flu_df = make_flu_reports(
        spark, {"A": [1.0, 2.0, 9.0] * 196}, first=date(2010, 9, 4)
    )
    assert set(
        collect_sorted_rows(intensity.grade_season_intensity(flu_df), "past_seasons")
    ) == {(12,)}


@pytest.mark.parametrize("count", [2, 74, 75])
def test_regressions_fit_small_training_sets(spark, count):
    features = {f"x{n}": (F.col("id") % (n + 2)).cast("double") for n in range(15)}
    train_df = spark.range(count).withColumns({**features, "odd": F.col("id") % 2 == 1})
    for fit in (regression.fit_linear, regression.fit_logistic):
        even, odd = (
            train_df.where("id < 2")
            .select(fit(train_df, list(features), "odd"))
            .collect()
        )
        assert even[0] < 0.5 < odd[0]


def test_single_class_logistic_fit_is_logged(spark, caplog):
    train_df = spark.range(8).select(
        F.col("id").cast("double"), F.lit(False).alias("label")
    )
    assert (
        train_df.select(regression.fit_logistic(train_df, ["id"], "label")).first()[0]
        == 0.1
    )
    assert "true in 0 of 8" in caplog.text


def test_over_capacity_state_is_imputed_at_its_typical_utilization(spark):
    beds_used = {"FULL": [140] * 20 + [9000, None, 140], "CALM": [70] * 21 + [None]}
    rows = [
        {
            "state": state,
            "report_date": date(2025, 1, day),
            "inpatient_beds_used": count,
        }
        for state, counts in beds_used.items()
        for day, count in enumerate(counts, start=1)
    ]
    hospital_df = make_input_df(spark, "hospital_reports", rows).withColumn(
        "inpatient_beds", F.lit(100)
    )
    estimates = collect_sorted_rows(
        imputation.impute_beds_used(hospital_df), "state", "estimate"
    )
    assert_same_rows(estimates, [("CALM", 70.0), ("FULL", 140.0)])
