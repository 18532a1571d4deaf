"""Test the shared operators against brute-force reference implementations."""

import math
import random
from datetime import date, timedelta
from fractions import Fraction
from functools import cache

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from epimart.operators import neighbors
from epimart.operators.keys import assign_surrogate_keys
from epimart.operators.latest import keep_latest
from epimart.operators.ranking import get_latest_n_rows, rank_descending
from epimart.operators.segments import find_segment_ends
from epimart.operators.series import sessionize_intervals, smooth_exponentially
from tests.support import assert_same_rows, collect_sorted_rows

DAY = date(2025, 1, 1)


@pytest.mark.parametrize("order", [["line"], ["file", "line"]])
@pytest.mark.parametrize("partitions", [1, 7])
def test_keep_latest_returns_entire_latest_row_per_key(spark, order, partitions):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, "a", "b"]), n // 50, n, rng.choice([None, n]))
        for n in range(300)
    ]
    df = spark.createDataFrame(rows, "key string, file int, line int, value int")
    latest_df = keep_latest(df.repartition(partitions), ["key"], order)
    assert_same_rows(latest_df.collect(), {row[0]: row for row in rows}.values())


def test_surrogate_keys_are_unique_compact_and_deterministic(spark):
    existing_df = spark.createDataFrame([(2**40,), (3,)], "member_id bigint")
    new_df = spark.range(2000).toDF("code")
    keyed_rows = collect_sorted_rows(
        assign_surrogate_keys(new_df, existing_df, "member_id", ["code"])
    )
    ids = {member_id for _, member_id in keyed_rows}
    assert len(ids) == 2000
    assert 2**40 < min(ids) and max(ids) < 2**40 + 2500
    assert (
        collect_sorted_rows(
            assign_surrogate_keys(
                new_df.repartition(3), existing_df, "member_id", ["code"]
            )
        )
        == keyed_rows
    )


@pytest.mark.parametrize("n", [1, 37, 5000])
@pytest.mark.parametrize("id_step", [1, 9973, 2**50])
def test_latest_n_rows_match_full_sort(spark, n, id_step):
    rng = random.Random(2)
    days = [DAY, DAY, DAY - timedelta(1), DAY - timedelta(9), None]
    rows = [(rng.choice(days), (i - 100) * id_step) for i in range(200)]
    df = spark.createDataFrame(rows, "day date, id bigint")
    expected = sorted(
        (row for row in rows if row[0]), key=lambda row: (DAY - row[0], row[1])
    )
    assert get_latest_n_rows(lambda since: df, n, "day", "id").collect() == expected[:n]


def test_rank_descending_matches_window_rank(spark):
    rng = random.Random(3)
    values = [0.0, -0.0, 2.5, 2.5, 2.5, 2.5000001, -7.0, 1e300, 1e-300]
    rows = [(n % 3, n, rng.choice([*values, rng.gauss(3, 2)])) for n in range(900)]
    df = spark.createDataFrame(rows, "week int, member int, value double")
    week_window = Window.partitionBy("week")
    rank = F.rank().over(week_window.orderBy(F.desc("value")))
    expected = df.select("*", rank, F.count("*").over(week_window)).collect()
    assert_same_rows(rank_descending(df, "week", "member", "value").collect(), expected)


def test_nested_interval_does_not_end_session(spark):
    intervals = [(0, 20), (2, 3), (10, 10), (23, 23), (27, 28)]
    rows = [
        ("a", DAY + timedelta(start), DAY + timedelta(end)) for start, end in intervals
    ]
    df = spark.createDataFrame(rows, "key string, start date, end date")
    sessions = collect_sorted_rows(
        sessionize_intervals(df, "key", "start", "end", 3), "start", "spell"
    )
    assert [session_id for _, session_id in sessions] == [0, 0, 0, 0, 1]


def test_exponential_smoothing_matches_recurrence_on_long_series(spark):
    values = np.random.default_rng(4).uniform(0, 9, 3000).tolist()
    rows = [("a", DAY + timedelta(n), value) for n, value in enumerate(values)]
    df = spark.createDataFrame(rows, "key string, day date, value double").repartition(
        5
    )
    expected = values[:1]
    for value in values[1:]:
        expected.append(0.01 * value + 0.99 * expected[-1])
    smoothed = collect_sorted_rows(
        smooth_exponentially(df, "key", "day", "value", 0.01), "day", "smoothed"
    )
    assert [level for _, level in smoothed] == pytest.approx(expected)


def brute_force_best_split(values, penalty, min_length):
    """Return the optimal segment ends by exhaustive search, using exact arithmetic to detect ties."""

    @cache
    def best_split_from(start):
        candidates = [(0, 0, ())] if start == len(values) else []
        for end in range(start + min_length, len(values) + 1):
            if suffix := best_split_from(end):
                segment = values[start:end]
                squared_error = sum(x * x for x in segment) - Fraction(
                    sum(segment) ** 2, len(segment)
                )
                candidates.append(
                    (
                        suffix[0] + penalty + squared_error,
                        suffix[1] + 1,
                        (end, *suffix[2]),
                    )
                )
        return min(candidates, default=None)

    return list(best_split_from(0)[2]) if best_split_from(0) else [len(values)]


@pytest.mark.parametrize("penalty", [Fraction(0), Fraction(1), Fraction(3, 2)])
def test_segmentation_is_optimal_with_deterministic_tie_breaking(spark, penalty):
    rng = random.Random(5)
    series = [[rng.choice([0, 0, 1, 2]) for _ in range(1 + n % 20)] for n in range(400)]
    rows = [(n, [float(x) for x in values]) for n, values in enumerate(series)]
    df = spark.createDataFrame(rows, "n int, values array<double>").repartition(2)
    segment_ends = find_segment_ends(F.col("values"), float(penalty), min_length=2)
    actual = collect_sorted_rows(df.select("n", segment_ends.alias("ends")))
    assert [ends for _, ends in actual] == [
        brute_force_best_split(values, penalty, 2) for values in series
    ]


@pytest.mark.parametrize("cell_size", [12, 5000])
def test_nearest_neighbors_are_exact_with_duplicates_and_outliers(
    spark, monkeypatch, cell_size
):
    monkeypatch.setattr(neighbors, "_QUERIES_PER_GROUP", 40)
    rng = np.random.default_rng(6)
    pools = {
        0: np.vstack([rng.normal(0, 1, (400, 3)), np.ones((200, 3)), [[1e14, 0, 0]]]),
        1: np.round(rng.normal(4, 1, (300, 3))),
        2: rng.normal(0, 1, (3, 3)),
    }
    candidates = [
        (f"{pool}/{n}", point, pool)
        for pool, points in pools.items()
        for n, point in enumerate(points.tolist())
    ]
    query_vectors = np.vstack([rng.normal(1, 3, (200, 3)), np.ones((100, 3))]).tolist()
    allowed_pools = [[0], [1], [2], [0, 1, 2]]
    queries = [
        (n, vector, pool)
        for n, vector in enumerate(query_vectors)
        for pool in allowed_pools[n % 4]
    ]

    actual = neighbors.find_nearest_neighbors(
        spark.createDataFrame(queries, "query int, vector array<double>, pool int"),
        spark.createDataFrame(
            candidates, "match string, vector array<double>, pool int"
        ),
        k=5,
        dimensions=3,
        cell_size=cell_size,
    ).collect()

    expected = []
    for n, vector in enumerate(query_vectors):
        eligible_points = (
            point for _, point, pool in candidates if pool in allowed_pools[n % 4]
        )
        nearest = sorted(math.dist(vector, point) for point in eligible_points)[:5]
        expected += [
            (n, rank, distance) for rank, distance in enumerate(nearest, start=1)
        ]
    assert_same_rows([(row.query, row.place, row.distance) for row in actual], expected)
    points = {name: point for name, point, _ in candidates}
    assert len({(row.query, row.match) for row in actual}) == len(actual)
    for row in actual:
        assert row.distance == pytest.approx(
            math.dist(query_vectors[row.query], points[row.match])
        )
