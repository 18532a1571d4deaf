"""Two-way fixed effects model of illness: a national weekly curve times a per-state factor.

The model is fitted by least squares on log values. Unlike a plain weekly mean, the curve does not
shift when a state with high or low levels starts or stops reporting. Given the week effects, each
state's optimal effect is a mean over its own series. That leaves a linear system in the week
effects alone, which the conjugate gradient method solves in a few passes over the series. Only
vectors with one entry per week are collected to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epimart.analytics.measures import select_illness
from epimart.errors import JobError
from epimart.functions.dates import format_iso_date
from epimart.functions.vectors import array_literal
from epimart.sources.scratch import materialize

# The fit has converged when every week's mean residual is within this tolerance.
TOLERANCE = 1e-6


def fit_week_and_state_effects(flu: DataFrame) -> DataFrame:
    """Return one `effect` row per week and per state. State effects have a geometric mean of 1."""
    observed = materialize(select_illness(flu).filter("wili_pct > 0"), "known-weeks")
    weeks = materialize(_index_weeks(observed), "weeks")
    series = materialize(
        _build_log_series(observed.join(weeks, "week_ending")), "log-series"
    )
    counts, deviations, weights = _aggregate_per_week(
        series.withColumn("weight", 1 / F.array_size("points")),
        F.count("*"),
        F.sum(F.col("log") - F.col("mean_log")),
        F.sum("weight"),
    )

    def predict_deviations(log_effects: np.ndarray) -> np.ndarray:
        """Return the `deviations` expected if every state's series equalled these week effects."""
        (mean_sums,) = _aggregate_per_week(
            series.withColumn("mean", _mean_over_series(log_effects)), F.sum("mean")
        )
        return counts * log_effects - mean_sums

    log_effects = _solve_conjugate_gradient(predict_deviations, deviations, counts)
    if len(log_effects):
        mean_of_states = series.agg(F.avg("mean_log")).first()[0]
        log_effects += mean_of_states - np.average(log_effects, weights=weights)

    week_effects = weeks.select(
        F.lit("week").alias("kind"),
        format_iso_date(F.col("week_ending")).alias("member"),
        F.col("count").alias("observations"),
        F.exp(F.get(array_literal(log_effects), "week")).alias("effect"),
    )
    state_effects = series.select(
        F.lit("state").alias("kind"),
        F.col("state").alias("member"),
        F.array_size("points").cast("bigint").alias("observations"),
        F.exp(F.col("mean_log") - _mean_over_series(log_effects)).alias("effect"),
    )
    return week_effects.unionByName(state_effects)


def _index_weeks(observed: DataFrame) -> DataFrame:
    """Return one row per observed week, with its row `count` and zero-based index as `week`."""
    week_index = F.row_number().over(Window.orderBy("week_ending")) - 1
    return observed.groupBy("week_ending").count().withColumn("week", week_index)


def _build_log_series(observed: DataFrame) -> DataFrame:
    """Return one row per state, with its (week, log value) `points` and their `mean_log`."""
    by_state = observed.withColumn("log", F.log("wili_pct")).groupBy("state")
    points = F.collect_list(F.struct("week", "log"))
    return by_state.agg(points.alias("points"), F.avg("log").alias("mean_log"))


def _aggregate_per_week(series: DataFrame, *aggregates: Column) -> np.ndarray:
    """Aggregate the points by week and collect one week-ordered vector per aggregate."""
    weekly = series.select("*", F.inline("points")).groupBy("week").agg(*aggregates)
    return np.array(sorted(weekly.collect())).reshape(-1, 1 + len(aggregates)).T[1:]


def _mean_over_series(week_values: np.ndarray) -> Column:
    def add_week_value(acc: Column, week: Column) -> Column:
        return acc + F.get(array_literal(week_values), week)

    return F.aggregate("points.week", F.lit(0.0), add_week_value) / F.array_size(
        "points"
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Solve `matvec(x) = rhs`, iterating until `residual / preconditioner` is within tolerance."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / preconditioner
    rho = residual @ direction
    # In exact arithmetic the method converges within one iteration per unknown.
    for _ in range(2 * len(rhs) + 1):
        if np.all(np.abs(residual / preconditioner) <= TOLERANCE):
            return solution
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        prev_rho = rho
        rho = residual @ (residual / preconditioner)
        direction = residual / preconditioner + rho / prev_rho * direction
    raise JobError("the week effects did not converge")
