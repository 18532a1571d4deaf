"""Predict the probability of hospital strain in each state one week ahead."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epimart.analytics.measures import (
    STRAIN_PERCENT,
    select_illness,
    select_utilization,
)
from epimart.functions.dates import annual_fourier_terms
from epimart.functions.numbers import clamp
from epimart.models.regression import fit_logistic
from epimart.operators.series import (
    days_window,
    value_at_day_offset,
    asof_join_running_max,
)
from epimart.sources.scratch import materialize

HORIZON_DAYS = 7
BACKTEST_START = date(2024, 12, 1)

# Assumed reporting lag: an illness value becomes available this many days after its week ends.
FLU_DELAY_DAYS = 7

# Clamp range for the margin to the strain threshold, in percentage points. More extreme values
# carry no additional predictive signal.
_MARGIN_RANGE = (-40.0, 15.0)


def backtest_strain(
    hospital_df: DataFrame, flu_df: DataFrame, start: date = BACKTEST_START
) -> DataFrame:
    """Train a logistic regression on outcomes before `start` and score each day from then on."""
    weekly_df = select_illness(flu_df).dropna()
    lagged_flu_df = weekly_df.select(
        "state",
        F.date_add("week_ending", FLU_DELAY_DAYS).alias("report_date"),
        F.struct("week_ending", "wili_pct").alias("flu"),
    )
    daily_df = asof_join_running_max(
        select_utilization(hospital_df).dropna(),
        lagged_flu_df,
        "state",
        "report_date",
        "flu",
    )
    input_columns = {
        "margin": clamp(F.col("bed_utilization_pct") - STRAIN_PERCENT, *_MARGIN_RANGE),
        "flu_level": F.log1p(clamp(F.col("flu.wili_pct"), 0.0, 100.0)),
    }
    features = _build_features()
    future_utilization = value_at_day_offset(
        "bed_utilization_pct", "state", "report_date", HORIZON_DAYS
    )
    examples_df = materialize(
        daily_df.withColumns(input_columns).select(
            "state",
            "report_date",
            (future_utilization >= STRAIN_PERCENT).alias("strained"),
            *(value.alias(name) for name, value in features.items()),
        ),
        "strain-features",
    )

    in_training_period = F.date_add("report_date", HORIZON_DAYS) < start
    probability = fit_logistic(
        examples_df.filter(in_training_period & F.isnotnull("strained")),
        list(features),
        "strained",
    )
    return examples_df.filter(F.col("report_date") >= start).select(
        "state", "report_date", probability.alias("probability"), "strained"
    )


def _build_features() -> dict[str, Column]:
    """Build features from the data available on the report date.

    No day-of-week feature is needed because the target date falls on the same weekday.
    """

    def rolling_mean(col_name: str, start_offset: int, end_offset: int) -> Column:
        return F.avg(col_name).over(
            days_window("state", "report_date", start_offset, end_offset)
        )

    this_week = rolling_mean("margin", -6, 0)
    flu_level = F.col("flu_level")
    return {
        "today": F.col("margin"),
        "this_week": this_week,
        "last_week": F.coalesce(rolling_mean("margin", -13, -7), this_week),
        "week_ago": F.coalesce(rolling_mean("margin", -7, -7), "margin"),
        "usual": rolling_mean("margin", Window.unboundedPreceding, 0),
        "flu_excess": F.zeroifnull(
            flu_level - rolling_mean("flu_level", Window.unboundedPreceding, 0)
        ),
        "flu_trend": F.zeroifnull(flu_level - rolling_mean("flu_level", -15, -14)),
        **annual_fourier_terms("report_date", harmonics=1),
    }
