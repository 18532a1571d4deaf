"""Two-week-ahead illness forecasts from a single regression pooled across states.

The target is the change in log(1 + wili_pct), which is comparable across large and small states.
The features are the state's recent weeks, the same period last year, the current national trend
and annual seasonality.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epimart.analytics.measures import select_illness
from epimart.functions.dates import annual_fourier_terms
from epimart.functions.numbers import clamp
from epimart.models.regression import fit_linear
from epimart.operators.series import days_window, value_at_day_offset
from epimart.sources.scratch import materialize

HORIZON_DAYS = 14
BACKTEST_START = date(2025, 7, 1)

_SEASONAL_LAG_DAYS = 364


def backtest_forecasts(flu: DataFrame, start: date = BACKTEST_START) -> DataFrame:
    """Train on outcomes before `start`; return forecasts and actuals for each origin week since."""
    state_features = _state_features()
    series = materialize(
        select_illness(flu)
        .dropna()
        .withColumn("level", _log_level(F.col("wili_pct")))
        .withColumns(
            {
                **state_features,
                "actual": value_at_day_offset(
                    "wili_pct", "state", "week_ending", HORIZON_DAYS
                ),
            }
        ),
        "forecast-features",
    )
    national = series.groupBy("week_ending").agg(
        F.avg("since_1_week").alias("national_1_week"),
        F.avg("since_3_weeks").alias("national_3_weeks"),
    )
    fourier_terms = annual_fourier_terms("week_ending", harmonics=3)
    examples = series.join(
        materialize(national, "national-trend"), "week_ending"
    ).withColumns(
        {
            **fourier_terms,
            "target_week": F.date_add("week_ending", HORIZON_DAYS),
            "change": _log_level(F.col("actual")) - F.col("level"),
        }
    )

    train_df = examples.filter((F.col("target_week") < start) & F.isnotnull("actual"))
    predicted_change = fit_linear(
        train_df, [*state_features, *national.columns[1:], *fourier_terms], "change"
    )
    predicted_level = F.col("level") + predicted_change
    return examples.filter(F.col("week_ending") >= start).select(
        "state",
        F.col("week_ending").alias("origin_week"),
        "target_week",
        clamp(F.expm1(predicted_level), 0.0, 100.0).alias("forecast"),
        "actual",
    )


def _log_level(percentage: Column) -> Column:
    return F.log1p(clamp(percentage, 0.0, 100.0))


def _state_features() -> dict[str, Column]:
    """Build lagged log-level differences from each state's history, filling nulls with zero."""

    def mean_level(start_offset: int, end_offset: int) -> Column:
        return F.avg("level").over(
            days_window("state", "week_ending", start_offset, end_offset)
        )

    level = F.col("level")
    last_year = mean_level(-_SEASONAL_LAG_DAYS - 7, -_SEASONAL_LAG_DAYS + 7)
    last_year_target = mean_level(
        HORIZON_DAYS - _SEASONAL_LAG_DAYS - 7, HORIZON_DAYS - _SEASONAL_LAG_DAYS + 7
    )
    differences = {
        "since_1_week": level - mean_level(-7, -1),
        "since_2_weeks": level - mean_level(-14, -8),
        "since_3_weeks": level - mean_level(-21, -15),
        "since_5_weeks": level - mean_level(-42, -22),
        "above_usual": level - mean_level(Window.unboundedPreceding, 0),
        "above_last_year": level - last_year,
        "last_year_change": last_year_target - last_year,
    }
    return {name: F.coalesce(value, F.lit(0.0)) for name, value in differences.items()}
