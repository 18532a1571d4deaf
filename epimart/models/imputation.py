"""Impute missing counts of occupied beds.

Occupancy changes slowly but dips every weekend. The estimate is therefore the mean occupancy of
the surrounding days with the state's day-of-week effect removed, plus the missing day's effect.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epimart.functions.numbers import finite_or_null
from epimart.operators.series import days_window

HOLDOUT_DAY_OF_MONTH = 15

# Occupancy above this multiple of the state's 90th percentile is treated as a reporting error.
OUTLIER_FACTOR = 1.5

# Maps each averaging window's radius in days to its weight. A day's weight is the sum over the
# windows that contain it, so closer days weigh more.
_WEIGHTS_BY_DAY_OFFSET = {1: 1.0, 2: 0.4, 7: 0.05}


def impute_beds_used(
    hospital: DataFrame, outlier_factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Return the rows that have beds but a null `inpatient_beds_used`, with an imputed `estimate`.

    A utilization percentage reported without its count is used directly. A state that never
    reports either falls back to the median occupancy across all states. Occupancy that is negative
    or above `outlier_factor` times the state's 90th percentile is excluded as an outlier.
    """
    beds = F.col("inpatient_beds")
    beds_used = F.col("inpatient_beds_used")
    reported_rate = F.coalesce(
        F.try_divide(beds_used, beds),
        finite_or_null(F.col("bed_utilization_pct")) / 100,
    )
    with_beds = hospital.filter(beds > 0)
    upper_bound = (
        F.percentile(reported_rate, 0.9).over(Window.partitionBy("state"))
        * outlier_factor
    )
    daily_df = with_beds.withColumn(
        "occupancy", F.when(reported_rate.between(0, upper_bound), reported_rate)
    )

    occupancy = F.col("occupancy")
    weekday_window = Window.partitionBy("state", F.dayofweek("report_date"))
    detrended = occupancy - F.avg(occupancy).over(
        days_window("state", "report_date", -3, 3)
    )
    # The +1 in the denominator shrinks the effect toward zero when there are few weeks of data.
    weekday_effect = F.zeroifnull(
        F.sum("swing").over(weekday_window)
        / (F.count("swing").over(weekday_window) + 1)
    )
    deseasonalized = occupancy - F.col("pattern")
    state_mean = F.avg(deseasonalized).over(Window.partitionBy("state"))
    national_median = with_beds.agg(
        F.zeroifnull(F.median(F.round(reported_rate, 3)))
    ).scalar()
    return (
        daily_df.withColumn("swing", detrended)
        .withColumn("pattern", weekday_effect)
        .withColumn(
            "expected",
            F.coalesce(_weighted_neighbor_mean(deseasonalized), state_mean)
            + F.col("pattern"),
        )
        .filter(beds_used.isNull())
        .withColumn("best_guess", F.coalesce(occupancy, "expected", national_median))
        .withColumn("estimate", beds * F.greatest("best_guess", F.lit(0.0)))
        .select(*hospital.columns, "estimate")
    )


def backtest_imputation(
    hospital: DataFrame, holdout_day: int = HOLDOUT_DAY_OF_MONTH
) -> DataFrame:
    """Hold out one day per month and return all estimates, with held-out counts as `actual`."""
    is_holdout = F.dayofmonth("report_date") == holdout_day
    masked = hospital.withColumns(
        {
            "actual": F.when(is_holdout, F.col("inpatient_beds_used")),
            "inpatient_beds_used": F.when(~is_holdout, F.col("inpatient_beds_used")),
            "bed_utilization_pct": F.when(~is_holdout, F.col("bed_utilization_pct")),
        }
    )
    return impute_beds_used(masked).select(
        "state", "report_date", "inpatient_beds", "estimate", "actual"
    )


def _weighted_neighbor_mean(value: Column) -> Column:
    """Return the weighted mean of `value` over the surrounding days, or null if all are null."""
    windows = [
        (days_window("state", "report_date", -radius, radius), weight)
        for radius, weight in _WEIGHTS_BY_DAY_OFFSET.items()
    ]
    return F.try_divide(
        sum(
            F.zeroifnull(F.sum(value).over(window)) * weight
            for window, weight in windows
        ),
        sum(F.count(value).over(window) * weight for window, weight in windows),
    )
