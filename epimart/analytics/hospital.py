"""Hospital utilization and admission trends, from a table with one row per state and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.analytics.measures import STRAIN_PERCENT, select_utilization
from epimart.functions.dates import saturday_on_or_after
from epimart.functions.numbers import finite_or_null
from epimart.operators.series import forward_fill, days_window, sessionize_intervals
from epimart.operators.totals import max_with_earliest_day

MAX_FILL_DAYS = 7

# The baseline is the 7-day window ending three days earlier, so the start of a gradual rise does
# not inflate its own baseline. This is the C2 rule of the Early Aberration Reporting System.
BASELINE_DAYS = (-9, -3)
BASELINE_MIN_VALUES = 5
ALERT_DEVIATIONS = 3.0
MIN_DEVIATION = 1.0

# Floating-point tolerance, so a count equal to its threshold does not trigger an alert.
_ALERT_MARGIN = 1e-6


def forward_fill_utilization(
    hospital_df: DataFrame, max_days: int = MAX_FILL_DAYS
) -> DataFrame:
    """Forward-fill utilization for up to `max_days`, and include the age of each value."""
    return forward_fill(
        select_utilization(hospital_df).dropna(), "state", "report_date", max_days
    )


def compute_rolling_utilization(hospital_df: DataFrame) -> DataFrame:
    """Aggregate utilization over trailing 7 and 28 calendar days. Gaps do not extend a window."""
    window_7d = days_window("state", "report_date", -6, 0)
    window_28d = days_window("state", "report_date", -27, 0)
    utilization = F.col("bed_utilization_pct")
    return select_utilization(hospital_df).select(
        "state",
        "report_date",
        F.count(utilization).over(window_7d).alias("days_7"),
        F.avg(utilization).over(window_7d).alias("mean_7"),
        F.avg(utilization).over(window_28d).alias("mean_28"),
        F.max(utilization).over(window_28d).alias("max_28"),
    )


def find_strain_episodes(
    hospital_df: DataFrame, threshold: float = STRAIN_PERCENT
) -> DataFrame:
    """Find each state's runs of consecutive days with utilization at or above `threshold`."""
    strained_df = select_utilization(hospital_df).filter(
        F.col("bed_utilization_pct") >= threshold
    )
    peak_value, peak_day = max_with_earliest_day("bed_utilization_pct", "report_date")
    return (
        sessionize_intervals(
            strained_df, "state", "report_date", "report_date", max_gap_days=1
        )
        .groupBy("state", "spell")
        .agg(
            F.min("report_date").alias("start_date"),
            F.max("report_date").alias("end_date"),
            F.count("*").cast("int").alias("day_count"),
            peak_value.alias("peak_pct"),
            peak_day.alias("peak_date"),
        )
        .drop("spell")
    )


def aggregate_weekly_admissions(hospital_df: DataFrame) -> DataFrame:
    """Sum COVID admissions by state and admission week. Each report covers the previous day."""
    confirmed = _null_if_negative(F.col("covid_admissions"))
    suspected = _null_if_negative(finite_or_null(F.col("covid_admissions_suspected")))
    admission_week = saturday_on_or_after(F.date_sub("report_date", 1))
    return hospital_df.groupBy("state", admission_week.alias("week_ending")).agg(
        F.count(confirmed).alias("days_reported"),
        F.sum(confirmed).alias("confirmed"),
        F.sum(suspected).alias("suspected"),
    )


def detect_admission_spikes(hospital_df: DataFrame) -> DataFrame:
    """Return the days on which confirmed admissions exceed the state's rolling alert threshold."""
    admissions = F.col("covid_admissions")
    baseline_window = days_window("state", "report_date", *BASELINE_DAYS)
    clamped_stddev = F.greatest("deviation", F.lit(MIN_DEVIATION))
    return (
        hospital_df.filter(admissions >= 0)
        .select(
            "state",
            "report_date",
            admissions,
            F.avg(admissions).over(baseline_window).alias("baseline_mean"),
            F.stddev_samp(admissions).over(baseline_window).alias("deviation"),
            F.count(admissions).over(baseline_window).alias("baseline_values"),
        )
        .withColumn(
            "threshold", F.col("baseline_mean") + clamped_stddev * ALERT_DEVIATIONS
        )
        .filter(F.col("baseline_values") >= BASELINE_MIN_VALUES)
        .filter(admissions - F.col("threshold") > _ALERT_MARGIN)
        .drop("deviation", "baseline_values")
    )


def _null_if_negative(value: Column) -> Column:
    return F.when(value >= 0, value)
