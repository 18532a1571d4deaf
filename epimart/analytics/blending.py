"""Align the weekly flu feed and the daily hospital feed to a common grain for comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.analytics.measures import select_illness, select_utilization
from epimart.feeds import FLU
from epimart.functions.dates import saturday_on_or_after
from epimart.functions.numbers import is_finite
from epimart.operators.rows import all_not_null, union_all
from epimart.operators.series import value_at_day_offset, asof_join_running_max

MAX_LAG_WEEKS = 4
MIN_PAIRS = 10


def align_feeds_by_week(flu_df: DataFrame, hospital_df: DataFrame) -> DataFrame:
    """Return `wili_pct` and mean bed utilization for each state-week present in either feed.

    A union followed by one aggregation replaces a weekly rollup and a full outer join.
    """
    daily_df = select_utilization(hospital_df).withColumn(
        "week_ending", saturday_on_or_after(F.col("report_date"))
    )
    utilization = F.col("bed_utilization_pct")
    # Use the exact value when all values are equal, so rounding adds no variance to a flat series.
    mean = F.when(_has_variance(utilization), F.avg(utilization)).otherwise(
        F.max(utilization)
    )
    return (
        union_all([select_illness(flu_df), daily_df])
        .groupBy("state", "week_ending")
        .agg(
            F.bool_or(F.isnull("report_date")).alias("has_flu"),
            F.max("wili_pct").alias("wili_pct"),
            F.count("report_date").alias("hospital_days"),
            mean.alias("avg_utilization"),
        )
    )


def compute_lag_correlations(
    weekly_df: DataFrame, max_lag: int = MAX_LAG_WEEKS, min_pairs: int = MIN_PAIRS
) -> DataFrame:
    """Correlate illness with later utilization per state and lag, from `align_feeds_by_week` output."""
    lead_columns = [
        value_at_day_offset("avg_utilization", "state", "week_ending", 7 * lag)
        for lag in range(max_lag + 1)
    ]
    x, y = F.col("wili_pct"), F.col("utilization")
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return (
        weekly_df.select("state", x, F.array(*lead_columns).alias("later"))
        .select("state", x, F.posexplode("later").alias("lag_weeks", "utilization"))
        .dropna()
        .groupBy("state", "lag_weeks")
        .agg(
            F.count("*").alias("pairs"),
            F.when(_has_variance(x) & _has_variance(y), pearson).alias("correlation"),
        )
        .filter(F.col("pairs") >= min_pairs)
    )


def join_flu_as_of(hospital_df: DataFrame, flu_reports: DataFrame) -> DataFrame:
    """As-of join each hospital day to the latest week's `wili_pct` received by that day.

    Point-in-time correctness requires all flu reports, including those since superseded.
    """
    valid_df = flu_reports.filter(
        all_not_null(FLU.grain) & is_finite(F.col("wili_pct"))
    )
    received_df = valid_df.select(
        "state",
        F.to_date("received_at").alias("report_date"),
        F.struct("week_ending", "row_id", "wili_pct").alias("known"),
    )
    daily_df = hospital_df.select("state", "report_date", "bed_utilization_pct")
    return asof_join_running_max(
        daily_df, received_df, "state", "report_date", "known"
    ).select(
        *daily_df.columns,
        F.col("known.week_ending").alias("flu_week"),
        "known.wili_pct"
    )


def _has_variance(value: Column) -> Column:
    return F.min(value) < F.max(value)
