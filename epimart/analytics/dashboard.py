"""Rankings, KPIs and chart series.

Every function takes a table with one row per state and date: a curated table, the current
reports, or an analytics view. NaN and infinite values are treated as null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.analytics.measures import select_illness, select_utilization
from epimart.functions.numbers import rounded_mean
from epimart.operators.ranking import rank_descending, top_k
from epimart.operators.series import value_at_day_offset
from epimart.operators.totals import max_with_earliest_day, aggregate_with_total

CHARTED_STATES = ("CA", "NY", "TX", "IL", "FL")

# The relative rank error of percentile_approx is bounded by 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def mean_illness_by_state(flu_df: DataFrame) -> DataFrame:
    """Return each state's unweighted mean `wili_pct`, rounded to two decimals, highest first."""
    return (
        select_illness(flu_df)
        .groupBy("state")
        .agg(
            rounded_mean(F.col("wili_pct"), 2).alias("avg_wili"),
            F.count("wili_pct").alias("weeks"),
        )
        .orderBy(F.desc_nulls_last("avg_wili"), "state")
    )


def top_illness_weeks(flu_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` state-weeks with the highest `wili_pct`, nulls last."""
    return top_k(
        select_illness(flu_df), k, F.desc_nulls_last("wili_pct"), "state", "week_ending"
    )


def top_utilization_days(hospital_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` state-days with the highest non-null bed utilization."""
    non_null_df = select_utilization(hospital_df).dropna()
    return top_k(non_null_df, k, F.desc("bed_utilization_pct"), "state", "report_date")


def peak_weeks(flu_df: DataFrame) -> DataFrame:
    """Return each state's maximum `wili_pct` and the earliest week in which it occurred."""
    peak_value, peak_week = max_with_earliest_day("wili_pct", "week_ending")
    by_state = select_illness(flu_df).dropna().groupBy("state")
    return by_state.agg(peak_week.alias("week_ending"), peak_value.alias("wili_pct"))


def max_illness(flu_df: DataFrame) -> DataFrame:
    """Return the maximum `wili_pct`, per state and overall."""
    return _aggregate_by_state_and_overall(
        select_illness(flu_df), F.max("wili_pct").alias("max_wili")
    )


def latest_illness(flu_df: DataFrame) -> DataFrame:
    """Return the maximum `wili_pct` of the latest week, per state and overall.

    A state whose series ends early uses its own last week. If the latest week's value is null,
    there is no fallback to an earlier week.
    """
    latest = F.max(F.struct("week_ending", "wili_pct"))
    return _aggregate_by_state_and_overall(
        select_illness(flu_df),
        latest.week_ending.alias("latest_week"),
        latest.wili_pct.alias("latest_wili"),
    )


def mean_utilization(hospital_df: DataFrame) -> DataFrame:
    """Return the mean of the daily percentages, per state and overall, not weighted by bed count."""
    return _aggregate_by_state_and_overall(
        select_utilization(hospital_df),
        F.count("bed_utilization_pct").alias("value_count"),
        F.avg("bed_utilization_pct").alias("avg_utilization"),
    )


def illness_chart(
    flu_df: DataFrame, states: Sequence[str] = CHARTED_STATES
) -> DataFrame:
    """Pivot to one row per week and one column per charted state, and count all states with a value."""
    state_columns = (
        F.max(F.when(F.col("state") == state, F.col("wili_pct"))).alias(
            f"wili_{state.lower()}"
        )
        for state in states
    )
    by_week = select_illness(flu_df).groupBy("week_ending")
    return by_week.agg(*state_columns, F.count("wili_pct").alias("states_reporting"))


def utilization_chart(hospital_df: DataFrame) -> DataFrame:
    """Return one row per state with parallel arrays of day offsets and non-null utilization."""
    points = F.sort_array(
        F.collect_list(F.struct("report_date", "bed_utilization_pct"))
    )
    offsets = F.transform(
        "series.report_date", lambda day: F.datediff(day, "first_date")
    )
    return (
        select_utilization(hospital_df)
        .dropna()
        .groupBy("state")
        .agg(F.min("report_date").alias("first_date"), points.alias("series"))
        .select(
            "state",
            "first_date",
            F.array_size("series").alias("points"),
            offsets.alias("day_offsets"),
            F.col("series.bed_utilization_pct").alias("utilization"),
        )
    )


def weekly_ranks(flu_df: DataFrame) -> DataFrame:
    """Rank states by `wili_pct` within each week, and include the previous week's rank."""
    ranked_df = rank_descending(
        select_illness(flu_df).dropna(), "week_ending", "state", "wili_pct"
    )
    rank = F.col("rank").cast("int")
    return ranked_df.select(
        "week_ending",
        "state",
        "wili_pct",
        rank.alias("week_rank"),
        F.col("group_size").alias("states_ranked"),
        value_at_day_offset(rank, "state", "week_ending", -7).alias("previous_rank"),
    )


def monthly_utilization_quantiles(hospital_df: DataFrame) -> DataFrame:
    """Approximate each month's p50, p90 and p99 utilization using mergeable quantile sketches."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "bed_utilization_pct", [*quantiles.values()], _QUANTILE_ACCURACY
    )
    non_null_df = select_utilization(hospital_df).dropna()
    return non_null_df.groupBy(
        F.trunc("report_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("value_count"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def _aggregate_by_state_and_overall(df: DataFrame, *aggregates: Column) -> DataFrame:
    return aggregate_with_total(df, "state", "state", *aggregates)
