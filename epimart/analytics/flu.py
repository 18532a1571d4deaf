"""Illness trends and geographic rollups, from a table with one row per state and week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.analytics.measures import select_illness
from epimart.functions.dates import season_start_year
from epimart.functions.numbers import finite_or_null, percent
from epimart.operators.series import smooth_exponentially, value_at_day_offset
from epimart.operators.totals import max_with_earliest_day

SMOOTHING_WEIGHT = 0.3


def compute_illness_changes(flu_df: DataFrame) -> DataFrame:
    """Compute each week's change in percentage points from exactly one and 52 weeks earlier."""
    lag_days = {"week_change": 7, "year_change": 364}
    return select_illness(flu_df).withColumns(
        {
            name: F.col("wili_pct")
            - value_at_day_offset("wili_pct", "state", "week_ending", -days)
            for name, days in lag_days.items()
        }
    )


def smooth_illness(flu_df: DataFrame, weight: float = SMOOTHING_WEIGHT) -> DataFrame:
    """Exponentially smooth non-null weekly `wili_pct` over each state's full history."""
    return smooth_exponentially(
        select_illness(flu_df).dropna(), "state", "week_ending", "wili_pct", weight
    )


def summarize_seasons(flu_df: DataFrame) -> DataFrame:
    """Return week count, mean, peak and total cases per state and October-to-September season."""
    peak_value, peak_week = max_with_earliest_day("wili_pct", "week_ending")
    cases = F.col("ili_cases")
    return (
        flu_df.withColumn("wili_pct", finite_or_null(F.col("wili_pct")))
        .groupBy("state", season_start_year(F.col("week_ending")).alias("season"))
        .agg(
            F.count("*").alias("weeks"),
            F.avg("wili_pct").alias("mean_wili"),
            peak_value.alias("peak_wili"),
            peak_week.alias("peak_week"),
            F.sum(F.when(cases >= 0, cases)).alias("total_cases"),
        )
    )


def rollup_pooled_ili(flu_df: DataFrame) -> DataFrame:
    """Compute weekly cases as a percentage of visits, per state (with its areas) and nationally.

    Rows with invalid counts are excluded. Pooling weights each area by its visits.
    """
    visits = F.col("patient_visits")
    valid_df = flu_df.filter((visits > 0) & F.col("ili_cases").between(0, visits))
    state_keys = ["parent_state", "week_ending"]
    national_keys = ["week_ending"]
    pooled_df = (
        valid_df.withColumn("parent_state", F.substring_index("state", "-", 1))
        .groupingSets([state_keys, national_keys], *state_keys)
        .agg(
            F.when(F.grouping("parent_state") == 1, "all")
            .otherwise("state")
            .alias("scope"),
            F.count("*").alias("locations"),
            F.sum("ili_cases").alias("ili_cases"),
            F.sum(visits).alias("patient_visits"),
        )
    )
    return pooled_df.select(
        "scope",
        *state_keys,
        "locations",
        "ili_cases",
        "patient_visits",
        percent(F.col("ili_cases"), visits).alias("ili_pct"),
    )
