"""Duplicate and consistency checks for typed reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epimart.feeds import FLU, HOSPITAL, Feed
from epimart.functions.numbers import finite_or_null, percent
from epimart.functions.text import normalize_code
from epimart.operators.rows import all_not_null, any_of

# One unit in the last decimal place of each feed's reported percentage.
PERCENT_TOLERANCE = {FLU: 0.001, HOSPITAL: 0.01}

# Real occupancy hardly ever stays exactly the same for this many days.
MIN_STALE_DAYS = 3


def repeated_keys(reports: DataFrame, feed: Feed) -> DataFrame:
    """Return duplicate (state, date) keys. `versions` is 1 if all copies have the same measures."""
    versions_df = (
        reports.filter(all_not_null(feed.grain))
        .groupBy(*feed.grain, *feed.measures)
        .agg(
            F.count("*").alias("copies"),
            F.max("row_id").alias("row_id"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    key_counts_df = versions_df.groupBy(
        F.lit(feed.dataset).alias("dataset"),
        "state",
        F.col(feed.date).alias("full_date"),
    ).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.max("row_id").alias("current_row_id"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )
    return key_counts_df.filter("copies > 1")


def inconsistent_measures(reports: DataFrame, feed: Feed) -> DataFrame:
    """Return a row per report and failed rule: negative count, part over total, wrong percent."""
    numerator = F.col(feed.part)
    denominator = F.col(feed.total)
    count_cols = [name for name in feed.measures if feed.columns[name] == "int"]
    deviation = F.abs(
        finite_or_null(F.col(feed.percent)) - percent(numerator, denominator)
    )
    rules = {
        "negative_count": any_of(F.col(name) < 0 for name in count_cols),
        "part_over_total": numerator > denominator,
        "percent_mismatch": deviation > PERCENT_TOLERANCE[feed],
    }
    failed_rules = F.array(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    return (
        reports.filter(any_of(rules.values()))
        .select(
            F.lit(feed.dataset).alias("dataset"),
            "row_id",
            F.explode(failed_rules).alias("finding"),
            "state",
        )
        .filter(F.isnotnull("finding"))
    )


def spelling_variants(reports: DataFrame, feed: Feed) -> DataFrame:
    """Return states that differ from their normalized code by case or padding, with row counts.

    The warehouse matches codes exactly, so each variant becomes a separate location and its reports
    are missing from the canonical one. `clean_rows` is the row count of the canonical code.
    """
    state_counts_df = reports.filter(F.isnotnull("state")).groupBy("state").count()
    canonical_counts_df = state_counts_df.toDF("clean_state", "clean_rows")
    return (
        state_counts_df.withColumn("clean_state", normalize_code(F.col("state")))
        .filter(~F.col("state").eqNullSafe(F.col("clean_state")))
        .join(canonical_counts_df, "clean_state", "left")
        .select(
            F.lit(feed.dataset).alias("dataset"),
            "state",
            "clean_state",
            F.col("count").alias("row_count"),
            F.zeroifnull("clean_rows").alias("clean_rows"),
        )
    )


def find_stale_counts(
    hospital_df: DataFrame, min_days: int = MIN_STALE_DAYS
) -> DataFrame:
    """Find streaks of days on which a state's bed counts are unchanged, suggesting a stale export.

    Expects one row per state and date. A missing date or null count ends a streak.
    """
    group_cols = ["state", "inpatient_beds", "inpatient_beds_used"]
    row_num = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("report_date")
    )
    return (
        hospital_df.filter(all_not_null(group_cols))
        .withColumn("run", F.date_sub("report_date", row_num))
        .groupBy(*group_cols, "run")
        .agg(
            F.min("report_date").alias("start_date"),
            F.max("report_date").alias("end_date"),
            F.count("*").alias("day_count"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("run")
    )
