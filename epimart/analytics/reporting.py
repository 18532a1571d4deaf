"""Completeness and timeliness of state reporting. Inputs are all reports, including resubmissions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epimart.feeds import FLU, HOSPITAL, Feed
from epimart.functions.numbers import percent
from epimart.operators.rows import all_not_null


def get_reported_periods(reports: DataFrame, feed: Feed) -> DataFrame:
    """Return each distinct `state` and `day` reported, with its earliest `received_at`."""
    return (
        reports.filter(all_not_null(feed.grain))
        .groupBy("state", F.col(feed.date).alias("day"))
        .agg(F.min("received_at").alias("first_received"))
    )


def compute_feed_coverage(
    flu_reports: DataFrame, hospital_reports: DataFrame
) -> DataFrame:
    """Return each feed's date range and the number of days the two ranges overlap, per state."""

    def summarize_date_range(
        reports: DataFrame, feed: Feed, prefix: str, unit: str
    ) -> DataFrame:
        by_state = get_reported_periods(reports, feed).groupBy("state")
        return by_state.agg(
            F.count("*").alias(f"{prefix}_{unit}"),
            F.min("day").alias(f"{prefix}_first"),
            F.max("day").alias(f"{prefix}_last"),
        )

    overlap_start = F.greatest("flu_first", "hospital_first")
    overlap_days = F.datediff(F.least("flu_last", "hospital_last"), overlap_start) + 1
    has_overlap = all_not_null(["flu_first", "hospital_first"]) & (overlap_days > 0)
    return (
        summarize_date_range(flu_reports, FLU, "flu", "weeks")
        .join(
            summarize_date_range(hospital_reports, HOSPITAL, "hospital", "days"),
            "state",
            "full",
        )
        .fillna(0, ["flu_weeks", "hospital_days"])
        .withColumn("overlap_days", F.when(has_overlap, overlap_days).otherwise(0))
    )


def gaps(reports: DataFrame, feed: Feed) -> DataFrame:
    """Find gaps of at least one missing period between a state's consecutive reports."""
    next_report_date = F.lead("day").over(Window.partitionBy("state").orderBy("day"))
    missing_periods = F.floor(
        (F.datediff("first_after", "last_before") - 1) / feed.step_days
    )
    return (
        get_reported_periods(reports, feed)
        .select(
            F.lit(feed.dataset).alias("dataset"),
            "state",
            F.col("day").alias("last_before"),
            next_report_date.alias("first_after"),
        )
        .withColumn("missing_periods", missing_periods.cast("int"))
        .filter("missing_periods > 0")
    )


def delays(reports: DataFrame, feed: Feed) -> DataFrame:
    """Summarize the delay in days until each period's first report arrives, per state.

    The percentiles are exact. They buffer one count per distinct delay, so memory use is bounded
    by the date range.
    """

    def delay_percentile(quantile: float) -> Column:
        return F.expr(
            f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY delay)"
        ).cast("int")

    return (
        get_reported_periods(reports, feed)
        .withColumn("delay", F.datediff(F.to_date("first_received"), "day"))
        .groupBy(F.lit(feed.dataset).alias("dataset"), "state")
        .agg(
            F.count("*").alias("periods"),
            F.avg("delay").alias("mean_delay"),
            delay_percentile(0.5).alias("median_delay"),
            delay_percentile(0.9).alias("p90_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def completeness(reports: DataFrame, feed: Feed) -> DataFrame:
    """Compute the percentage of active states that sent a report for each reported date.

    This distinguishes a real drop in a national total from a drop in reporting. A state is active
    from its first report to its last, so the expected count is a running sum of states entering
    and leaving, ordered by date.
    """
    state_window = Window.partitionBy("state")
    day = F.col("day")
    cumulative_window = Window.partitionBy("dataset").orderBy("full_date")
    expected_count = F.sum(F.col("joined") - F.col("leaving")).over(
        cumulative_window
    ) + F.col("leaving")
    return (
        get_reported_periods(reports, feed)
        .withColumns(
            {
                "first": F.min(day).over(state_window),
                "last": F.max(day).over(state_window),
            }
        )
        .groupBy(F.lit(feed.dataset).alias("dataset"), day.alias("full_date"))
        .agg(
            F.count("*").alias("reported"),
            F.count_if(day == F.col("first")).alias("joined"),
            F.count_if(day == F.col("last")).alias("leaving"),
        )
        .withColumn("expected", expected_count)
        .withColumn("completeness_pct", percent(F.col("reported"), F.col("expected")))
        .drop("joined", "leaving")
    )
