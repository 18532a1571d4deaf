"""Time series operations, applied per key.

They partition by key, which is safe only once a key has a bounded number of rows per day: the
partition size is then bounded by the date range, regardless of table size or key skew. Callers
deduplicate or aggregate by key and date first.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from epimart.operators.rows import union_all


def days_window(
    key_col: str, date_col: str, start_offset: int, end_offset: int
) -> WindowSpec:
    """Return a per-key range window between two offsets in calendar days; negative is earlier."""
    return (
        Window.partitionBy(key_col)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start_offset, end_offset)
    )


def value_at_day_offset(
    value_col: Column | str, key_col: str, date_col: str, offset_days: int
) -> Column:
    """Return the key's value exactly `offset_days` after the row's date, or null if missing."""
    return F.max(value_col).over(
        days_window(key_col, date_col, offset_days, offset_days)
    )


def sessionize_intervals(
    intervals_df: DataFrame,
    key_col: str,
    start_col: str,
    end_col: str,
    max_gap_days: int,
) -> DataFrame:
    """Add a per-key session ID, `spell`, grouping intervals with gaps of at most `max_gap_days`.

    Intervals may overlap. For single days, pass the same column as `start_col` and `end_col`.
    """
    window = Window.partitionBy(key_col).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "_opens", F.datediff(start_col, prev_max_end) > max_gap_days
        )
        .withColumn("spell", F.count_if("_opens").over(window))
        .drop("_opens")
    )


def forward_fill(
    df: DataFrame, key_col: str, date_col: str, max_age_days: int
) -> DataFrame:
    """Forward-fill missing dates for up to `max_age_days`, adding each row's `age_days`.

    No rows are added after a key's last observation.
    """
    gap_days = F.datediff(
        F.lead(date_col).over(Window.partitionBy(key_col).orderBy(date_col)), date_col
    )
    fill_days = F.least(F.coalesce(gap_days - 1, F.lit(0)), F.lit(max_age_days))
    return (
        df.withColumn("_reach", fill_days)
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), "_reach")))
        .withColumn(date_col, F.date_add(date_col, "age_days"))
        .drop("_reach")
    )


def asof_join_running_max(
    df: DataFrame, events_df: DataFrame, key_col: str, date_col: str, value_col: str
) -> DataFrame:
    """As-of join: add the maximum `value_col` of the key's events on or before the row's date.

    Both DataFrames have `key_col` and `date_col`. Events are aggregated by key and date and unioned
    with the series, which avoids a range join of each row to all earlier events.
    """
    daily_max_df = events_df.groupBy(key_col, date_col).agg(
        F.max(value_col).alias(value_col)
    )
    combined_df = union_all([df.withColumn("_wanted", F.lit(True)), daily_max_df])
    running_max = F.max(value_col).over(Window.partitionBy(key_col).orderBy(date_col))
    return (
        combined_df.withColumn(value_col, running_max).filter("_wanted").drop("_wanted")
    )


def smooth_exponentially(
    df: DataFrame, key_col: str, date_col: str, value_col: str, weight: float
) -> DataFrame:
    """Return key, date, value and `smoothed`, the exponential moving average with alpha `weight`.

    Window functions cannot reference their own previous result, so each series is collected into
    an array and folded.
    """
    if not 0 < weight <= 1:
        raise ValueError(f"weight must be above 0 and at most 1, not {weight}")

    def append_smoothed(acc: Column, value: Column) -> Column:
        previous = F.try_element_at(acc, F.lit(-1))
        smoothed = F.coalesce(value * weight + previous * (1 - weight), value)
        return F.concat(acc, F.array(smoothed))

    points_df = df.groupBy(key_col).agg(
        F.sort_array(F.collect_list(F.struct(date_col, value_col))).alias("p")
    )
    arrays_df = points_df.select(key_col, f"p.{date_col}", f"p.{value_col}")
    smoothed_values = F.aggregate(
        value_col, F.array().cast("array<double>"), append_smoothed
    )
    return arrays_df.withColumn("smoothed", smoothed_values).select(
        key_col, F.inline(F.arrays_zip(date_col, value_col, "smoothed"))
    )
