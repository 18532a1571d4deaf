"""Epidemic onset and intensity thresholds by the moving epidemic method (Vega et al., 2013, 2015).

Each past season is split into a pre-epidemic period and an epidemic period. The highest
pre-epidemic values determine the onset threshold; the highest epidemic values determine the
intensity thresholds. The season being graded is always excluded from the training data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epimart.analytics.measures import select_illness
from epimart.functions.dates import season_start_year
from epimart.operators.rows import all_of, all_not_null
from epimart.sources.scratch import materialize

# The epidemic period is extended while another week adds at least this share of the season total.
MIN_WEEK_SHARE = 0.028

# Approximate sample size for a state's thresholds, drawn from each past season's highest weeks.
POOLED_WEEKS = 30

# Below this sample size, a state falls back to the mean thresholds of states with enough data.
MIN_POOLED_WEEKS = 3

# Normal quantiles: 95% of pre-epidemic weeks; 40%, 90% and 97.5% of the epidemic weeks' logarithms.
ONSET_DEVIATIONS = 1.645
INTENSITY_DEVIATIONS = {"medium": -0.253, "high": 1.282, "very_high": 1.960}

THRESHOLDS = [
    "onset_threshold",
    *(f"{grade}_threshold" for grade in INTENSITY_DEVIATIONS),
]
GRADES = ["baseline", "low", *INTENSITY_DEVIATIONS]


def grade_season_intensity(
    flu_df: DataFrame,
    season: int | None = None,
    pooled_weeks: int = POOLED_WEEKS,
    min_pooled_weeks: int = MIN_POOLED_WEEKS,
) -> DataFrame:
    """Return the reported weeks of a season (default: latest) with thresholds and `intensity`.

    Every earlier season with nonzero illness contributes its highest weeks equally to a sample of
    about `pooled_weeks`. A threshold based on fewer than `min_pooled_weeks` falls back to the
    cross-state mean.

    `basis` is 'state' if all thresholds are state-specific, 'pooled' if any uses the fallback, and
    'none', with a null intensity, if no state has enough history. `is_onset` marks the first of two
    consecutive reported weeks above the onset threshold, since a single week is often noise.
    """
    weekly_df = materialize(_season_weeks(flu_df), "season-weeks")
    target_season = season or _get_latest_season(weekly_df)
    history_df = weekly_df.filter(F.col("season") < target_season)
    thresholds_df = materialize(
        compute_state_thresholds(history_df, pooled_weeks, min_pooled_weeks),
        "thresholds",
    )
    pooled_thresholds = thresholds_df.agg(
        F.struct(*(F.avg(name).alias(name) for name in THRESHOLDS))
    ).scalar()

    # Take a running maximum so that thresholds are non-decreasing across grades.
    thresholds = [F.coalesce(name, f"pooled.{name}") for name in THRESHOLDS]
    monotonic_thresholds = {
        name: F.array_max(F.array(*thresholds[: i + 1]))
        for i, name in enumerate(THRESHOLDS)
    }
    basis = (
        F.when(all_not_null(THRESHOLDS), "state")
        .when(all_of(threshold.isNotNull() for threshold in thresholds), "pooled")
        .otherwise("none")
    )
    grade = sum((F.col("wili_pct") > F.col(name)).cast("int") for name in THRESHOLDS)
    state_window = Window.partitionBy("state")
    is_sustained = (F.col("grade") > 0) & (
        F.lead("grade").over(state_window.orderBy("week_ending")) > 0
    )
    onset_week = F.min(F.when(F.col("sustained"), F.col("week_ending"))).over(
        state_window
    )
    return (
        weekly_df.filter(F.col("season") == target_season)
        .join(thresholds_df, "state", "left")
        .withColumn("pooled", pooled_thresholds)
        .withColumns({**monotonic_thresholds, "basis": basis})
        .withColumn("grade", grade)
        .withColumn("sustained", is_sustained)
        .select(
            "state",
            "season",
            "week_ending",
            "wili_pct",
            F.zeroifnull("past_seasons").alias("past_seasons"),
            "basis",
            *THRESHOLDS,
            F.get(F.lit(GRADES), "grade").alias("intensity"),
            onset_week.eqNullSafe(F.col("week_ending")).alias("is_onset"),
        )
    )


def get_current_season(reports_df: DataFrame) -> int | None:
    """Return the latest season with a value in the typed reports, regardless of state coverage.

    Reports received before their week began have a mistyped date and are ignored.
    """
    valid_df = reports_df.filter(
        F.date_sub("week_ending", 7) < F.to_date("received_at")
    )
    return _get_latest_season(
        _season_weeks(valid_df.filter(all_not_null(["state", "week_ending"])))
    )


def compute_state_thresholds(
    weekly_df: DataFrame, pooled_weeks: int, min_pooled_weeks: int
) -> DataFrame:
    """Compute each state's `past_seasons` count and thresholds (null if there are too few weeks)."""
    state_window = Window.partitionBy("state")
    weeks_per_season = F.ceil(pooled_weeks / F.col("past_seasons")).cast("int")

    def top_values(array_col: str) -> Column:
        return F.slice(F.sort_array(array_col, asc=False), 1, weeks_per_season).alias(
            array_col
        )

    def upper_limit(value: Column, z_score: float) -> Column:
        limit = F.avg(value) + F.stddev_samp(value) * z_score
        return F.when(F.count(value) >= min_pooled_weeks, limit)

    intensity_thresholds = (
        F.exp(upper_limit(F.log("during"), z_score)).alias(f"{grade}_threshold")
        for grade, z_score in INTENSITY_DEVIATIONS.items()
    )
    return (
        find_epidemic_periods(weekly_df)
        .withColumn("past_seasons", F.count("*").over(state_window))
        .select("state", "past_seasons", top_values("before"), top_values("during"))
        .select("state", "past_seasons", F.inline(F.arrays_zip("before", "during")))
        .groupBy("state", "past_seasons")
        .agg(
            upper_limit(F.col("before"), ONSET_DEVIATIONS).alias("onset_threshold"),
            *intensity_thresholds,
        )
    )


def find_epidemic_periods(weekly_df: DataFrame) -> DataFrame:
    """Return the weekly values `before` and `during` the epidemic period, per state and season.

    For each length, find the window of consecutive weeks with the largest sum. The epidemic period
    is the shortest such window for which one more week raises that maximum by less than
    `MIN_WEEK_SHARE` of the season total.
    """
    season_window = Window.partitionBy("state", "season").orderBy("week_ending")
    points = F.sort_array(
        F.collect_list(F.struct("week_ending", "wili_pct", "running"))
    )
    seasons_df = (
        weekly_df.repartition("state")
        .withColumn("running", F.sum("wili_pct").over(season_window))
        .groupBy("state", "season")
        .agg(points.alias("points"), F.max("running").alias("total"))
        .withColumn("weeks", F.array_size("points"))
        .filter(F.col("total") > 0)
        .withColumn("sums", F.array_prepend("points.running", 0.0))
    )

    def rolling_sums(length: Column) -> Column:
        starts = F.sequence(F.lit(0), F.col("weeks") - length)
        return F.transform(
            starts, lambda i: F.get("sums", i + length) - F.get("sums", i)
        )

    def is_below_min_gain(length: Column) -> Column:
        gain = F.get("heaviest", length) - F.get("heaviest", length - 1)
        return F.zeroifnull(gain) < F.col("total") * MIN_WEEK_SHARE

    # Cap the window length: at most 1 / MIN_WEEK_SHARE weeks can each add the minimum share.
    lengths = F.sequence(F.lit(1), F.least("weeks", F.lit(int(1 / MIN_WEEK_SHARE) + 1)))
    start = F.array_position("runs", F.array_max("runs")).cast("int")
    return (
        seasons_df.withColumn(
            "heaviest", F.transform(lengths, lambda n: F.array_max(rolling_sums(n)))
        )
        .withColumn("length", F.array_min(F.filter(lengths, is_below_min_gain)))
        .withColumn("runs", rolling_sums(F.col("length")))
        .withColumn("start", start)
        .select(
            "state",
            "season",
            F.slice("points.wili_pct", 1, F.col("start") - 1).alias("before"),
            F.slice("points.wili_pct", "start", "length").alias("during"),
        )
    )


def _season_weeks(flu_df: DataFrame) -> DataFrame:
    return (
        select_illness(flu_df)
        .filter("wili_pct >= 0")
        .withColumn("season", season_start_year(F.col("week_ending")))
    )


def _get_latest_season(weekly_df: DataFrame) -> int | None:
    return weekly_df.agg(F.max("season")).first()[0]
