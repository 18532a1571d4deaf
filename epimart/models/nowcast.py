"""Nowcasting: adjust recent weekly values for expected backfill.

Late-reporting providers cause a value to be revised for weeks after it is first published. The
remaining drift, as a log ratio, is modelled as the national mean for the value's age multiplied by
a per-state factor.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epimart.feeds import FLU
from epimart.functions.numbers import clamp
from epimart.sources.scratch import materialize

BACKTEST_START = date(2026, 3, 14)

# Ages in days: a value is nowcast up to FRESH_DAYS and treated as final from SETTLED_DAYS.
FRESH_DAYS = 14
SETTLED_DAYS = 42

# A larger log ratio indicates a corrected data entry error rather than backfill.
_MAX_DRIFT = 1.0

# Shrinks each state's factor toward 1, as if it had this many extra samples with national drift.
_PRIOR_SAMPLE_SIZE = 1.0


def backtest_nowcasts(
    snapshots_df: DataFrame, start: date = BACKTEST_START
) -> DataFrame:
    """Train on weeks before `start` and nowcast the first published value of each week since.

    Only values first published within `FRESH_DAYS` are nowcast. `snapshots_df` holds every
    snapshot's curated weekly rows, as returned by `curate_snapshots`.
    """
    revisions_df = materialize(_with_latest_revision(snapshots_df), "publications")
    revision_ratio = F.col("latest_wili") / F.col("wili_pct")
    train_df = revisions_df.filter(
        (F.col("week_ending") < start)
        & (F.col("latest_age") >= SETTLED_DAYS)
        & (F.col("wili_pct") > 0)
        & (F.col("latest_wili") > 0)
    ).withColumn("drift", clamp(F.log(revision_ratio), -_MAX_DRIFT, _MAX_DRIFT))

    national_drift_df = train_df.groupBy("age_weeks").agg(
        F.avg("drift").alias("expected")
    )
    drift_by_age_df = materialize(national_drift_df, "drift-by-age")
    expected = F.col("expected")
    prior = F.avg(expected * expected) * _PRIOR_SAMPLE_SIZE
    sum_xy = F.sum(expected * F.col("drift"))
    sum_xx = F.sum(expected * expected)
    slope = F.try_divide(sum_xy + prior, sum_xx + prior)
    state_factors_df = (
        train_df.join(drift_by_age_df, "age_weeks")
        .groupBy("state")
        .agg(slope.alias("factor"))
    )

    drift = F.zeroifnull(expected) * F.coalesce("factor", F.lit(1.0))
    nowcast = F.col("wili_pct") * F.exp(clamp(drift, -_MAX_DRIFT, _MAX_DRIFT))
    return (
        revisions_df.filter((F.col("week_ending") >= start) & F.col("is_first"))
        .filter(F.col("age") <= FRESH_DAYS)
        .join(drift_by_age_df, "age_weeks", "left")
        .join(state_factors_df, "state", "left")
        .select(
            "state",
            "epiweek",
            F.col("wili_pct").alias("first_wili"),
            clamp(nowcast, 0.0, 100.0).alias("nowcast"),
            "latest_wili",
        )
    )


def _with_latest_revision(snapshots_df: DataFrame) -> DataFrame:
    """Return values published before `SETTLED_DAYS`, each with the latest revision of its week."""
    recency_window = Window.partitionBy(*FLU.grain).orderBy("recency")
    age = F.datediff("run_date", "week_ending")
    revisions_df = snapshots_df.select(
        *FLU.grain,
        "epiweek",
        "wili_pct",
        age.alias("age"),
        F.floor(age / 7).alias("age_weeks"),
        F.lead("recency").over(recency_window).isNull().alias("is_first"),
        F.first("wili_pct").over(recency_window).alias("latest_wili"),
        F.first(age).over(recency_window).alias("latest_age"),
    )
    return revisions_df.filter(
        F.col("age").between(0, SETTLED_DAYS - 1) & F.isnotnull("wili_pct")
    )
