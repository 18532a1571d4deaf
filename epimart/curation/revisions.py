"""Track how reported values are revised across raw snapshots.

Each snapshot is curated independently first, leaving at most one row per state, period and
snapshot. This bounds the window partition size regardless of how many duplicates the feed sends.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epimart.curation.clean import clean, curate
from epimart.feeds import FLU, HOSPITAL, Feed
from epimart.functions.dates import WeekCalendar
from epimart.ingest.snapshots import list_csv_snapshots, get_latest_snapshot_ids
from epimart.operators.latest import keep_latest


def curate_snapshots(raw: DataFrame, listing: DataFrame, feed: Feed) -> DataFrame:
    """Curate each snapshot independently and add its `run_date`, `modified_at` and `recency`."""
    snapshots = list_csv_snapshots(listing, feed).drop("feed", "file_path")
    return curate(raw, feed, within=["snapshot_id"]).join(snapshots, "snapshot_id")


def get_latest_records(
    raw: DataFrame,
    listing: DataFrame,
    feed: Feed,
    calendar: WeekCalendar = WeekCalendar.ISO,
) -> DataFrame:
    """Return the last row per state and period from the latest listed snapshot containing it.

    Values are never combined across rows. The curated columns are followed by that snapshot's
    `snapshot_id` and `recency`.
    """
    snapshots = list_csv_snapshots(listing, feed).select("snapshot_id", "recency")
    cleaned = clean(raw, feed, ["snapshot_id", "row_id"], calendar).join(
        snapshots, "snapshot_id"
    )
    with_sort_key = cleaned.withColumn("newness", -F.col("recency"))
    latest = keep_latest(with_sort_key, feed.grain, ["newness", "row_id"])
    return latest.select(*feed.columns, "snapshot_id", "recency")


def get_records_as_of(
    raw: DataFrame, listing: DataFrame, feed: Feed, as_of_date: date
) -> DataFrame:
    """Return the records as of the end of `as_of_date`, pruning later snapshots at scan time.

    Periods that had aged out of the extracts by then are retained. `in_curated` flags rows from
    the latest snapshot as of that date, which made up the curated table at the time.
    """
    listing_as_of = listing.filter(F.to_date("modified_at") <= as_of_date)
    snapshot_ids = [
        row.snapshot_id
        for row in list_csv_snapshots(listing_as_of, feed)
        .select("snapshot_id")
        .collect()
    ]
    latest = get_latest_records(
        raw.filter(F.col("snapshot_id").isin(snapshot_ids)), listing_as_of, feed
    )
    return latest.withColumn("in_curated", F.col("recency") == 1).drop("recency")


def build_revision_history(curated_snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the weekly flu records, with `valid_from` and `valid_to`.

    Absence from a snapshot does not close a version, because extracts cover different weeks.
    """
    oldest_first = Window.partitionBy(*FLU.key).orderBy(F.desc("recency"))
    measures = F.struct(*FLU.measures)
    changed = ~measures.eqNullSafe(F.lag(measures).over(oldest_first))
    return (
        curated_snapshots.withColumn("changed", changed)
        .filter("changed")
        .select(
            "state",
            "epiweek",
            F.row_number().over(oldest_first).alias("version_no"),
            *FLU.measures,
            F.col("modified_at").alias("valid_from"),
            F.lead("modified_at").over(oldest_first).alias("valid_to"),
        )
    )


def backfill_by_lag(curated_snapshots: DataFrame) -> DataFrame:
    """Compare earlier published values with the latest ones, grouped by reporting lag in weeks."""
    newest_first = Window.partitionBy(*FLU.grain).orderBy("recency")
    pairs = curated_snapshots.select(
        F.floor(F.datediff("run_date", "week_ending") / 7)
        .cast("int")
        .alias("lag_weeks"),
        F.row_number().over(newest_first).alias("place"),
        "wili_pct",
        "patient_visits",
        F.first("wili_pct").over(newest_first).alias("final_wili"),
        F.first("patient_visits").over(newest_first).alias("final_visits"),
    )
    abs_revision = F.abs(F.col("wili_pct") - F.col("final_wili"))
    return (
        pairs.filter("place > 1")
        .dropna()
        .groupBy("lag_weeks")
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(abs_revision != 0).alias("revised"),
            F.avg(abs_revision).alias("mean_abs_revision"),
            F.try_divide(F.sum("patient_visits"), F.sum("final_visits")).alias(
                "visits_share"
            ),
        )
    )


def diff_hospital_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows added, removed or revised between two curated hospital tables."""

    def nest_measures(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(
            *HOSPITAL.grain, F.struct(*HOSPITAL.measures).alias(struct_name)
        )

    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("revised")
    )
    return (
        nest_measures(old, "old")
        .join(nest_measures(new, "new"), HOSPITAL.grain, "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            *HOSPITAL.grain,
            change_type.alias("change_type"),
            F.col("old.inpatient_beds_used").alias("old_used"),
            F.col("new.inpatient_beds_used").alias("new_used"),
            F.col("old.bed_utilization_pct").alias("old_pct"),
            F.col("new.bed_utilization_pct").alias("new_pct"),
        )
    )


def diff_latest_snapshots(raw: DataFrame, listing: DataFrame) -> DataFrame:
    """Diff the two latest hospital snapshots, reading only those. A missing one counts as empty."""
    latest_ids = get_latest_snapshot_ids(listing, HOSPITAL, 2)
    new, old = (
        curate(raw.filter(F.col("snapshot_id").isin(snapshot_ids)), HOSPITAL)
        for snapshot_ids in (latest_ids[:1], latest_ids[1:])
    )
    return diff_hospital_tables(old, new)
