"""Audit counts and quarantine for raw rows dropped during curation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.curation.clean import clean_keys
from epimart.feeds import Feed
from epimart.functions.dates import parse_date_with_formats
from epimart.lake import Lake
from epimart.operators.rows import filter_without_pushdown
from epimart.sources.versions import replace_parquet

BAD_PERIOD, BAD_STATE = "bad_period", "bad_state"


def count_outcomes(raw: DataFrame, feed: Feed) -> DataFrame:
    """Count rows per snapshot by outcome: invalid period, invalid state, superseded or kept."""
    key_counts = (
        clean_keys(raw, feed, ["snapshot_id"])
        .groupBy("snapshot_id", *feed.grain)
        .count()
    )
    reason = _drop_reason(feed)
    row_count = F.col("count")

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    return key_counts.groupBy(F.lit(feed.code).alias("feed"), "snapshot_id").agg(
        F.sum(row_count).alias("raw_rows"),
        sum_if(reason == BAD_PERIOD, row_count).alias(BAD_PERIOD),
        sum_if(reason == BAD_STATE, row_count).alias(BAD_STATE),
        sum_if(reason.isNull(), row_count - 1).alias("superseded"),
        F.count_if(reason.isNull()).alias("kept"),
    )


def audit_snapshots(raw: DataFrame, feed: Feed, lake: Lake) -> DataFrame:
    """Quarantine rows with invalid keys, write outcome counts to `audits/` and return them."""
    quarantine_bad_keys(raw, feed, lake)
    return replace_parquet(count_outcomes(raw, feed), lake / f"audits/{feed.code}")


def quarantine_bad_keys(
    raw: DataFrame, feed: Feed, lake: Lake, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the feed's quarantine table with the rows that have invalid keys, and return it.

    Rows gain a `reason` column but keep their raw values, so they can be fixed and resubmitted.
    Dates matching any of the additional `date_formats` are treated as valid.
    """
    aliases = [f"raw_{index}" for index in range(len(raw.columns))]
    keyed = clean_keys(
        raw.withColumns(dict(zip(aliases, map(F.col, raw.columns)))), feed, aliases
    )
    if date_formats:
        raw_period = F.col(aliases[raw.columns.index(feed.raw_period)])
        parsed_date = F.coalesce(
            feed.date, parse_date_with_formats(raw_period, date_formats)
        )
        keyed = keyed.withColumn(feed.date, parsed_date)
    dropped = filter_without_pushdown(
        keyed.withColumn("reason", _drop_reason(feed)), F.isnotnull("reason")
    )
    quarantined = dropped.select(*aliases, "reason").toDF(*raw.columns, "reason")
    return replace_parquet(quarantined, lake / f"quarantine/{feed.code}")


def _drop_reason(feed: Feed) -> Column:
    return F.when(F.isnull(feed.date), BAD_PERIOD).when(F.isnull("state"), BAD_STATE)
