"""Filters for raw or curated rows that mirror the feeds' request parameters."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.feeds import FLU, Feed
from epimart.functions.dates import parse_day
from epimart.functions.numbers import parse_number, to_bounded_int
from epimart.functions.text import strip
from epimart.operators.ranking import get_latest_n_rows
from epimart.operators.rows import drop_null_keys

# Default request parameters.
DEFAULT_REGIONS = ("ca", "ny", "tx", "il", "fl")
DEFAULT_FIRST_WEEK = 202448
DEFAULT_LAST_WEEK = 202518
DEFAULT_ROW_LIMIT = 25_000


@dataclass(frozen=True)
class Selection:
    """Curation filters: regions and epiweeks for the weekly feed, a latest-rows limit for the daily feed.

    Filters left as None are not applied.
    """

    regions: Sequence[str] | None = None
    first_week: int | None = None
    last_week: int | None = None
    row_limit: int | None = None

    def apply(self, curated_df: DataFrame, feed: Feed) -> DataFrame:
        """Filter a curated table. The row limit breaks ties on date by state, ascending."""
        if feed is not FLU:
            sorted_df = curated_df.orderBy(F.desc(feed.date), "state")
            return (
                curated_df
                if self.row_limit is None
                else sorted_df.limit(self.row_limit)
            )
        if self.regions is not None:
            curated_df = curated_df.filter(
                F.col("state").isin([code.upper() for code in self.regions])
            )
        if self.first_week is not None:
            curated_df = curated_df.filter(F.col("epiweek") >= self.first_week)
        if self.last_week is not None:
            curated_df = curated_df.filter(F.col("epiweek") <= self.last_week)
        return curated_df


def select_regions_and_weeks(
    raw_df: DataFrame,
    regions: Sequence[str] = DEFAULT_REGIONS,
    first_week: int = DEFAULT_FIRST_WEEK,
    last_week: int = DEFAULT_LAST_WEEK,
) -> DataFrame:
    """Filter weekly rows by region and inclusive epiweek range, normalizing both columns."""
    regions_df = raw_df.withColumn("region", F.lower(strip(F.col("region")))).filter(
        F.col("region").isin([region.lower() for region in regions])
    )
    week_in_range = to_bounded_int(
        parse_number(F.col("epiweek")), first_week, last_week
    )
    return drop_null_keys(regions_df.withColumn("epiweek", week_in_range), ["epiweek"])


def select_latest_rows(
    raw_df: DataFrame, row_limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return the daily rows with the latest valid dates, adding the parsed date as `report_date`."""
    raw_date = F.col("date")

    def get_rows_since(start_date: date) -> DataFrame:
        # ISO dates sort lexicographically, and whitespace-padded ones sort before or after all of
        # them. Parquet predicate pushdown can therefore skip older rows without parsing them.
        recent_df = raw_df.filter(
            (raw_date >= start_date.isoformat()) | (raw_date < "0")
        )
        return drop_null_keys(
            recent_df.withColumn("report_date", parse_day(raw_date)), ["report_date"]
        )

    return get_latest_n_rows(get_rows_since, row_limit, "report_date", "row_id")
