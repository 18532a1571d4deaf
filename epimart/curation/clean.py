"""Cleaning and deduplication rules that turn raw text rows into curated rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.feeds import FLU, HOSPITAL, Feed
from epimart.functions.dates import WeekCalendar, parse_day, to_epiweek, week_ending
from epimart.functions.numbers import (
    parse_number,
    round_half_even,
    rounded_percent,
    to_count,
)
from epimart.functions.text import normalize_code
from epimart.operators.latest import keep_latest
from epimart.operators.rows import (
    all_not_null,
    drop_null_keys,
    require_columns,
    with_optional_columns,
)
from epimart.schemas import RAW_CONFIRMED, RAW_ICU, RAW_SUSPECTED


def clean_keys(
    raw: DataFrame,
    feed: Feed,
    carry: Sequence[str] = (),
    calendar: WeekCalendar = WeekCalendar.ISO,
) -> DataFrame:
    """Normalize the state and period keys (null if invalid) and pass `carry` columns through."""
    require_columns(raw, [feed.raw_state, feed.raw_period])
    state = normalize_code(F.col(feed.raw_state)).alias("state")
    if feed is HOSPITAL:
        return raw.select(state, parse_day(F.col("date")).alias("report_date"), *carry)
    epiweek = F.col("epiweek")
    return (
        raw.select(state, parse_number(epiweek).alias("epiweek"), *carry)
        .withColumn("epiweek", to_epiweek(epiweek))
        .withColumn("week_ending", week_ending(epiweek, calendar))
    )


def clean(
    raw: DataFrame,
    feed: Feed,
    carry: Sequence[str] = (),
    calendar: WeekCalendar = WeekCalendar.ISO,
) -> DataFrame:
    """Return the curated and `carry` columns for all rows with valid keys.

    A missing key column raises an error; a missing measure column is treated as all null.
    """
    with_measures = with_optional_columns(raw, feed.raw_measures)
    keyed = clean_keys(with_measures, feed, [*feed.raw_measures, *carry], calendar)
    return project_curated_columns(drop_null_keys(keyed, feed.grain), feed, carry)


def project_curated_columns(
    keyed: DataFrame, feed: Feed, carry: Sequence[str] = ()
) -> DataFrame:
    """Parse the raw measures of rows with cleaned keys; select the curated and `carry` columns."""
    return (
        keyed.withColumns(
            {name: parse_number(F.col(name)) for name in feed.raw_measures}
        )
        .withColumns(_MEASURE_BUILDERS[feed]())
        .select(*feed.columns, *carry)
    )


def curate(
    raw: DataFrame,
    feed: Feed,
    order: Sequence[str] = ("row_id",),
    within: Sequence[str] = (),
    calendar: WeekCalendar = WeekCalendar.ISO,
) -> DataFrame:
    """Clean raw rows and deduplicate by state and period, keeping the last row by `order`.

    The last row is kept even if all its measures are null. Columns in `within`, such as a
    snapshot ID, extend the deduplication key so that each group is curated independently.
    """
    cleaned = clean(raw, feed, [*within, *order], calendar)
    return keep_latest(cleaned, [*feed.grain, *within], order).drop(*order)


def deduplicate_reports(reports: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate typed reports by state and date, keeping the row with the highest `row_id`.

    Rows with a null state or date are dropped. Values are not modified.
    """
    valid_reports = reports.filter(all_not_null(feed.grain)).select(
        *feed.columns, "row_id"
    )
    return keep_latest(valid_reports, feed.grain, ["row_id"]).drop("row_id")


def _illness_measures() -> dict[str, Column]:
    return {
        "ili_pct": round_half_even(F.col("ili"), 3),
        "wili_pct": round_half_even(F.col("wili"), 3),
        "ili_cases": to_count(F.col("num_ili")),
        "patient_visits": to_count(F.col("num_patients")),
    }


def _hospital_measures() -> dict[str, Column]:
    total_beds = F.col("inpatient_beds")
    used_beds = F.col("inpatient_beds_used")
    return {
        "inpatient_beds": to_count(total_beds),
        "inpatient_beds_used": to_count(used_beds),
        "bed_utilization_pct": rounded_percent(used_beds, total_beds),
        "icu_covid_patients": F.col(RAW_ICU),
        "covid_admissions": to_count(F.col(RAW_CONFIRMED)),
        "covid_admissions_suspected": F.col(RAW_SUSPECTED),
    }


_MEASURE_BUILDERS = {FLU: _illness_measures, HOSPITAL: _hospital_measures}
