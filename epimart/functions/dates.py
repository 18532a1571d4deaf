"""Column expressions for dates, epidemiological weeks and illness seasons."""

import math
import re
from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from epimart.errors import JobError
from epimart.functions.numbers import to_bounded_int
from epimart.functions.text import regexp_extract_or_null, strip

SEASON_START_MONTH = 10

_ISO_DATE_PATTERN = r"(?U)^\s*+((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]|\s*+\z)"


class WeekCalendar(Enum):
    """Week numbering system. The value is the number of days from the start of a week to Saturday.

    In both calendars week 1 contains January 4, and a week belongs to the year of its middle day.
    They produce the same Saturdays except in years that start on a Thursday.
    """

    ISO = 5
    MMWR = 6


def parse_day(text: Column) -> Column:
    """Parse a YYYY-MM-DD date, ignoring any trailing time. Return null if it is invalid.

    Other formats are not inferred, because a value such as `03/04/2025` is ambiguous.
    """
    return regexp_extract_or_null(text, _ISO_DATE_PATTERN).try_cast("date")


def parse_date_with_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse a date with the first matching format, such as `MM/DD/YYYY`. Return null if none match."""

    def parse_with_format(date_format: str) -> Column:
        tokens = re.findall("YYYY|MM|DD", date_format)
        if sorted(tokens) != ["DD", "MM", "YYYY"]:
            raise JobError(
                f"the date layout '{date_format}' needs YYYY, MM and DD once each"
            )
        pattern = re.sub(
            "YYYY|MM|DD",
            lambda match: f"([0-9]{{{len(match[0])}}})",
            re.escape(date_format),
        )
        iso_replacement = "-".join(
            f"${tokens.index(token) + 1}" for token in ("YYYY", "MM", "DD")
        )
        matched = regexp_extract_or_null(strip(text), rf"^({pattern})\z")
        return parse_day(F.regexp_replace(matched, pattern, iso_replacement))

    return F.coalesce(*map(parse_with_format, formats), F.lit(None).cast("date"))


def format_iso_date(day: Column) -> Column:
    """Format a date as YYYY-MM-DD."""
    return F.date_format(day, "yyyy-MM-dd")


def date_key(day: Column) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return F.year(day).cast("bigint") * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def date_parts(day: Column) -> list[Column]:
    """Return the calendar `year` and `month`. Around New Year, `year` may differ from the epiweek year."""
    return [F.year(day).alias("year"), F.month(day).alias("month")]


def to_epiweek(value: Column) -> Column:
    """Cast a six-digit whole number to a YYYYWW int, otherwise null. The week is not validated."""
    return to_bounded_int(value, 100_000, 999_999)


def week_ending(epiweek: Column, calendar: WeekCalendar = WeekCalendar.ISO) -> Column:
    """Return the Saturday of week YYYYWW, or null if that year has no such week."""
    year = (epiweek / 100).cast("int")
    # Week 1 starts within the seven days ending January 4, which gives a lower bound for its Saturday.
    lower_bound = F.date_add(F.make_date(year, F.lit(1), F.lit(4)), calendar.value - 6)
    saturday = F.date_add(saturday_on_or_after(lower_bound), (epiweek % 100 - 1) * 7)
    middle_day = F.date_add(saturday, 3 - calendar.value)
    return F.when(F.year(middle_day) == year, saturday)


def iso_epiweek(day: Column) -> Column:
    """Return the ISO week of a date as YYYYWW."""
    return F.extract(F.lit("YEAROFWEEK"), day) * 100 + F.weekofyear(day)


def saturday_on_or_after(day: Column) -> Column:
    """Return the last day of the Sunday-to-Saturday week containing `day`."""
    return F.next_day(F.date_sub(day, 1), "Saturday")


def season_start_year(day: Column) -> Column:
    """Return the start year of the October-to-September illness season containing `day`."""
    return F.year(day) - (F.month(day) < SEASON_START_MONTH).cast("int")


def years_since_2020(date_col: str) -> Column:
    """Return the fractional years since January 1, 2020, using 365.25 days per year."""
    return F.datediff(date_col, F.lit("2020-01-01").cast("date")) / 365.25


def annual_fourier_terms(date_col: str, harmonics: int) -> dict[str, Column]:
    """Build sine and cosine features for annual seasonality, at 1 to `harmonics` cycles per year."""
    angle = years_since_2020(date_col) * (2 * math.pi)
    return {
        f"{trig_func.__name__}_{harmonic}": trig_func(angle * harmonic)
        for harmonic in range(1, harmonics + 1)
        for trig_func in (F.sin, F.cos)
    }
