"""Period keys, week numbers and timestamp arithmetic.

Timestamps are local times without a time zone. They are never converted here, so results do not depend on the session
time zone or on daylight saving time.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    concat,
    date_format,
    dayofmonth,
    dayofyear,
    element_at,
    hour,
    lit,
    lpad,
    make_dt_interval,
    month,
    nullif,
    to_date,
    trunc,
    weekday,
    when,
)

from parcelyard.functions.values import ColumnOrName, as_column

# Sentinel values the source systems use for a missing date and for an open-ended period.
MISSING_DATE = date(1900, 1, 1)
END_OF_TIME = date(9999, 12, 31)

# Month names as they appear in the branch spreadsheets.
SPANISH_MONTHS = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)


def placeholder_date_to_null(day: ColumnOrName) -> Column:
    """Replace the `MISSING_DATE` sentinel with null."""
    return nullif(as_column(day), lit(MISSING_DATE))


def within_last_days(timestamp: ColumnOrName, days: int, run_date: date) -> Column:
    """Check whether a date or timestamp is at most `days` days before `run_date`. Future values also match."""
    return as_column(timestamp) >= lit(run_date - timedelta(days=days))


def day_key(day: ColumnOrName) -> Column:
    """Format a date as `yyyyMMdd`. Used in an id on every parcel line; arithmetic is faster than `date_format`."""
    return lpad(F.year(day) * 10_000 + month(day) * 100 + dayofmonth(day), 8, "0")


def month_key(day: ColumnOrName) -> Column:
    """Format a date as `yyyyMM`, e.g. `202609`."""
    return date_format(day, "yyyyMM")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as `yyyy-MM`, e.g. `2026-09`."""
    return date_format(to_date(timestamp), "yyyy-MM")


def half_month(day: ColumnOrName) -> Column:
    """Return 1 for days 1-15 of the month and 2 for later days."""
    return (dayofmonth(day) > 15).cast("int") + 1


def half_month_label(day: ColumnOrName) -> Column:
    """Return the semi-monthly pay period label, e.g. `2026-09 Q2`."""
    return concat(month_label(day), lit(" Q"), half_month(day))


def week_key(year: ColumnOrName, week: ColumnOrName) -> Column:
    """Build a year-week key, e.g. `202605`. Avoids `lpad`, which would truncate weeks longer than two digits."""
    week = as_column(week)
    return concat(year, when(week.between(0, 9), "0").otherwise(""), week)


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(to_date(timestamp), "week")


def monday_number(monday: ColumnOrName) -> Column:
    """Return the 1-based index of a Monday among the Mondays of its year."""
    return ceil(dayofyear(monday) / 7).cast("int")


def week_of_year(day: ColumnOrName) -> Column:
    """Return the week number, where weeks start on Monday and week 1 contains 1 January. This is not the ISO week."""
    return ceil((dayofyear(day) + weekday(trunc(day, "year"))) / 7).cast("int")


def month_name(day: ColumnOrName) -> Column:
    """Return the lowercase Spanish month name for a date."""
    return element_at(lit([name.lower() for name in SPANISH_MONTHS]), month(day))


def month_number(name: ColumnOrName) -> Column:
    """Return the month number for an exact match in `SPANISH_MONTHS`, or null if there is none."""
    return nullif(
        array_position(lit(list(SPANISH_MONTHS)), as_column(name)), lit(0)
    ).cast("int")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which would convert through the session time zone."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("long")
