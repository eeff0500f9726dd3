"""Calendar dimension builders. Calendars have one row per day, so their size is independent of data volume."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, concat, date_add, dayofmonth, lit, weekday

from parcelyard.functions import dates
from parcelyard.operators.joins import broadcast_if_few, with_match_flag, lookup_join
from parcelyard.operators.periods import explode_date_range

OPERATIONAL_START_DATE = date(2026, 1, 1)
OPERATIONAL_END_DATE = date(2035, 12, 31)
HOLIDAYS_START_DATE = date(2025, 1, 1)

# A single mistyped year can inflate a calendar derived from the facts' date range to millions of rows.
MAX_BROADCAST_DAYS = 100_000

# Reporting periods longer than a month, as column name -> (label prefix, months per period).
_MULTI_MONTH_PERIODS = {
    "quarter_label": ("Tri", 3),
    "half_label": ("Sem ", 6),
    "bimester_label": ("Bi ", 2),
    "third_label": ("Cu ", 4),
}


def build_date_range(spark: SparkSession, first: date, last: date) -> DataFrame:
    """Return one row per day from `first` to `last` inclusive, in the column `fecha`."""
    offsets = spark.range(0, (last - first).days + 1, numPartitions=1)
    return offsets.select(date_add(lit(first), col("id").cast("int")).alias("fecha"))


def with_day_type_flags(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the 0/1 flags `is_weekend`, `is_holiday` and `is_business`. Dates in `holidays` must be unique."""
    is_weekend = weekday("fecha") >= 5
    is_holiday = col("is_holiday")
    flags = {
        "is_weekend": is_weekend,
        "is_holiday": is_holiday,
        "is_business": ~is_weekend & ~is_holiday,
    }
    flagged = with_match_flag(days, holidays, "fecha", "is_holiday")
    return flagged.withColumns({name: flag.cast("int") for name, flag in flags.items()})


def build_operational_calendar(
    holidays: DataFrame,
    first: date = OPERATIONAL_START_DATE,
    last: date = OPERATIONAL_END_DATE,
) -> DataFrame:
    """Build the planning and payroll calendar. Each week belongs entirely to the year of its Monday."""
    week_start = dates.week_start("fecha")
    week = dates.monday_number(week_start)
    return with_day_type_flags(
        build_date_range(holidays.sparkSession, first, last), holidays
    ).select(
        "fecha",
        F.year("fecha").alias("year"),
        F.month("fecha").alias("month"),
        dayofmonth("fecha").alias("day"),
        (weekday("fecha") + 1).alias("weekday"),
        "is_weekend",
        "is_holiday",
        "is_business",
        week_start.alias("week_start"),
        date_add(week_start, 6).alias("week_end"),
        week.alias("week"),
        dates.week_key(F.year(week_start), week).alias("year_week"),
        dates.month_label("fecha").alias("year_month"),
        dates.half_month("fecha").alias("half"),
        dates.half_month_label("fecha").alias("half_label"),
    )


def build_business_day_calendar(
    facts: DataFrame, day: str, holidays: DataFrame
) -> DataFrame:
    """Build a calendar over the facts' date range, with `business_index` as the running count of business days.

    Counting business days between two dates then takes two lookups and a subtraction instead of a range aggregation.
    """
    bounds = facts.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    days = bounds.select(explode_date_range("first", "last").alias("fecha"))
    business_index = F.sum("is_business").over(Window.orderBy("fecha")).cast("int")
    return with_day_type_flags(days, holidays).select(
        "fecha", "is_business", business_index.alias("business_index")
    )


def with_business_index(
    facts: DataFrame, calendar: DataFrame, days: Iterable[str]
) -> DataFrame:
    """Add the business day index `<day>_index` for each date column. Dates outside the calendar get null."""
    index_lookup = broadcast_if_few(
        calendar.select("fecha", "business_index"), MAX_BROADCAST_DAYS
    )
    for day in days:
        facts = lookup_join(facts, index_lookup.toDF(day, f"{day}_index"), day)
    return facts


def with_report_labels(calendar: DataFrame) -> DataFrame:
    """Add the Spanish period labels used to group commercial reports. In this calendar, week 1 starts on 1 January."""
    year = F.year("fecha")
    month = F.month("fecha")
    week = dates.week_of_year("fecha")

    def format_label(prefix: str, months_per_period: int) -> Column:
        return concat(lit(prefix), ceil(month / months_per_period), lit(" - "), year)

    return calendar.withColumns(
        {
            "year": year,
            "month": month,
            "month_name": dates.month_name("fecha"),
            "week": week,
            "week_label": concat(year, lit(" - "), week),
            **{
                name: format_label(*period)
                for name, period in _MULTI_MONTH_PERIODS.items()
            },
        }
    )
