"""Claim review and resolution times, in business days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc_nulls_last,
    explode,
    expr,
    when,
)

from parcelyard.functions.dates import month_label
from parcelyard.operators.selection import first_per_key
from parcelyard.plans.calendars.days import (
    build_business_day_calendar,
    with_business_index,
)
from parcelyard.plans.claims.cases import status_rank, with_branch
from parcelyard.sources.extracts import MasterLists

DATE_COLUMNS = ["opened", "review_asked", "closed"]


def get_case_dates(claims: DataFrame, lists: MasterLists) -> DataFrame:
    """Return each case's branch and dates, aggregated over the records of its furthest stage."""
    ranked = with_branch(claims.dropna(subset=["case_id"]), lists).withColumn(
        "stage", status_rank()
    )
    stage_dates = ranked.groupBy("case_id", "stage").agg(
        *(F.min(name).alias(name) for name in ("branch", "opened", "review_asked")),
        F.max("closed").alias("closed"),
    )
    return first_per_key(stage_dates, ["case_id"], [desc_nulls_last("stage")])


def compute_resolution_times(cases: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute the mean and 90th percentile of business days to review and closure, per branch and opening month.

    A duration is null if either date is missing or the end date precedes the opening date.
    """
    calendar = build_business_day_calendar(
        cases.select(explode(array(*DATE_COLUMNS)).alias("day")), "day", holidays
    )

    def business_days_until(end_col: str) -> Column:
        return when(
            col(end_col) >= col("opened"), col(f"{end_col}_index") - col("opened_index")
        )

    durations = {
        "review": business_days_until("review_asked"),
        "close": business_days_until("closed"),
    }
    case_durations = with_business_index(cases, calendar, DATE_COLUMNS).withColumns(
        durations
    )
    return case_durations.groupBy("branch", month_label("opened").alias("month")).agg(
        count("*").alias("cases"),
        count("review").alias("reviewed_cases"),
        count("close").alias("closed_cases"),
        *(avg(name).alias(f"{name}_mean") for name in durations),
        *(
            expr(
                f"int(percentile_disc(0.9) WITHIN GROUP (ORDER BY {name})) AS {name}_p90"
            )
            for name in durations
        ),
    )
