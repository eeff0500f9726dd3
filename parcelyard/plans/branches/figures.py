"""Transformations for branch locations and the metrics that branches report in spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, lpad, make_date, try_divide, when

from parcelyard.functions.dates import month_key, month_number, week_key
from parcelyard.functions.parsing import dot_number
from parcelyard.functions.text import piece
from parcelyard.functions.values import or_zero, total
from parcelyard.operators.joins import lookup_join
from parcelyard.sources.extracts import MasterLists
from parcelyard.sources.sheets import RECORD_KEY


def parse_locations(master_lists: MasterLists) -> DataFrame:
    """Return the branches with coordinates parsed from strings such as `-33.00142, -66.69317`."""
    return master_lists.rows(
        "branch", "prov_codigo", "nombre", "region", "lat_long"
    ).select(
        col("prov_codigo").alias("branch"),
        col("nombre").alias("name"),
        "region",
        dot_number(piece("lat_long", ", ", 0)).alias("latitude"),
        dot_number(piece("lat_long", ", ", 1)).alias("longitude"),
    )


def with_period_columns(monthly_metrics: DataFrame) -> DataFrame:
    """Derive `month_no`, `month_start` and `year_month` from the month name and year. Invalid input yields null."""
    month_no = month_number("month")
    year = col("year")
    month_start = make_date(
        when(year.between(1900, 9999), year).cast("int"), month_no, lit(1)
    )
    return monthly_metrics.withColumns(
        {
            "month_no": lpad(month_no, 2, "0"),
            "month_start": month_start,
            "year_month": month_key(month_start),
        }
    )


def calculate_unit_economics(monthly_metrics: DataFrame) -> DataFrame:
    """Calculate parcels per trip and unit revenues for each record. A ratio is null if its denominator is null or 0."""
    return monthly_metrics.dropna(subset=["month"]).select(
        *RECORD_KEY,
        "month",
        "year",
        "branch",
        try_divide("dispatched", "trips").alias("parcels_per_trip"),
        try_divide("handling_revenue", "parcels").alias("handling_per_parcel"),
        try_divide("route_revenue", "trips").alias("revenue_per_trip"),
        try_divide("run_revenue", "runs").alias("revenue_per_run"),
        total("handling_revenue", "route_revenue", "run_revenue").alias(
            "total_revenue"
        ),
    )


def build_weekly_demand(demand: DataFrame) -> DataFrame:
    """Return each week's daily vehicle demand, with the operational calendar's `year_week` join key."""
    year_week = week_key("year", "week").alias("year_week")
    return demand.select(
        *RECORD_KEY, "branch", "year", "week", year_week, "small", "large", "total"
    )


def calculate_demand_coverage(
    demand: DataFrame, scores: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compare driver-days `present` on business days with those required, per branch and week with reported demand.

    The calendar has one row per day, so it is small enough to broadcast.
    """
    keys = ["branch", "year_week"]
    demand_totals = (
        demand.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.sum(or_zero("total")).alias("needed"))
    )
    days_per_week = calendar.groupBy("year_week").agg(
        F.sum("is_business").alias("business_days")
    )
    business_days = calendar.where(col("is_business") == 1).select("fecha", "year_week")
    driver_days = lookup_join(
        scores.dropna(subset=["id"]), broadcast(business_days), "fecha", "inner"
    )
    weekly = lookup_join(
        demand_totals, broadcast(days_per_week), "year_week", "inner"
    ).join(driver_days.groupBy(*keys).count(), keys, "left")
    days_present = or_zero("count")
    coverage = try_divide(
        days_present, col("needed").cast("double") * col("business_days")
    )
    return weekly.select(
        *keys,
        "needed",
        "business_days",
        days_present.alias("present"),
        coverage.alias("coverage"),
    )
