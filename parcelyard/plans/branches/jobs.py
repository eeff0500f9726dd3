"""Entry points of the branch domain."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelyard.plans.branches import figures
from parcelyard.plans.calendars.days import build_operational_calendar
from parcelyard.plans.workforce.attendance import score
from parcelyard.plans.workforce.jobs import attendance_unified
from parcelyard.rules import DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from parcelyard.sources.extracts import ExtractReader
from parcelyard.sources.sheets import RECORD_KEY
from parcelyard.sources.tables import Warehouse


def branch_locations(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the branch dimension with region and numeric coordinates."""
    branches = figures.parse_locations(ExtractReader(spark, source_dir).lists)
    return Warehouse(spark, warehouse_dir).publish("gold.branches", branches)


def monthly_volume_periods(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the monthly volume summary into bronze, and publish it to silver with month numbers and keys."""
    warehouse = Warehouse(spark, warehouse_dir)
    records = warehouse.publish(
        "bronze.monthly_volume", ExtractReader(spark, source_dir).sheet("monthly")
    )
    volume = figures.with_period_columns(records).select(
        *RECORD_KEY,
        "branch",
        "month_no",
        "month_start",
        "year_month",
        "parcels",
        "trips",
    )
    return warehouse.publish("silver.monthly_volume", volume)


def branch_unit_economics(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish parcels per trip, unit revenues and total revenue from the branches' monthly metrics."""
    unit_economics = figures.calculate_unit_economics(
        ExtractReader(spark, source_dir).sheet("monthly")
    )
    return Warehouse(spark, warehouse_dir).publish(
        "gold.branch_unit_economics", unit_economics
    )


def vehicle_needs(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the branches' weekly vehicle demand, with a week key that joins to the calendar."""
    demand = figures.build_weekly_demand(
        ExtractReader(spark, source_dir).sheet("needs")
    )
    return Warehouse(spark, warehouse_dir).publish("gold.vehicle_needs", demand)


def vehicle_needs_coverage(
    spark: SparkSession,
    source_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare vehicle demand with driver attendance per branch and week."""
    extracts = ExtractReader(spark, source_dir)
    scores = score(
        attendance_unified(spark, source_dir, run_date=run_date, rules=rules),
        rules.workforce,
    )
    calendar = build_operational_calendar(extracts.lists.members("holiday", "fecha"))
    return figures.calculate_demand_coverage(
        figures.build_weekly_demand(extracts.sheet("needs")), scores, calendar
    )
