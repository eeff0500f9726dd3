"""Entry points of the calendar domain."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parcelyard.plans.calendars import days
from parcelyard.plans.sla.shipments import get_health_shipments
from parcelyard.rules import DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from parcelyard.sources.extracts import ExtractReader
from parcelyard.sources.tables import Warehouse


def publish_operational_calendar(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    first: date = days.OPERATIONAL_START_DATE,
    last: date = days.OPERATIONAL_END_DATE,
) -> DataFrame:
    """Refresh the holiday table, then publish the calendar of business days, weeks and half-months."""
    master_lists = ExtractReader(spark, source_dir).lists
    warehouse = Warehouse(spark, warehouse_dir)
    current_holidays = (
        master_lists.rows("holiday", "fecha")
        .where(col("fecha") >= min(first, days.HOLIDAYS_START_DATE))
        .distinct()
    )
    holidays = master_lists.for_join(
        warehouse.publish("gold.holidays", current_holidays)
    )
    return warehouse.publish(
        "gold.calendar", days.build_operational_calendar(holidays, first, last)
    )


def publish_reporting_calendar(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the reporting calendar spanning the creation dates of the current health-line shipments."""
    extracts = ExtractReader(spark, source_dir)
    shipments = get_health_shipments(
        extracts.table("shipments"), extracts.lists, run_date, rules.sla
    )
    calendar = days.build_business_day_calendar(
        shipments, "fecha_ge", extracts.lists.members("holiday", "fecha")
    )
    return Warehouse(spark, warehouse_dir).publish(
        "silver.sla_calendar", days.with_report_labels(calendar)
    )
