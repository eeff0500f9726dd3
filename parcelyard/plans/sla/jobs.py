"""Job entry points for the delivery SLA domain."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from parcelyard.plans.calendars.days import (
    build_business_day_calendar,
    with_report_labels,
)
from parcelyard.plans.sla import backlog, compliance, shippers
from parcelyard.plans.sla.shipments import (
    get_health_shipments,
    compute_waybill_milestones,
)
from parcelyard.rules import DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from parcelyard.sources.extracts import ExtractReader
from parcelyard.sources.tables import Warehouse


def sla_compliance(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Refresh the silver tables, then publish SLA results and leg durations for healthcare shipments."""
    extracts = ExtractReader(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    shipments, milestones, _ = warehouse.publish_all(
        {
            "silver.sla_shipments": _load_shipments(extracts, run_date, rules),
            "silver.shipment_milestones": _load_milestones(extracts, run_date, rules),
            "silver.shippers": shippers.build_shipper_directory(extracts.lists),
        }
    )
    calendar = warehouse.publish(
        "silver.sla_calendar", with_report_labels(_load_calendar(extracts, shipments))
    )
    return warehouse.publish(
        "gold.sla_compliance",
        compliance.build_compliance_table(shipments, milestones, calendar),
    )


def sla_shipments(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish recent healthcare shipments with their shipper's services and SLA targets in days."""
    shipments = _load_shipments(ExtractReader(spark, source_dir), run_date, rules)
    return Warehouse(spark, warehouse_dir).publish("silver.sla_shipments", shipments)


def shipment_milestones(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish recent milestone dates per waybill: receipt, arrival at the destination branch, return and delivery."""
    milestones = _load_milestones(ExtractReader(spark, source_dir), run_date, rules)
    return Warehouse(spark, warehouse_dir).publish(
        "silver.shipment_milestones", milestones
    )


def publish_shipper_directory(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish healthcare shippers with a label, cleaned address and paper-waybill flag."""
    directory = shippers.build_shipper_directory(ExtractReader(spark, source_dir).lists)
    return Warehouse(spark, warehouse_dir).publish("silver.shippers", directory)


def publish_shipper_groups(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish every shipper with its commercial group and paper-waybill flag."""
    shipper_groups = shippers.assign_commercial_groups(
        ExtractReader(spark, source_dir).lists
    )
    return Warehouse(spark, warehouse_dir).publish("gold.shippers", shipper_groups)


def report_sla_business_days(
    spark: SparkSession,
    source_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count each healthcare shipment's business days from pickup to the destination branch, and from there to delivery."""
    extracts = ExtractReader(spark, source_dir)
    shipments = _load_shipments(extracts, run_date, rules)
    distinct_shipments = shipments.select(
        "id_informes_test", "gui_numero", "fecha_pi"
    ).distinct()
    tracked_shipments = compliance.with_milestones(
        distinct_shipments, _load_milestones(extracts, run_date, rules)
    )
    leg_durations = compliance.with_leg_business_days(
        tracked_shipments, _load_calendar(extracts, shipments)
    )
    return leg_durations.select(
        "id_informes_test",
        "fecha_pi",
        "fecha_as",
        "fecha_dl",
        "pickup_to_branch",
        "last_mile",
    )


def report_sla_scorecard(
    spark: SparkSession,
    source_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report on-time delivery and lead times per commercial group and week."""
    extracts = ExtractReader(spark, source_dir)
    orders = compliance.deduplicate_orders(_load_shipments(extracts, run_date, rules))
    sla_results = compliance.with_sla_results(
        compliance.with_milestones(orders, _load_milestones(extracts, run_date, rules))
    )
    return compliance.build_scorecard(
        sla_results,
        extracts.lists.for_join(shippers.assign_commercial_groups(extracts.lists)),
    )


def open_parcel_backlog(
    spark: SparkSession,
    source_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count each branch's undelivered and overdue parcels at the end of each day in the lookback window."""
    extracts = ExtractReader(spark, source_dir)
    start_date = run_date - timedelta(days=rules.sla.shipment_days)
    return backlog.compute_daily_backlog(
        extracts.table("shipments"), extracts.table("scan_events"), start_date, run_date
    )


def _load_shipments(extracts: ExtractReader, run_date: date, rules: Rules) -> DataFrame:
    return get_health_shipments(
        extracts.table("shipments"), extracts.lists, run_date, rules.sla
    )


def _load_milestones(
    extracts: ExtractReader, run_date: date, rules: Rules
) -> DataFrame:
    return compute_waybill_milestones(
        extracts.table("scan_events"), run_date, rules.sla
    )


def _load_calendar(extracts: ExtractReader, shipments: DataFrame) -> DataFrame:
    return build_business_day_calendar(
        shipments, "fecha_ge", extracts.lists.members("holiday", "fecha")
    )
