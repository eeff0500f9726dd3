"""Shipment lead times and SLA compliance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    expr,
    lit,
    try_divide,
    when,
)

from parcelyard.functions.dates import placeholder_date_to_null, week_start
from parcelyard.functions.values import is_in_codes
from parcelyard.operators.joins import lookup_join
from parcelyard.operators.selection import first_per_key
from parcelyard.plans.calendars.days import with_business_index
from parcelyard.plans.scan_codes import NOT_VISITED_CODES
from parcelyard.plans.sla.shippers import UNGROUPED


def deduplicate_orders(shipments: DataFrame) -> DataFrame:
    """Deduplicate by `shipment_key` (the shipper's order code), keeping the lowest shipment ID, then service ID."""
    keyed_shipments = shipments.withColumn(
        "shipment_key", concat_ws("-", "id_shipper", "cli_codigo")
    )
    return first_per_key(
        keyed_shipments, ["shipment_key"], ["id_informes_test", "id_servicio"]
    )


def with_milestones(shipments: DataFrame, milestones: DataFrame) -> DataFrame:
    """Join milestones to shipments on waybill number."""
    return lookup_join(shipments, milestones, "gui_numero")


def with_leg_business_days(
    tracked_shipments: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add the `pickup_to_branch` and `last_mile` leg durations in business days.

    A duration is null if it is negative or either date falls outside the calendar.
    """
    return with_business_index(
        tracked_shipments, calendar, ["fecha_pi", "fecha_as", "fecha_dl"]
    ).withColumns(
        {
            "pickup_to_branch": _null_if_negative(
                col("fecha_as_index") - col("fecha_pi_index")
            ),
            "last_mile": _null_if_negative(
                col("fecha_dl_index") - col("fecha_as_index")
            ),
        }
    )


def with_sla_results(tracked_shipments: DataFrame) -> DataFrame:
    """Compute calendar days to delivery and to the first visit, and evaluate both against the SLA.

    Parcels still in transit count as missing the SLA. If no valid first visit is recorded, the delivery date is used.
    """
    elapsed_days = datediff("fecha_dl", "fecha_ge")
    delivery_days = when(elapsed_days < 0, 0).otherwise(elapsed_days)
    first_visit_date = when(
        ~is_in_codes("dld_chk_codigo", NOT_VISITED_CODES),
        placeholder_date_to_null("dld_chk_fecha"),
    )
    visit_days = _null_if_negative(
        datediff(coalesce(first_visit_date, "fecha_dl"), "fecha_ge")
    )
    return tracked_shipments.withColumns(
        {
            "delivered": col("fecha_dl"),
            "delivery_days": delivery_days,
            "visit_days": visit_days,
            "delivery_result": _verdict(delivery_days, "ENTREGA"),
            "visit_result": _verdict(visit_days, "1° VISITA"),
        }
    )


def build_compliance_table(
    shipments: DataFrame, milestones: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return one row per order with its SLA results and leg durations in business days."""
    sla_results = with_sla_results(
        with_milestones(deduplicate_orders(shipments), milestones)
    )
    return with_leg_business_days(sla_results, calendar).select(
        "shipment_key",
        "id_informes_test",
        "id_shipper",
        "id_servicio",
        "fecha_ge",
        "sla",
        "delivered",
        "delivery_days",
        "visit_days",
        "delivery_result",
        "visit_result",
        "pickup_to_branch",
        "last_mile",
    )


def build_scorecard(sla_results: DataFrame, shipper_groups: DataFrame) -> DataFrame:
    """Aggregate on-time delivery and lead times by commercial group and creation week.

    Exact percentiles are cheap here because partial aggregation emits only one count per distinct lead time.
    """
    by_group_and_week = lookup_join(
        sla_results, shipper_groups.select("id_shipper", "grupo"), "id_shipper"
    ).groupBy(
        coalesce("grupo", lit(UNGROUPED)).alias("grupo"),
        week_start("fecha_ge").alias("week_start"),
    )
    on_time_count = count_if(col("delivery_days") <= col("sla"))
    return by_group_and_week.agg(
        count("*").alias("shipments"),
        count("sla").alias("with_target"),
        on_time_count.alias("on_time"),
        try_divide(on_time_count, count("sla")).alias("on_time_rate"),
        expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delivery_days)")
        .cast("int")
        .alias("median_days"),
        expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY delivery_days)")
        .cast("int")
        .alias("p90_days"),
    )


def _null_if_negative(days: Column) -> Column:
    return when(days >= 0, days)


def _verdict(elapsed_days: Column, milestone_label: str) -> Column:
    sla_days = col("sla")
    return (
        when(sla_days.isNull(), "CP sin SLA")
        .when(elapsed_days <= sla_days, f"CUMPLE SLA {milestone_label}")
        .otherwise(f"NO CUMPLE SLA {milestone_label}")
    )
