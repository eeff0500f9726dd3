"""Health business line shipments and the waybill milestones derived from scan events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, when

from parcelyard.functions.dates import placeholder_date_to_null, within_last_days
from parcelyard.functions.values import is_in_codes
from parcelyard.operators.joins import with_match_flag, lookup_join
from parcelyard.plans.scan_codes import (
    AT_LAST_BRANCH,
    DELIVERY_CODES,
    RECEIVED,
    RETURNED,
)
from parcelyard.rules import SlaRules
from parcelyard.sources.extracts import MasterLists

PARCEL_LINE = "PAQUETERIA"

# A parcel can reach these milestones more than once, so the latest scan is used.
REPEATABLE_MILESTONES = {
    "fecha_rc": RECEIVED,
    "fecha_as": AT_LAST_BRANCH,
    "fecha_dv": RETURNED,
}


def filter_dated_parcels(shipments: DataFrame) -> DataFrame:
    """Return parcel shipments with a known creation date, excluding postal items."""
    return shipments.where(
        (col("linea") == PARCEL_LINE) & placeholder_date_to_null("fecha_ge").isNotNull()
    )


def get_health_shipments(
    shipments: DataFrame, lists: MasterLists, run_date: date, rules: SlaRules
) -> DataFrame:
    """Return one row per recent parcel and health line service of its shipper, with the SLA target in days.

    Shipments do not record which service was used. If a shipper belongs to the health line, all its services qualify.
    """
    parcels = shipments.where(col("linea") == PARCEL_LINE)
    recent = parcels.where(within_last_days("fecha_ge", rules.shipment_days, run_date))
    joined = lookup_join(
        recent,
        lists.members("shipper_service", "id_shipper", "id_servicio"),
        "id_shipper",
        "inner",
    )
    health_parcels = with_match_flag(
        joined, lists.members("member", "id_shipper"), "id_shipper", "member"
    ).where(col("member") | is_in_codes("id_servicio", rules.health_services))
    join_keys = ["id_servicio", "cp"]
    return lookup_join(
        health_parcels, lists.mapping("sla_target", join_keys, "sla"), join_keys
    ).select(
        "id_informes_test",
        "id_servicio",
        "id_shipper",
        "cli_codigo",
        "gui_numero",
        "cp",
        "fecha_ge",
        "fecha_pi",
        "dld_chk_codigo",
        "dld_chk_fecha",
        "sla",
    )


def get_scan_date_for_codes(*codes: str) -> Column:
    """Return the scan date if the scan code is in `codes`, otherwise null."""
    return when(col("chk_codigo").isin(*codes), to_date("chk_fecha"))


def compute_waybill_milestones(
    scans: DataFrame, run_date: date, rules: SlaRules
) -> DataFrame:
    """Compute each waybill's latest repeatable milestone dates and first delivery in one pass over recent scans."""
    has_scan_code = col("chk_codigo").isin
    milestone_scans = scans.dropna(subset=["gui_numero"]).where(
        (
            has_scan_code(*REPEATABLE_MILESTONES.values())
            & within_last_days("chk_fecha", rules.shipment_days, run_date)
        )
        | (
            has_scan_code(*DELIVERY_CODES)
            & within_last_days("chk_fecha", rules.delivery_days, run_date)
        )
    )
    return milestone_scans.groupBy("gui_numero").agg(
        *(
            F.max(get_scan_date_for_codes(code)).alias(name)
            for name, code in REPEATABLE_MILESTONES.items()
        ),
        F.min(get_scan_date_for_codes(*DELIVERY_CODES)).alias("fecha_dl"),
    )


def get_first_scan_dates(
    scans: DataFrame, codes: tuple[str, ...], output_column: str
) -> DataFrame:
    """Return each waybill's earliest scan date for any of `codes`, with no lookback limit."""
    by_waybill = scans.where(col("chk_codigo").isin(*codes)).groupBy("gui_numero")
    return by_waybill.agg(to_date(F.min("chk_fecha")).alias(output_column))
