"""Transformations for damaged-parcel tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from parcelyard.functions.text import piece
from parcelyard.functions.values import is_in_codes
from parcelyard.operators.joins import lookup_join
from parcelyard.rules import ClaimRules
from parcelyard.sources.extracts import MasterLists
from parcelyard.sources.sheets import RECORD_KEY


def with_ticket_dates(tickets: DataFrame) -> DataFrame:
    """Extract the date, as a string, from timestamps such as `08:48| 04/04/2026`."""
    return tickets.withColumns(
        {col_name: piece(col_name, "| ", 1) for col_name in ("created", "closed")}
    )


def filter_carrier_damage_tickets(
    tickets: DataFrame, lists: MasterLists, rules: ClaimRules
) -> DataFrame:
    """Return closed tickets for damage that occurred at a service centre or on a carrier-operated line haul."""
    origin = col("origin")
    is_own_linehaul = (origin == "Linehaul XP") & is_in_codes(
        "svc", rules.own_linehaul_centres
    )
    is_carrier_liable = (origin == "Service Center") | is_own_linehaul
    cases = tickets.where(
        (col("problem") == "Paquete dañado")
        & (col("status") == "Cerrado")
        & is_carrier_liable
    )
    sites = lists.mapping("service_center", "svc", "nombre").toDF("svc", "site")
    return lookup_join(cases, sites, "svc").select(
        *RECORD_KEY,
        "ticket_id",
        "parcel_id",
        "svc",
        "origin",
        "created",
        "closed",
        "site",
    )
