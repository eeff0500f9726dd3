"""Cleaning and joining of trip headers and parcel lines. A trip is one carrier's work for one branch on one day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, desc, lit, replace, when

from parcelyard.functions.dates import day_key
from parcelyard.functions.parsing import fraction
from parcelyard.functions.values import is_in_codes, or_zero, total
from parcelyard.operators.joins import lookup_join
from parcelyard.operators.selection import first_per_key
from parcelyard.plans.scan_codes import DELIVERED, RETURNED
from parcelyard.rules import FreightRules

TRIP_KEY = ["legajo_nro", "prov_codigo", "fecha_caratula"]

# Scan codes that close a line. Trip costs are allocated only to closed lines.
CLOSING_CODES = (DELIVERED, RETURNED)

NO_VEHICLE = "NO APLICA"
SMALL_VAN = "CAMIONETA CHICA"

_HEADER_COLUMNS = [
    "id_liquidacion",
    "vehicle",
    "cal_min",
    "piezas",
    "productivity",
    "tot_zona",
    "tot_liqui",
    "peaje",
    "tot_pagado",
    "tot_a_pagar",
]


def exclude_test_accounts(df: DataFrame, rules: FreightRules) -> DataFrame:
    """Filter out headers or lines that belong to the source system's test accounts."""
    return df.where(~is_in_codes("legajo_nro", rules.test_accounts))


def get_latest_settlements(headers: DataFrame) -> DataFrame:
    """Return the latest header per trip. If a trip is settled again, the new settlement supersedes earlier ones."""
    return first_per_key(
        headers.dropna(subset=TRIP_KEY), TRIP_KEY, [desc("id_liquidacion")]
    )


def clean_trips(headers: DataFrame, rules: FreightRules) -> DataFrame:
    """Return non-test settlements with a trip ID, normalised vehicle type, closed piece count and productivity."""
    cleaned = exclude_test_accounts(headers, rules).withColumns(
        {
            "trip_id": _build_trip_id(),
            "vehicle": replace("tipo_vehiculo", lit(NO_VEHICLE), lit(SMALL_VAN)),
            "piezas": total("entregadas", "devueltas"),
            "productivity": fraction("productividad"),
        }
    )
    return cleaned.select("trip_id", *TRIP_KEY, *_HEADER_COLUMNS)


def clean_lines(lines: DataFrame, rules: FreightRules) -> DataFrame:
    """Return non-test parcel lines with a `closed` flag and the zone used for payment."""
    is_closed = is_in_codes("chk_codigo", CLOSING_CODES)
    zone = when(
        is_closed & is_in_codes("prov_codigo", rules.single_zone_branches), 1
    ).otherwise(col("zona"))
    return exclude_test_accounts(lines, rules).withColumns(
        {"closed": is_closed, "zona": zone}
    )


def with_header(lines: DataFrame, settlements: DataFrame) -> DataFrame:
    """Enrich cleaned lines with the trip ID and header columns. `settlements` must have one row per trip.

    The join uses the composite trip key because different keys can concatenate to the same trip ID.
    """
    joined = lookup_join(lines, settlements.drop("trip_id"), TRIP_KEY)
    return joined.withColumns(
        {"trip_id": _build_trip_id(), "piezas": or_zero("piezas")}
    )


def _build_trip_id() -> Column:
    return concat("legajo_nro", "prov_codigo", day_key("fecha_caratula"))
