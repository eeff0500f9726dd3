"""Classify documents by compliance status and roll the results up to entities, trucks and routes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    element_at,
    lead,
    least,
    lit,
    nullif,
    upper,
    when,
)

from parcelyard.functions.text import flag_text
from parcelyard.functions.values import is_in_codes
from parcelyard.operators.columns import union_by_name
from parcelyard.operators.joins import with_match_flag, lookup_join
from parcelyard.operators.periods import period_contains, count_active_by_day
from parcelyard.plans.fleet.entities import DRIVER, TRAILER, enabled, entity_id
from parcelyard.plans.routes.cleaning import strip_plate_prefix
from parcelyard.rules import FleetRules
from parcelyard.sources.extracts import MasterLists

# Criticality labels for severities 1-3. A mandatory document at the highest severity blocks its entity from operating.
SEVERITY_LEVELS = ["OK", "MEDIA", "ALTA"]
BLOCKING_SEVERITY = len(SEVERITY_LEVELS)

_LISTING_COLUMNS = ["id", "entidad", "numero", "nombre", "patente", "active"]


def resolve_document_requirements(
    documents: DataFrame, trucks: DataFrame, lists: MasterLists, rules: FleetRules
) -> DataFrame:
    """Return every document with its entity ID and its `mandatory` flag after applying company policy overrides.

    Satellite certificates are required only for trucks in certain branches. Trucks with a null branch are not exempt.
    """
    satellite_branches = lists.members("satellite_branch", "prov_codigo").toDF("branch")
    exempt_trucks = lookup_join(
        trucks.dropna(subset=["branch"]), satellite_branches, "branch", "left_anti"
    )
    entity_docs = documents.select(
        entity_id("entidad", "id_tabla").alias("id"),
        col("descripcion_documentacion").alias("document"),
        "fecha_vto",
        "obligatorio",
    )
    is_satellite_cert = col("document").eqNullSafe(rules.satellite_certificate)
    # Join only satellite certificates to trucks to avoid shuffling the other documents.
    flagged_docs = union_by_name(
        [
            entity_docs.where(~is_satellite_cert),
            with_match_flag(
                entity_docs.where(is_satellite_cert), exempt_trucks, "id", "exempt"
            ),
        ]
    )
    is_mandatory = (
        when(is_in_codes("document", rules.never_mandatory), False)
        .when(is_in_codes("document", rules.always_mandatory), True)
        .when(col("exempt"), False)
        .otherwise(col("obligatorio"))
    )
    return flagged_docs.select(
        "id", "document", "fecha_vto", flag_text(is_mandatory).alias("mandatory")
    )


def classify_documents(
    requirements: DataFrame, run_date: date, rules: FleetRules
) -> DataFrame:
    """Classify each document as not required, missing, expired, expiring soon or valid."""
    expiry = col("fecha_vto")
    status = (
        when(col("mandatory") == "FALSE", "NO OBLIGATORIO")
        .when(expiry.isNull(), "NO CARGADO")
        .when(expiry < run_date, "VENCIDO")
        .when(expiry <= run_date + timedelta(days=rules.warning_days), "POR_VENCER")
        .otherwise("OK")
    )
    is_missing_or_expired = is_in_codes("status", ("NO CARGADO", "VENCIDO"))
    is_expiring = col("status") == "POR_VENCER"
    severity = (
        when(is_missing_or_expired, BLOCKING_SEVERITY).when(is_expiring, 2).otherwise(1)
    )
    return requirements.withColumn("status", status).withColumns(
        {
            "criticality": element_at(lit(SEVERITY_LEVELS), severity),
            "severity": severity,
        }
    )


def compute_entity_statuses(classified_docs: DataFrame) -> DataFrame:
    """Aggregate mandatory documents per entity into a count, a maximum severity and an `OK` or `NO OK` status."""
    by_entity = _filter_mandatory(classified_docs).groupBy("id")
    entity_summary = by_entity.agg(
        count("*").alias("documents"), F.max("severity").alias("max_severity")
    )
    return entity_summary.withColumn(
        "status",
        when(col("max_severity") == BLOCKING_SEVERITY, "NO OK").otherwise("OK"),
    )


def list_enabled_carriers(carriers: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the enabled carriers with their compliance status."""
    return lookup_join(
        enabled(carriers).select(*_LISTING_COLUMNS),
        statuses.select("id", "status"),
        "id",
    )


def list_enabled_trailers(trailers: DataFrame) -> DataFrame:
    """Return the enabled trailers."""
    return enabled(trailers).select(*_LISTING_COLUMNS)


def compute_truck_readiness(
    trucks: DataFrame, statuses: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Return each enabled truck with its truck, driver and trailer compliance statuses.

    A truck is `ready` only if both it and its driver are `OK`. A driver with no mandatory documents has no status,
    so their truck is not ready.
    """
    enabled_trucks = enabled(trucks).withColumns(
        {
            "truck_ref": col("id"),
            "driver_ref": coalesce(
                entity_id(lit(DRIVER), "cod_chofer"), lit("Sin Chofer Asignado")
            ),
            "trailer_ref": coalesce(
                entity_id(lit(TRAILER), "nro_semi"), lit("Sin Semi")
            ),
        }
    )
    for role in ("truck", "driver", "trailer"):
        enabled_trucks = lookup_join(
            enabled_trucks,
            statuses.select("id", "status").toDF(f"{role}_ref", f"{role}_status"),
            f"{role}_ref",
        )
    carrier_names = (
        enabled(carriers)
        .groupBy("numero")
        .agg(F.min("nombre"))
        .toDF("cod_transp", "carrier")
    )
    readiness = when(
        (col("truck_status") == "OK") & (col("driver_status") == "OK"), "OK"
    ).otherwise("NO OK")
    return lookup_join(enabled_trucks, carrier_names, "cod_transp").select(
        "numero",
        "patente",
        "branch",
        "driver_ref",
        "trailer_ref",
        "truck_status",
        "driver_status",
        "trailer_status",
        readiness.alias("ready"),
        "carrier",
    )


def forecast_readiness(
    trucks: DataFrame, requirements: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count enabled and ready trucks per branch and day, assuming no documents are renewed."""
    by_entity = _filter_mandatory(requirements).groupBy("id")
    valid_until = by_entity.agg(
        when(count("fecha_vto") == count("*"), F.min("fecha_vto"))
    )
    enabled_trucks = enabled(trucks).withColumn(
        "driver_ref", entity_id(lit(DRIVER), "cod_chofer")
    )
    enabled_trucks = lookup_join(
        enabled_trucks, valid_until.toDF("id", "truck_until"), "id"
    )
    enabled_trucks = lookup_join(
        enabled_trucks, valid_until.toDF("driver_ref", "driver_until"), "driver_ref"
    )
    has_required_docs = col("truck_until").isNotNull() & col("driver_until").isNotNull()
    date_ranges = {
        "trucks": (lit(start_date), lit(end_date)),
        "ready_trucks": (
            when(has_required_docs, lit(start_date)),
            least("truck_until", "driver_until"),
        ),
    }
    return count_active_by_day(
        enabled_trucks, "branch", date_ranges, start_date, end_date
    )


def check_routes_for_expired_documents(
    route_reports: DataFrame, trucks: DataFrame, requirements: DataFrame
) -> DataFrame:
    """Return the count of expired mandatory documents (`lapsed`) and days overdue per route and truck, matched by plate.

    A renewal supersedes the old document. Each truck's expiry dates are converted to intervals with a constant number
    of expired documents, so the range join matches a route to one row per truck instead of one per document.
    """
    latest_expiries = (
        _filter_mandatory(requirements)
        .dropna()
        .groupBy("id", "document")
        .agg(F.max("fecha_vto").alias("expiry"))
    )
    expiry_window = Window.partitionBy("id").orderBy("expiry")
    expiry_counts = latest_expiries.groupBy("id", "expiry").count()
    expired_periods = expiry_counts.select(
        "id",
        date_add("expiry", 1).alias("desde"),
        lead("expiry").over(expiry_window).alias("hasta"),
        F.sum("count").over(expiry_window).alias("lapsed"),
        F.min("expiry").over(expiry_window).alias("first_expiry"),
    )
    truck_plates = trucks.select(
        "id", col("numero").alias("truck"), upper("patente").alias("plate")
    )
    normalized_plate = nullif(upper(strip_plate_prefix()), lit(""))
    routes = (
        route_reports.select("id_ruta", "fecha", normalized_plate.alias("plate"))
        .dropna()
        .distinct()
    )
    return lookup_join(
        routes,
        lookup_join(expired_periods, truck_plates, "id", "inner"),
        "plate",
        "inner",
        where=period_contains("fecha"),
    ).select(
        "id_ruta",
        "fecha",
        "truck",
        "lapsed",
        datediff("fecha", "first_expiry").alias("days_overdue"),
    )


def _filter_mandatory(documents: DataFrame) -> DataFrame:
    return documents.where(col("id").isNotNull() & (col("mandatory") == "TRUE"))
