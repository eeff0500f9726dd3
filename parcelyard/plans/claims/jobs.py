"""Job entry points for the claims domain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelyard.plans.branches.figures import with_period_columns
from parcelyard.plans.claims import cases, damage, resolution
from parcelyard.rules import DEFAULT_RULES, Rules
from parcelyard.sources.extracts import ExtractReader
from parcelyard.sources.scratch import materialize
from parcelyard.sources.sheets import RECORD_KEY
from parcelyard.sources.tables import Warehouse


def claims_current_status(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the bronze, silver and gold claims pipeline and publish each case's most advanced status."""
    extracts = ExtractReader(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    raw_claims = warehouse.publish("bronze.claims", extracts.sheet("claims"))
    claims = warehouse.publish("silver.claims", cases.clean_claims(raw_claims))
    enriched_claims = _publish_enriched(extracts, warehouse, claims)
    return warehouse.publish(
        "gold.claims_current_status", cases.filter_to_furthest_stage(enriched_claims)
    )


def publish_clean_claims(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the silver claims table: every exported record with typed IDs, dates and amount."""
    claims = cases.clean_claims(ExtractReader(spark, source_dir).sheet("claims"))
    return Warehouse(spark, warehouse_dir).publish("silver.claims", claims)


def publish_enriched_claims(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the gold claims table: records of all statuses, enriched with branch and driver name."""
    extracts = ExtractReader(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    enriched_claims = _publish_enriched(
        extracts, warehouse, cases.clean_claims(extracts.sheet("claims"))
    )
    return enriched_claims.select(
        *RECORD_KEY, "driver_name", "case_id", "status", "amount", "branch"
    )


def damage_cases(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load tickets into bronze and silver, then publish the damage cases that the carrier is liable for."""
    extracts = ExtractReader(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    raw_tickets = warehouse.publish("bronze.tickets", extracts.sheet("tickets"))
    tickets = warehouse.publish("silver.tickets", damage.with_ticket_dates(raw_tickets))
    return warehouse.publish(
        "gold.damage_cases",
        damage.filter_carrier_damage_tickets(tickets, extracts.lists, rules.claims),
    )


def report_claim_rates_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report claim cases and billed losses against parcel volume, per branch and month."""
    extracts = ExtractReader(spark, source_dir)
    claims = extracts.sheet(
        "claims", "case_id", "status", "station", "opened", "amount"
    )
    monthly_volume = with_period_columns(
        extracts.sheet("monthly", "month", "year", "branch", "parcels")
    )
    return cases.compute_claim_rates(claims, monthly_volume, extracts.lists)


def report_claim_resolution_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report business days from claim opening to review and to closure, per branch and month."""
    extracts = ExtractReader(spark, source_dir)
    claims = extracts.sheet(
        "claims", "case_id", "status", "station", *resolution.DATE_COLUMNS
    )
    case_dates = materialize(resolution.get_case_dates(claims, extracts.lists))
    return resolution.compute_resolution_times(
        case_dates, extracts.lists.members("holiday", "fecha")
    )


def _publish_enriched(
    extracts: ExtractReader, warehouse: Warehouse, claims: DataFrame
) -> DataFrame:
    enriched_claims = cases.enrich_claims(
        claims, extracts.table("route_reports"), extracts.lists
    )
    return warehouse.publish("gold.claims", enriched_claims)
