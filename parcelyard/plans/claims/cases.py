"""Claim case transformations. The exports hold one record per case status, in no guaranteed order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from parcelyard.functions.dates import month_key
from parcelyard.functions.values import is_in_codes
from parcelyard.operators.aggregates import totals_side_by_side
from parcelyard.operators.joins import lookup_join
from parcelyard.operators.selection import top_per_key_with_ties, first_per_key
from parcelyard.sources.extracts import MasterLists
from parcelyard.sources.sheets import RECORD_KEY

BILLED = "Enviado a facturacion"

# Case statuses grouped by workflow stage, from earliest to latest.
STAGES = (
    ("Esperando comprobante", "Sin comprobante cargado"),
    ("Pendiente de revision", "Comprobante cargado"),
    ("Revision en curso", "Con penalidad"),
    ("Anulado", BILLED),
)


def status_rank() -> Column:
    """Return the 1-based stage number for `status`, or null for an unknown status."""
    return coalesce(
        *(
            when(is_in_codes("status", statuses), rank)
            for rank, statuses in enumerate(STAGES, start=1)
        )
    )


def clean_claims(records: DataFrame) -> DataFrame:
    """Cast the case and claim IDs to strings and coalesce the two pre-invoice number columns."""
    return records.select(
        *RECORD_KEY,
        col("case_id").cast("string"),
        col("claim_id").cast("string"),
        "driver_id",
        "status",
        "station",
        "opened",
        "review_asked",
        "closed",
        "delivered",
        "amount",
        coalesce("preinvoice", "preinvoice_repaired").alias("preinvoice"),
        "comment",
    )


def with_branch(claims: DataFrame, lists: MasterLists) -> DataFrame:
    """Add the branch of the parcel's origin station."""
    return lookup_join(
        claims,
        lists.mapping("service_center", "svc", "prov_codigo").toDF("station", "branch"),
        "station",
    )


def enrich_claims(
    claims: DataFrame, route_reports: DataFrame, lists: MasterLists
) -> DataFrame:
    """Add the branch and driver name. The join fans out to one row per spelling of the name in the route reports."""
    driver_names = route_reports.select(
        "id_transportista", "nombre_transportista"
    ).toDF("driver_id", "driver_name")
    return lookup_join(with_branch(claims, lists), driver_names.distinct(), "driver_id")


def filter_to_furthest_stage(enriched_claims: DataFrame) -> DataFrame:
    """Keep each case's records from its furthest stage, or all of its records if none has a known status."""
    ranked = enriched_claims.dropna(subset=["case_id"]).select(
        *RECORD_KEY,
        "driver_name",
        "case_id",
        "status",
        status_rank().alias("status_rank"),
        "opened",
        "amount",
        "branch",
    )
    return top_per_key_with_ties(ranked, ["case_id"], col("status_rank"))


def compute_claim_rates(
    claims: DataFrame, monthly_volume: DataFrame, lists: MasterLists
) -> DataFrame:
    """Compare opened and billed cases with parcel volume, per branch and month.

    Cases are deduplicated by keeping the first exported record of their furthest stage.
    """
    cases = first_per_key(
        claims.dropna(subset=["case_id"]),
        ["case_id"],
        [status_rank().desc_nulls_last(), *RECORD_KEY],
    )
    cases_with_month = with_branch(cases, lists).withColumn(
        "year_month", month_key("opened")
    )
    is_billed = col("status") == BILLED
    group_keys = ["branch", "year_month"]
    totals = totals_side_by_side(
        group_keys,
        (
            cases_with_month,
            {
                "cases": lit(1),
                "billed_cases": when(is_billed, 1),
                "billed": when(is_billed, col("amount")),
            },
        ),
        (monthly_volume, {"parcels": "parcels"}),
    )
    return totals.dropna(subset=group_keys).withColumn(
        "cases_per_1000", try_divide(col("cases") * 1000, "parcels")
    )
