"""Driver pay and marketplace credits for vehicles that were requested at a branch but not used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lit,
    lower,
    substring,
    try_divide,
    when,
)

from parcelyard.functions.dates import month_key
from parcelyard.operators.aggregates import totals_side_by_side
from parcelyard.operators.joins import lookup_join
from parcelyard.operators.periods import period_contains
from parcelyard.operators.selection import first_per_key
from parcelyard.plans.routes.cleaning import ANY_ZONE
from parcelyard.rules import RouteRules
from parcelyard.sources.sheets import RECORD_KEY

CREDIT_CONCEPT = "unused_vehicles (+)"


def match_vehicle_requests(requests: DataFrame, settlement: DataFrame) -> DataFrame:
    """Return one row per request date, plate and branch where the plate has settled routes, with its driver.

    Both sides are pre-aggregated so the join does not fan out to every route for the plate.
    """
    daily_requests = requests.groupBy("fecha", "patente").agg(
        F.min(lower("unit_type")).alias("unit_type")
    )
    plate_branches = settlement.groupBy("patente", "branch").agg(
        F.min("legajo_nro").alias("legajo_nro")
    )
    return lookup_join(
        daily_requests.dropna(subset=["fecha"]),
        plate_branches.dropna(subset=["branch"]),
        "patente",
        "inner",
    )


def compute_request_pay(
    requests: DataFrame, rate_card: DataFrame, rules: RouteRules
) -> DataFrame:
    """Compute each request's pay as a share of the short-van price, using zone 1 if the branch prices by zone."""
    candidate_rates = lookup_join(
        requests, rate_card, "branch", "inner", where=period_contains("fecha")
    )
    nearest_zone = when(F.max("zone") > 0, 1).otherwise(ANY_ZONE).cast("long")
    zone_rates = lookup_join(
        candidate_rates,
        candidate_rates.groupBy("branch").agg(nearest_zone.alias("zone")),
        ["branch", "zone"],
        "left_semi",
    )
    request_key = ["fecha", "patente", "branch"]
    return first_per_key(
        zone_rates, request_key, [desc("desde"), asc_nulls_last("corta")]
    ).select(
        *request_key,
        "legajo_nro",
        "unit_type",
        month_key("fecha").alias("year_month"),
        (col("corta") * rules.unused_vehicle_share).alias("amount"),
    )


def extract_vehicle_credits(billing: DataFrame) -> DataFrame:
    """Return unused-vehicle credits from the billing records, with month keys parsed from periods such as `202605Q1`."""
    return billing.where(col("concept") == CREDIT_CONCEPT).select(
        *RECORD_KEY,
        substring("period", 1, 4).alias("year"),
        substring("period", 5, 2).alias("month"),
        substring("period", 1, 6).alias("year_month"),
        "branch",
        "svc",
        "vehicle",
        "units",
        "amount",
    )


def compute_balance(payments: DataFrame, credits: DataFrame) -> DataFrame:
    """Aggregate payments and credits by month and branch, with the credited-to-paid ratio as `coverage`."""
    totals = totals_side_by_side(
        ["year_month", "branch"],
        (payments, {"paid_vehicles": lit(1), "paid": "amount"}),
        (credits, {"credited_vehicles": "units", "credited": "amount"}),
    )
    return totals.withColumn("coverage", try_divide("credited", "paid"))
