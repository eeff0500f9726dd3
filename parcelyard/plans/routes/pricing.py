"""Match routes to the rate card and compute settlements based on delivery performance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, desc, exists, struct, when

from parcelyard.functions.values import is_in_codes, round_half_even
from parcelyard.operators.joins import lookup_join
from parcelyard.operators.periods import split_overlapping_periods, period_contains
from parcelyard.operators.selection import deduplicate_by_key
from parcelyard.plans.routes.cleaning import ANY_ZONE
from parcelyard.rules import RouteRules

SPECIAL_CLASS = "AMBULANCIA"

# Vehicle types covered by each rate card price column. Other types default to the short-van price, `corta`.
VEHICLES_BY_PRICE_COLUMN = {
    "moto": ("MOTO",),
    "auto": ("AUTO",),
    "larga": ("CAMIONETA GRANDE",),
    "chasis_8": ("CHASIS 6/8 PALLETS", "IDEM CHASIS CON PALA"),
    "chasis_10": ("CHASIS 10/12 PALLETS",),
}


def build_rate_schedule(rate_card: DataFrame) -> DataFrame:
    """Split the rate card into intervals with constant rates per branch, adding each interval's `farthest` zone.

    Precomputing this on the small rate card means routes need only one join.
    """
    intervals = split_overlapping_periods(rate_card, "branch")
    max_zone = F.max(when(col("zone") > 0, col("zone"))).over(
        Window.partitionBy("branch", "valid_from")
    )
    return intervals.withColumn("farthest", max_zone).withColumnsRenamed(
        {"zone": "card_zone", "shift": "card_shift"}
    )


def match_rates(routes: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return one row per route and matching rate card row, with the `rate` for the route's vehicle type."""
    prices = [
        when(is_in_codes("vehicle", vehicle_types), col(price_col))
        for price_col, vehicle_types in VEHICLES_BY_PRICE_COLUMN.items()
    ]
    rate = coalesce(*prices, "corta")
    rate_matches = lookup_join(
        routes, schedule, "branch", "inner", where=_is_rate_applicable()
    )
    applied_zone = _get_applied_zone().alias("applied_zone")
    return rate_matches.select(
        *routes.columns, applied_zone, "card_zone", "desde", rate.alias("rate")
    )


def find_unmatched_routes(
    routes: DataFrame, rate_card: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Return the routes that `match_rates` drops, with a `reason` column."""
    unmatched = lookup_join(
        routes, schedule, "branch", "left_anti", where=_is_rate_applicable()
    )
    periods = rate_card.groupBy("branch").agg(
        collect_set(struct("desde", "hasta")).alias("periods")
    )
    has_effective_period = exists(
        "periods", lambda period: period_contains("fecha", period.desde, period.hasta)
    )
    reason = (
        when(col("branch").isNull(), "NO BRANCH")
        .when(col("periods").isNull(), "NO CARD")
        .when(has_effective_period, "NO ZONE OR SHIFT")
        .otherwise("NO PERIOD")
    )
    return (
        lookup_join(unmatched, periods, "branch")
        .withColumn("reason", reason)
        .drop("periods")
    )


def _get_applied_zone() -> Column:
    """Cap the route's zone at the highest zone priced for its branch."""
    zone, max_zone = col("zone"), col("farthest")
    return when(zone > max_zone, max_zone.cast("int")).otherwise(zone)


def _is_rate_applicable() -> Column:
    card_zone = col("card_zone")
    card_shift = col("card_shift")
    return (
        period_contains("fecha", "valid_from", "valid_to")
        & ((card_zone == ANY_ZONE) | (card_zone == _get_applied_zone()))
        & (card_shift.isNull() | (card_shift == col("shift")))
    )


def settle_routes(rate_matches: DataFrame, rules: RouteRules) -> DataFrame:
    """Compute each route's `status` and `amount` payable using its latest matching rate.

    Standard routes are paid in full unless they exceed the unvisited-parcel threshold. Special-class routes are paid
    on a tiered scale and are unpaid before the class's effective date. Employees receive a fixed share in both cases.
    """
    unvisited_pct = col("no_visitado")
    rate = col("rate")
    is_special_class = col("route_class") == SPECIAL_CLASS
    status = (
        when(
            is_special_class & (col("fecha") >= rules.special_class_from), SPECIAL_CLASS
        )
        .when(is_special_class | (unvisited_pct > rules.max_unvisited_pct), "NO")
        .otherwise("SI")
    )
    base_amount = (
        when(status == "NO", 0.0)
        .when((status == "SI") | (unvisited_pct <= rules.max_unvisited_pct), rate)
        .when(
            unvisited_pct <= rules.special_max_unvisited_pct,
            rate * rules.special_reduced_share,
        )
        .when(unvisited_pct.isNotNull(), 0.0)
    )
    payout_share = when(
        col("empresa") == rules.employee_company, rules.employee_share
    ).otherwise(1.0)

    route_key = ["id_ruta", "nombre_transportista", "entregados"]
    priced_routes = rate_matches.select(
        *route_key,
        "fecha",
        "patente",
        "branch",
        "zone",
        "legajo_nro",
        "empresa",
        status.alias("status"),
        round_half_even(unvisited_pct * col("despachados") / 100).alias("unvisited"),
        (base_amount * payout_share).alias("amount"),
        "desde",
    )
    return deduplicate_by_key(priced_routes, route_key, prefer=[desc("desde")]).drop(
        "desde"
    )
