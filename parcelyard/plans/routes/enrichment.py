"""Enrich reported routes with branch, distance zone and driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
)

from parcelyard.functions.text import trim_white_space
from parcelyard.functions.values import bucket_by_upper_bounds
from parcelyard.operators.joins import lookup_join
from parcelyard.operators.selection import first_per_key
from parcelyard.plans.routes.cleaning import filter_nonempty_dispatches
from parcelyard.rules import RouteRules


def infer_home_branches(dispatches: DataFrame) -> DataFrame:
    """Return the branch with the most dispatch `days` for each plate. A null branch is eligible but ranks last in ties."""
    return _build_plate_branch_history(dispatches).select(
        "patente", "home.branch", col("home.days").cast("bigint").alias("days")
    )


def enrich_routes(
    routes: DataFrame, dispatches: DataFrame, drivers: DataFrame, rules: RouteRules
) -> DataFrame:
    """Enrich cleaned routes for pricing, keeping only non-empty routes after the cutoff date.

    The branch comes from the plate's dispatch on the same day. Dispatch data is incomplete, so unmatched routes
    fall back to the plate's home branch. A shared plate is assigned to the driver with the lowest personnel ID.
    """
    drivers_by_plate = first_per_key(
        drivers.dropna(subset=["patente"]), ["patente"], ["legajo_nro"]
    ).select(
        "patente",
        "legajo_nro",
        "empresa",
        trim_white_space("descripcion").alias("vehicle"),
    )
    eligible_routes = routes.where(
        (col("fecha") > rules.reports_after) & ~col("despachados").eqNullSafe(0)
    )
    same_day_branch = get(
        "seen.branch", (array_position("seen.fecha", col("fecha")) - 1).cast("int")
    )
    return lookup_join(
        eligible_routes,
        _build_plate_branch_history(dispatches).join(
            drivers_by_plate, "patente", "full"
        ),
        "patente",
    ).select(
        "id_ruta",
        "fecha",
        "nombre_transportista",
        "patente",
        "despachados",
        "entregados",
        "no_visitado",
        coalesce(same_day_branch, "home.branch").alias("branch"),
        bucket_by_upper_bounds("km", rules.zone_limits_km).alias("zone"),
        coalesce(substring("turno_despacho", 1, 2), lit("AM")).alias("shift"),
        coalesce("ambulancia", lit("NORMAL")).alias("route_class"),
        "legajo_nro",
        "empresa",
        "vehicle",
    )


def _build_plate_branch_history(dispatches: DataFrame) -> DataFrame:
    """Return each plate's sorted (date, non-null branch) pairs as `seen` and its home branch as `home`.

    Both are computed with one scan and one shuffle. Pairs are deduplicated, so repeat dispatches do not grow the array.
    """
    branch_dates = sort_array(collect_set(struct("fecha", "branch"))).alias("sightings")
    plate_history = (
        filter_nonempty_dispatches(dispatches)
        .dropna(subset=["patente"])
        .groupBy("patente")
        .agg(branch_dates)
    )

    def build_sort_key(branch: Column) -> Column:
        day_count = size(F.filter("sightings.branch", lambda x: x.eqNullSafe(branch)))
        return struct(
            -day_count, branch.isNull(), branch.alias("branch"), day_count.alias("days")
        )

    return plate_history.select(
        "patente",
        F.filter("sightings", lambda entry: entry.branch.isNotNull()).alias("seen"),
        array_min(transform(array_distinct("sightings.branch"), build_sort_key)).alias(
            "home"
        ),
    )
