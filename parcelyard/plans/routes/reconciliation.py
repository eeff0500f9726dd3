"""Reconcile the marketplace's route and dispatch reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnull, lit, when

from parcelyard.functions.parsing import whole_number
from parcelyard.functions.text import blank_to_null
from parcelyard.operators.columns import union_by_name
from parcelyard.plans.routes.cleaning import strip_plate_prefix


def reconcile_routes(routes: DataFrame, dispatches: DataFrame) -> DataFrame:
    """Return one row per route ID in either raw report, across all dates, with the first failed check as `finding`.

    A route is UNREADABLE if any of its rows has a null date or a non-numeric parcel count. Settlement skips those rows.
    It also looks up the branch by date and plate, so a mismatch in either can price a route at the wrong branch.
    Rows are compared both within and across sources. Null plates and parcel counts do not count as mismatches.
    """
    common_cols = ["fecha", strip_plate_prefix().alias("patente")]
    parcel_count = whole_number("q_shp")
    route_records = routes.select(
        "id_ruta",
        *common_cols,
        col("despachados").alias("parcels"),
        lit(True).alias("reported"),
    )
    dispatch_records = dispatches.select(
        col("route_id").alias("id_ruta"),
        *common_cols,
        parcel_count.alias("parcels"),
        lit(False).alias("reported"),
        (parcel_count.isNull() & blank_to_null("q_shp").isNotNull()).alias("garbled"),
    )
    report_count = count_if("reported")
    dispatch_count = count_if(~col("reported"))
    finding = (
        when(dispatch_count == 0, "NO DISPATCH")
        .when(report_count == 0, "NO REPORT")
        .when(bool_or(col("garbled") | isnull("fecha")), "UNREADABLE")
        .when(_has_multiple_values("fecha"), "DAY")
        .when(_has_multiple_values("patente"), "PLATE")
        .when(_has_multiple_values("parcels"), "PARCELS")
        .otherwise("OK")
    )
    by_route = (
        union_by_name([route_records, dispatch_records])
        .dropna(subset=["id_ruta"])
        .groupBy("id_ruta")
    )
    return by_route.agg(
        F.min("fecha").alias("first_day"),
        report_count.alias("reports"),
        dispatch_count.alias("dispatches"),
        finding.alias("finding"),
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)
