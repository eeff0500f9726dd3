"""Piece-rate pay for drivers without their own vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from parcelyard.operators.periods import join_period, build_validity_periods
from parcelyard.plans.freight.trips import NO_VEHICLE, TRIP_KEY
from parcelyard.rules import PieceRateRules


def infer_rate_periods(lines: DataFrame, rules: PieceRateRules) -> DataFrame:
    """Infer piece-rate validity periods from the base rates on parcel lines, as no source system records them.

    Some lines have a stale rate, so the maximum rate for each day is used.
    """
    eligible_lines = lines.where(
        col("legajo_nro").startswith(rules.driver_prefix)
        & (col("fecha_caratula") > rules.rates_after)
        & col("tarifa_base").isNotNull()
    )
    daily_rates = eligible_lines.groupBy("fecha_caratula").agg(
        F.max("tarifa_base").alias("base")
    )
    unit_pay = col("base") * rules.share_of_base
    return build_validity_periods(daily_rates, "fecha_caratula", "base").withColumns(
        {"unit_pay": unit_pay, "minimum_pay": unit_pay * rules.guaranteed_deliveries}
    )


def piece_trips(
    headers: DataFrame, route_trips: DataFrame, rules: PieceRateRules
) -> DataFrame:
    """Union piece-rate trips from the manifest and marketplace feeds into a common schema."""
    is_piece_rate = col("legajo_nro").startswith(rules.driver_prefix) & (
        col("tipo_vehiculo") == NO_VEHICLE
    )

    def conform_feed(feed_name: str, df: DataFrame) -> DataFrame:
        return df.select(lit(feed_name).alias("feed"), *TRIP_KEY, "entregadas")

    trips = conform_feed("manifest", headers.where(is_piece_rate)).union(
        conform_feed("route", route_trips)
    )
    return trips.where(col("fecha_caratula") > rules.trips_after)


def settle_piece_trips(
    trips: DataFrame, rate_periods: DataFrame, rules: PieceRateRules
) -> DataFrame:
    """Compute trip pay: the minimum in effect that day, plus the piece rate per delivery above the guaranteed count."""
    extra_deliveries = col("entregadas") - rules.guaranteed_deliveries
    extra_pay = when(extra_deliveries > 0, extra_deliveries * col("unit_pay")).when(
        extra_deliveries <= 0, 0.0
    )
    total_pay = col("minimum_pay") + extra_pay
    return join_period(trips, rate_periods, "fecha_caratula").select(
        *trips.columns,
        "unit_pay",
        "minimum_pay",
        extra_pay.alias("extra"),
        total_pay.alias("total_pay"),
    )
