"""Entry points for the model jobs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from parcelyard.plans.models import forecast, risk, size_classes
from parcelyard.rules import DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from parcelyard.sources.extracts import ExtractReader
from parcelyard.sources.scratch import materialize


def predict_late_delivery_risk(
    spark: SparkSession,
    source_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train on earlier parcels and return each recent parcel's late-delivery risk with its actual outcome."""
    extracts = ExtractReader(spark, source_dir)
    outcomes = materialize(
        risk.build_parcel_outcomes(
            extracts.table("shipments"), extracts.table("scan_events"), run_date
        )
    )
    return risk.score_parcels(
        outcomes, run_date - timedelta(days=rules.models.scored_days)
    )


def predict_route_low_performance_risk(
    spark: SparkSession,
    source_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each recent route's risk of going unpaid for too many unvisited parcels, with its actual outcome."""
    outcomes = materialize(
        risk.build_route_outcomes(
            ExtractReader(spark, source_dir).table("route_reports"), rules.routes
        )
    )
    return risk.score_routes(
        outcomes, run_date - timedelta(days=rules.models.scored_days)
    )


def forecast_branch_volume(
    spark: SparkSession,
    source_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Forecast daily parcel volume per branch for the four weeks ending on the run date, using only earlier data."""
    extracts = ExtractReader(spark, source_dir)
    horizon_days = rules.models.forecast_days
    volume = materialize(forecast.compute_daily_volume(extracts.table("shipments")))
    holidays = extracts.lists.members("holiday", "fecha")
    return forecast.forecast_volume(
        volume, holidays, run_date - timedelta(days=horizon_days), horizon_days
    )


def classify_parcel_sizes(
    spark: SparkSession, source_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster measured parcel dimensions into size classes for pricing and loading."""
    sizes = materialize(
        size_classes.count_measured_sizes(
            ExtractReader(spark, source_dir).table("parcel_measurements")
        )
    )
    return size_classes.classify_sizes(sizes, rules.models.size_classes)
