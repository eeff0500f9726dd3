"""Job entry points for the route domain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelyard.plans.freight.trips import get_latest_settlements, exclude_test_accounts
from parcelyard.plans.routes import (
    cleaning,
    enrichment,
    landing,
    payouts,
    pricing,
    reconciliation,
    unused_vehicles,
)
from parcelyard.plans.workforce.drivers import get_current_drivers
from parcelyard.rules import DEFAULT_RULES, Rules
from parcelyard.sources.extracts import ExtractReader
from parcelyard.sources.scratch import materialize
from parcelyard.sources.tables import Warehouse


def route_bronze_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load the route, dispatch, rate, request and credit exports into bronze and return control totals per table.

    An explicit `warehouse_dir` must already be initialized with `parcelyard init`. Only a temporary warehouse is initialized here.
    """
    extracts = ExtractReader(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        landing.create_dispatch_table(warehouse)
    landing.land_reports(extracts, warehouse, rules.routes)
    landing.land_sheets(extracts, warehouse)
    return landing.control_totals(extracts, warehouse)


def publish_enriched_routes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the silver routes table, enriched with branch, distance zone, shift, class and driver."""
    return Warehouse(spark, warehouse_dir).publish(
        "silver.routes", _load_routes(ExtractReader(spark, source_dir), rules)
    )


def route_settlement(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
    drivers: DataFrame | None = None,
) -> DataFrame:
    """Load route reports into bronze and silver, then publish the amount payable for each route.

    Pass `drivers` to reuse a precomputed driver master.
    """
    extracts = ExtractReader(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if drivers is None:
        drivers = _load_drivers(extracts, rules)
    landing.create_dispatch_table(warehouse)
    reports, dispatches, rate_card = landing.land_reports(
        extracts, warehouse, rules.routes
    )
    routes = warehouse.publish(
        "silver.routes",
        enrichment.enrich_routes(reports, dispatches, drivers, rules.routes),
    )
    rate_matches = pricing.match_rates(routes, _load_rate_schedule(extracts, rate_card))
    return warehouse.publish(
        "gold.route_settlement", pricing.settle_routes(rate_matches, rules.routes)
    )


def unused_vehicle_pay(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
    settlement: DataFrame | None = None,
) -> DataFrame:
    """Publish the pay for vehicles that were requested but not used.

    Pass `settlement` to reuse a precomputed route settlement.
    """
    extracts = ExtractReader(spark, source_dir)
    if settlement is None:
        settlement = _load_settlements(extracts, rules)
    return Warehouse(spark, warehouse_dir).publish(
        "gold.unused_vehicle_pay", _load_unused_vehicle_pay(extracts, settlement, rules)
    )


def unused_vehicle_credits(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish marketplace credits for unused vehicles by month."""
    return Warehouse(spark, warehouse_dir).publish(
        "gold.unused_vehicle_credits", _load_credits(ExtractReader(spark, source_dir))
    )


def report_clean_dispatches(
    spark: SparkSession, source_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the dispatch report with columns typed, invalid rows removed and branches added."""
    return _load_dispatches(ExtractReader(spark, source_dir), rules)


def report_clean_rate_card(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the parsed route rate card."""
    return cleaning.clean_rate_card(ExtractReader(spark, source_dir).lists)


def report_home_branches(
    spark: SparkSession, source_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each plate's home branch, defined as the branch with the most dispatch days."""
    return enrichment.infer_home_branches(
        _load_dispatches(ExtractReader(spark, source_dir), rules)
    )


def route_rate_match(
    spark: SparkSession, source_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every matching rate card row for each route, with the resulting rate."""
    return _matches(ExtractReader(spark, source_dir), rules).select(
        "id_ruta",
        "fecha",
        "patente",
        "branch",
        "shift",
        "zone",
        "applied_zone",
        "card_zone",
        "desde",
        "rate",
    )


def routes_without_rate(
    spark: SparkSession, source_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return routes that are unpaid because no rate matches, with the reason."""
    extracts = ExtractReader(spark, source_dir)
    rate_card = _load_rate_card(extracts)
    unmatched = pricing.find_unmatched_routes(
        _load_routes(extracts, rules),
        rate_card,
        _load_rate_schedule(extracts, rate_card),
    )
    return unmatched.select(
        "id_ruta", "fecha", "patente", "branch", "zone", "shift", "reason"
    )


def report_route_dispatch_reconciliation(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Check that each route appears in both the route and dispatch reports with the same date, plate and parcel count."""
    extracts = ExtractReader(spark, source_dir)
    return reconciliation.reconcile_routes(
        extracts.table("route_reports"), extracts.table("dispatch_reports")
    )


def report_unused_vehicle_balance(
    spark: SparkSession, source_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare unused-vehicle pay with marketplace credits by month and branch."""
    extracts = ExtractReader(spark, source_dir)
    return unused_vehicles.compute_balance(
        _load_unused_vehicle_pay(extracts, _load_settlements(extracts, rules), rules),
        _load_credits(extracts),
    )


def report_carrier_payouts(
    spark: SparkSession, source_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each driver's pay per half-month for manifest trips, marketplace routes and unused vehicles."""
    extracts = ExtractReader(spark, source_dir)
    trips = get_latest_settlements(
        exclude_test_accounts(extracts.table("trip_headers"), rules.freight)
    )
    routes = materialize(_load_settlements(extracts, rules))
    return payouts.build_payout_statement(
        trips, routes, _load_unused_vehicle_pay(extracts, routes, rules)
    )


def _load_dispatches(extracts: ExtractReader, rules: Rules) -> DataFrame:
    return cleaning.clean_dispatches(
        extracts.table("dispatch_reports"), extracts.lists, rules.routes
    )


def _load_drivers(extracts: ExtractReader, rules: Rules) -> DataFrame:
    return get_current_drivers(extracts.table("personnel"), rules.workforce)


def _load_routes(extracts: ExtractReader, rules: Rules) -> DataFrame:
    reports = cleaning.clean_routes(extracts.table("route_reports"))
    return enrichment.enrich_routes(
        reports,
        _load_dispatches(extracts, rules),
        _load_drivers(extracts, rules),
        rules.routes,
    )


def _load_rate_card(extracts: ExtractReader) -> DataFrame:
    return extracts.lists.for_join(cleaning.clean_rate_card(extracts.lists))


def _load_rate_schedule(extracts: ExtractReader, rate_card: DataFrame) -> DataFrame:
    return extracts.lists.for_join(pricing.build_rate_schedule(rate_card))


def _matches(extracts: ExtractReader, rules: Rules) -> DataFrame:
    return pricing.match_rates(
        _load_routes(extracts, rules),
        _load_rate_schedule(extracts, _load_rate_card(extracts)),
    )


def _load_settlements(extracts: ExtractReader, rules: Rules) -> DataFrame:
    return pricing.settle_routes(_matches(extracts, rules), rules.routes)


def _load_unused_vehicle_pay(
    extracts: ExtractReader, settlement: DataFrame, rules: Rules
) -> DataFrame:
    requests = cleaning.deduplicate_requests(
        extracts.sheet("unused_requests", "id", "fecha", "patente", "unit_type")
    )
    # Materialize because pricing reads this twice and its lineage may include the entire route settlement.
    matched_requests = materialize(
        unused_vehicles.match_vehicle_requests(requests, settlement)
    )
    return unused_vehicles.compute_request_pay(
        matched_requests, _load_rate_card(extracts), rules.routes
    )


def _load_credits(extracts: ExtractReader) -> DataFrame:
    return unused_vehicles.extract_vehicle_credits(extracts.sheet("credits"))
