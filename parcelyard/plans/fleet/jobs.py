"""Job entry points for the fleet domain."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from parcelyard.operators.columns import union_by_name
from parcelyard.plans.fleet import compliance, entities
from parcelyard.plans.fleet.entities import CARRIER, DRIVER, TRAILER, TRUCK
from parcelyard.rules import DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from parcelyard.sources.extracts import ExtractReader, MasterLists
from parcelyard.sources.tables import Warehouse


def fleet_readiness(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the bronze, silver and gold fleet pipeline and return the readiness of each enabled truck.

    Each layer reads only the previous layer's tables and starts only after that layer has succeeded.
    """
    extracts = ExtractReader(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    _publish_bronze(extracts, warehouse)
    _publish_silver(warehouse, extracts.lists, rules)
    _publish_gold(warehouse, run_date, rules)
    return warehouse.read("gold.fleet_trucks")


def _publish_bronze(extracts: ExtractReader, warehouse: Warehouse) -> None:
    warehouse.publish_all(
        {
            "bronze.fleet_trucks": _load_raw_entities(extracts, TRUCK),
            "bronze.fleet_drivers": _load_raw_entities(extracts, DRIVER),
            "bronze.fleet_trailers": _load_raw_entities(extracts, TRAILER),
            "bronze.fleet_carriers": _load_raw_entities(extracts, CARRIER),
            "bronze.fleet_documents": extracts.table("fleet_documents"),
        }
    )


def _publish_silver(warehouse: Warehouse, lists: MasterLists, rules: Rules) -> None:
    drivers, *_ = warehouse.publish_all(
        {
            "silver.fleet_drivers": entities.conform_drivers(
                warehouse.read("bronze.fleet_drivers"), lists
            ),
            "silver.fleet_trailers": entities.conform(
                warehouse.read("bronze.fleet_trailers")
            ),
            "silver.fleet_carriers": entities.conform(
                warehouse.read("bronze.fleet_carriers")
            ),
        }
    )
    trucks = warehouse.publish(
        "silver.fleet_trucks",
        entities.conform_trucks(warehouse.read("bronze.fleet_trucks"), drivers, lists),
    )
    documents = compliance.resolve_document_requirements(
        warehouse.read("bronze.fleet_documents"), trucks, lists, rules.fleet
    )
    warehouse.publish("silver.fleet_documents", documents)


def _publish_gold(warehouse: Warehouse, run_date: date, rules: Rules) -> None:
    trucks = warehouse.read("silver.fleet_trucks")
    carriers = warehouse.read("silver.fleet_carriers")
    classified_docs = compliance.classify_documents(
        warehouse.read("silver.fleet_documents"), run_date, rules.fleet
    )
    statuses = compliance.compute_entity_statuses(classified_docs)
    warehouse.publish_all(
        {
            "gold.fleet_trucks": compliance.compute_truck_readiness(
                trucks, statuses, carriers
            ),
            "gold.fleet_drivers": entities.assign_trucks(
                warehouse.read("silver.fleet_drivers"), trucks
            ),
            "gold.fleet_trailers": compliance.list_enabled_trailers(
                warehouse.read("silver.fleet_trailers")
            ),
            "gold.fleet_carriers": compliance.list_enabled_carriers(carriers, statuses),
            "gold.fleet_documents": classified_docs,
        }
    )


def fleet_drivers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the silver drivers table: one row per driver, with the branch derived from the notes field."""
    return Warehouse(spark, warehouse_dir).publish(
        "silver.fleet_drivers", _load_drivers(ExtractReader(spark, source_dir))
    )


def fleet_trucks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the silver trucks table: one row per truck, with its driver and branch."""
    return Warehouse(spark, warehouse_dir).publish(
        "silver.fleet_trucks", _load_trucks(ExtractReader(spark, source_dir))
    )


def publish_document_status(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the gold documents table with each document's mandatory flag and status, such as missing or expired."""
    classified_docs = _load_classified_documents(
        ExtractReader(spark, source_dir), run_date, rules
    )
    return Warehouse(spark, warehouse_dir).publish(
        "gold.fleet_documents", classified_docs
    )


def publish_active_carriers_and_trailers(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the enabled carriers (with compliance status) and the enabled trailers, and return their union."""
    extracts = ExtractReader(spark, source_dir)
    statuses = compliance.compute_entity_statuses(
        _load_classified_documents(extracts, run_date, rules)
    )
    gold_tables = {
        "gold.fleet_carriers": compliance.list_enabled_carriers(
            entities.conform(_load_raw_entities(extracts, CARRIER)), statuses
        ),
        "gold.fleet_trailers": compliance.list_enabled_trailers(
            entities.conform(_load_raw_entities(extracts, TRAILER))
        ),
    }
    return union_by_name(Warehouse(spark, warehouse_dir).publish_all(gold_tables))


def publish_driver_assignments(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the gold drivers table: each enabled driver with an enabled truck, or marked as unassigned."""
    extracts = ExtractReader(spark, source_dir)
    assignments = entities.assign_trucks(
        _load_drivers(extracts), _load_trucks(extracts)
    )
    return Warehouse(spark, warehouse_dir).publish("gold.fleet_drivers", assignments)


def report_entity_compliance(
    spark: SparkSession,
    source_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report the compliance status of each truck, driver, trailer and carrier that has mandatory documents."""
    return compliance.compute_entity_statuses(
        _load_classified_documents(ExtractReader(spark, source_dir), run_date, rules)
    )


def report_fleet_readiness_forecast(
    spark: SparkSession,
    source_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Forecast ready trucks per branch and day, assuming no documents are renewed, to support renewal planning."""
    extracts = ExtractReader(spark, source_dir)
    end_date = run_date + timedelta(days=rules.fleet.outlook_days)
    trucks = _load_trucks(extracts)
    trucks_with_branch = entities.with_listed_branch(trucks, extracts.lists)
    return compliance.forecast_readiness(
        trucks_with_branch,
        _load_requirements(extracts, trucks, rules),
        run_date,
        end_date,
    )


def report_preferred_trucks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each driver's enabled trucks, falling back to the lowest-numbered so no driver with a truck is dropped."""
    return entities.usable_trucks(
        _load_raw_entities(ExtractReader(spark, source_dir), TRUCK)
    )


def report_routes_with_expired_documents(
    spark: SparkSession, source_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the routes that were driven after one of the truck's mandatory documents had expired."""
    extracts = ExtractReader(spark, source_dir)
    trucks = _load_trucks(extracts)
    requirements = _load_requirements(extracts, trucks, rules)
    return compliance.check_routes_for_expired_documents(
        extracts.table("route_reports"), trucks, requirements
    )


def _load_raw_entities(extracts: ExtractReader, entity_type: str) -> DataFrame:
    return entities.of_kind(extracts.table("fleet_entities"), entity_type)


def _load_drivers(extracts: ExtractReader) -> DataFrame:
    return entities.conform_drivers(
        _load_raw_entities(extracts, DRIVER), extracts.lists
    )


def _load_trucks(extracts: ExtractReader) -> DataFrame:
    return entities.conform_trucks(
        _load_raw_entities(extracts, TRUCK), _load_drivers(extracts), extracts.lists
    )


def _load_requirements(
    extracts: ExtractReader, trucks: DataFrame, rules: Rules
) -> DataFrame:
    return compliance.resolve_document_requirements(
        extracts.table("fleet_documents"), trucks, extracts.lists, rules.fleet
    )


def _load_classified_documents(
    extracts: ExtractReader, run_date: date, rules: Rules
) -> DataFrame:
    return compliance.classify_documents(
        _load_requirements(extracts, _load_trucks(extracts), rules),
        run_date,
        rules.fleet,
    )
