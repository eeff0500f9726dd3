"""Entry points for the network jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelyard.operators.graphs import shortest_paths
from parcelyard.plans.network import measurements, scans, volume
from parcelyard.rules import DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from parcelyard.sources.extracts import ExtractReader
from parcelyard.sources.tables import Warehouse


def parcel_dimensions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish each parcel's latest weight and dimensions per branch, from the last year of all measurement feeds."""
    readings = ExtractReader(spark, source_dir).table("parcel_measurements")
    latest = measurements.get_latest_parcel_dimensions(
        readings, run_date, rules.network
    )
    table = Warehouse(spark, warehouse_dir).table("gold.parcel_dimensions")
    table.create(
        {
            name: data_type
            for name, (data_type, _) in measurements.DIMENSION_COLUMNS.items()
        }
    )
    table.replace_mapped(
        latest,
        {name: source for name, (_, source) in measurements.DIMENSION_COLUMNS.items()},
    )
    return table.read()


def linehaul_trips(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the last year's line-haul trips that carried a consignment on the carrier's own account."""
    extracts = ExtractReader(spark, source_dir)
    trips = volume.get_client_linehauls(
        extracts.sheet("linehaul"),
        extracts.sheet("consignments"),
        run_date,
        rules.network,
    )
    return Warehouse(spark, warehouse_dir).publish("gold.linehaul_trips", trips)


def publish_volume_by_due_date(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish parcels and postal items in one table, with branch, due date and weight."""
    extracts = ExtractReader(spark, source_dir)
    items = volume.combine_parcel_and_postal_volume(
        extracts.table("shipments"), extracts.lists, rules.network
    )
    return Warehouse(spark, warehouse_dir).publish("gold.volume", items)


def export_sorted_scans(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the full scan log, globally sorted. Reading the files in name order yields rows in `position` order."""
    sorted_scans = scans.sort_scans(
        ExtractReader(spark, source_dir).table("scan_events")
    )
    return Warehouse(spark, warehouse_dir).publish("gold.scan_export", sorted_scans)


def report_branch_transit_paths(
    spark: SparkSession, source_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the shortest paths between all branches over observed links, weighted by median transit time."""
    links = scans.build_branch_links(
        ExtractReader(spark, source_dir).table("scan_events"),
        rules.network.min_hops_per_link,
    )
    return shortest_paths(links, "seconds")


def report_first_attempt_success(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report first-attempt deliveries and failure reasons per branch and week."""
    return scans.summarise_first_attempts(
        ExtractReader(spark, source_dir).table("scan_events")
    )


def estimate_waybills_per_branch_week(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Estimate weekly distinct waybill counts per branch and for the whole network."""
    return scans.count_weekly_waybills(
        ExtractReader(spark, source_dir).table("scan_events")
    )


def estimate_delivery_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of pickup-to-delivery time per delivering branch and month."""
    return scans.compute_delivery_time_quantiles(
        ExtractReader(spark, source_dir).table("scan_events")
    )


def report_top_shipper_postcodes(
    spark: SparkSession, source_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the shipper-postcode pairs that account for a large share of all parcel lines."""
    return volume.find_top_shipper_postcodes(
        ExtractReader(spark, source_dir).table("parcel_lines"),
        rules.network.major_flow_share,
    )
