"""Job entry points for the freight domain."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from parcelyard.functions.dates import month_label
from parcelyard.operators.columns import union_by_name
from parcelyard.plans.freight import allocation, audits, landing, piece_rate, trips
from parcelyard.rules import DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from parcelyard.sources.extracts import ExtractReader, MasterLists
from parcelyard.sources.tables import Warehouse


def load_freight_bronze(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load headers and lines into bronze, in full and from the cut-off date, and return monthly control totals."""
    extracts = ExtractReader(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    scope_filters = {
        "full": lit(True),
        "since": col("fecha_caratula") >= rules.freight.recent_from,
    }
    loads = [
        (source, scope) for source in landing.CONTROL_AMOUNTS for scope in scope_filters
    ]
    published = warehouse.publish_all(
        {
            f"bronze.{source}_{scope}": extracts.table(source).where(
                scope_filters[scope]
            )
            for source, scope in loads
        }
    )
    month = month_label("fecha_caratula").alias("month")
    return union_by_name(
        landing.control_totals(source, df, month).select(
            lit(scope).alias("load_name"), "*"
        )
        for (source, scope), df in zip(loads, published)
    )


def trip_day_histories(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = landing.TRIP_WINDOW_DAYS,
) -> DataFrame:
    """Create the header and line history tables, or reload their recent trip dates, and return control totals."""
    warehouse = Warehouse(spark, warehouse_dir)
    landing.refresh_trip_day_histories(
        _load_sources(ExtractReader(spark, source_dir)),
        warehouse,
        run_date,
        window_days,
    )
    return landing.history_totals(warehouse, "fecha_caratula")


def settlement_day_histories(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = landing.SETTLEMENT_WINDOW_DAYS,
) -> DataFrame:
    """Reload recent dates in the settlement-day history tables and return control totals."""
    warehouse = Warehouse(spark, warehouse_dir)
    landing.refresh_settlement_day_histories(
        _load_sources(ExtractReader(spark, source_dir)),
        warehouse,
        run_date,
        window_days,
    )
    return landing.history_totals(warehouse, "fecha_liquidacion")


def freight_trips(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the trip table: each settlement with its trip ID, normalised vehicle type and productivity."""
    cleaned = trips.clean_trips(
        ExtractReader(spark, source_dir).table("trip_headers"), rules.freight
    )
    published = Warehouse(spark, warehouse_dir).publish("silver.freight_trips", cleaned)
    return published.select(
        "id_liquidacion",
        "trip_id",
        "vehicle",
        "cal_min",
        "piezas",
        "productivity",
        "tot_a_pagar",
    )


def freight_cost_breakdown(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the cost table: each parcel line with its allocated trip costs, surcharges and segment."""
    extracts = ExtractReader(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return _publish_costs(
        _load_sources(extracts),
        extracts.lists,
        warehouse,
        "silver.freight_trips",
        rules,
    )


def run_freight_pipeline(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = landing.TRIP_WINDOW_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load settlements into bronze, refresh the history tables, and rebuild the gold tables from history.

    Each stage reads only the previous stage's published output. Costs are therefore retained after rows are deleted
    from the source, and include the settlement ID and load date for lineage. If either reload window is empty, the
    history and gold tables are left unchanged.
    """
    extracts = ExtractReader(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sources = _load_sources(extracts)
    bronze = dict(
        zip(
            sources,
            warehouse.publish_all(
                {f"bronze.{name}_full": df for name, df in sources.items()}
            ),
        )
    )
    histories = landing.refresh_both_or_neither(
        bronze, warehouse, run_date, window_days
    )
    lineage_cols = ["id_liquidacion", "loaded_on"]
    return _publish_costs(
        histories, extracts.lists, warehouse, "gold.freight_trips", rules, *lineage_cols
    )


def report_freight_lines(
    spark: SparkSession, source_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each parcel line joined to its trip's latest settlement."""
    extracts = ExtractReader(spark, source_dir)
    lines = trips.with_header(
        _load_lines(extracts, rules), _load_settlements(extracts, rules)
    )
    return lines.select(
        "id_pieza",
        "trip_id",
        "id_liquidacion",
        "closed",
        "zona",
        "vehicle",
        "piezas",
        "productivity",
    )


def report_freight_zone_share(
    spark: SparkSession, source_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each line's surcharged-zone flag and its share of the trip's zone surcharge."""
    extracts = ExtractReader(spark, source_dir)
    lines = _load_flagged_lines(extracts, rules)
    with_amounts = trips.with_header(
        lines, allocation.with_zone_amount(_load_settlements(extracts, rules), lines)
    )
    return allocation.with_zone_share(with_amounts).select(
        "id_pieza", "trip_id", "flagged", "zone_share"
    )


def report_freight_minimum_day_rate(
    spark: SparkSession, source_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each line's share of its trip's guaranteed minimum or day rate."""
    lines = _load_lines_with_piece_shares(ExtractReader(spark, source_dir), rules)
    return lines.select(
        "id_pieza",
        "trip_id",
        "minimum_mode",
        "minimum_share",
        "day_rate",
        "day_rate_share",
    )


def report_freight_productivity_share(
    spark: SparkSession, source_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each line's share of its trip's productivity bonus or penalty."""
    lines = _load_lines_with_piece_shares(ExtractReader(spark, source_dir), rules)
    return lines.select("id_pieza", "trip_id", "productivity_share")


def report_freight_surcharges(
    spark: SparkSession, source_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each line's insurer, heavy-parcel, agency, absent-recipient and pharmacy surcharges."""
    lines = allocation.with_surcharges(
        _load_lines(ExtractReader(spark, source_dir), rules), rules.freight
    )
    return lines.select("id_pieza", "chk_codigo", *allocation.SURCHARGE_COLUMNS)


def freight_classify(
    spark: SparkSession, source_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each line's parcel type and commercial segment."""
    lines = allocation.with_classes(
        _load_lines(ExtractReader(spark, source_dir), rules), rules.freight
    )
    return lines.select("id_pieza", "id_shipper", "parcel_type", "segment")


def freight_cost_summary(
    spark: SparkSession, source_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate delivery costs by month, branch and segment, with subtotals and the cost per closed line."""
    extracts = ExtractReader(spark, source_dir)
    headers = extracts.table("trip_headers")
    lines = extracts.table("parcel_lines")
    return audits.summarise_costs(
        allocation.compute_line_costs(headers, lines, extracts.lists, rules.freight)
    )


def report_trip_reconciliation(
    spark: SparkSession, source_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile each trip's header with its lines to catch incorrect or duplicate settlements before payment."""
    extracts = ExtractReader(spark, source_dir)
    return audits.reconcile_trips(
        extracts.table("trip_headers"), extracts.table("parcel_lines"), rules.freight
    )


def report_billed_weight_audit(
    spark: SparkSession, source_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each shipper's billed weights with the machine-measured weights."""
    extracts = ExtractReader(spark, source_dir)
    weights = audits.get_latest_weights(
        extracts.table("parcel_measurements"), rules.freight
    )
    return audits.audit_billed_weights(
        extracts.table("parcel_lines"), weights, rules.freight
    )


def report_double_paid_parcels(
    spark: SparkSession, source_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return parcels that were closed more than once, with any recoverable overpayment."""
    extracts = ExtractReader(spark, source_dir)
    lines = trips.exclude_test_accounts(extracts.table("parcel_lines"), rules.freight)
    return audits.find_duplicate_closures(
        lines, _load_settlements(extracts, rules), rules.freight
    )


def report_freight_history_gaps(
    spark: SparkSession, source_dir: str, *, window_days: int = landing.TRIP_WINDOW_DAYS
) -> DataFrame:
    """Aggregate late-arriving headers and lines settled after the reload window of the trip-day history tables."""
    return landing.settled_after_window(
        _load_sources(ExtractReader(spark, source_dir)), window_days
    )


def report_rate_history(
    spark: SparkSession, source_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the piece-rate validity periods inferred from parcel lines."""
    return piece_rate.infer_rate_periods(
        ExtractReader(spark, source_dir).table("parcel_lines"), rules.piece_rate
    )


def piece_rate_settlement(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish per-trip pay for drivers without their own vehicle."""
    extracts = ExtractReader(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    route_trips = extracts.sheet("piece_trips", *trips.TRIP_KEY, "entregadas")
    payable = piece_rate.piece_trips(
        extracts.table("trip_headers"), route_trips, rules.piece_rate
    )
    settled = piece_rate.settle_piece_trips(
        payable, report_rate_history(spark, source_dir, rules=rules), rules.piece_rate
    )
    return warehouse.publish("gold.piece_rate_settlement", settled)


def _load_sources(extracts: ExtractReader) -> dict[str, DataFrame]:
    return {name: extracts.table(name) for name in landing.CONTROL_AMOUNTS}


def _publish_costs(
    sources: dict[str, DataFrame],
    lists: MasterLists,
    warehouse: Warehouse,
    trip_table: str,
    rules: Rules,
    *extra_cols: str,
) -> DataFrame:
    published = warehouse.publish(
        trip_table, trips.clean_trips(sources["trip_headers"], rules.freight)
    )
    lines = allocation.flag_surcharged(
        trips.clean_lines(sources["parcel_lines"], rules.freight), lists
    )
    amounts = allocation.trip_amounts(
        trips.get_latest_settlements(published), lines, rules.freight
    )
    costs = allocation.allocate_costs(
        lines,
        warehouse.publish("silver.trip_amounts", amounts),
        rules.freight,
        extra_cols,
    )
    return warehouse.publish("gold.freight_cost_breakdown", costs)


def _load_settlements(extracts: ExtractReader, rules: Rules) -> DataFrame:
    return trips.get_latest_settlements(
        trips.clean_trips(extracts.table("trip_headers"), rules.freight)
    )


def _load_lines(extracts: ExtractReader, rules: Rules) -> DataFrame:
    return trips.clean_lines(extracts.table("parcel_lines"), rules.freight)


def _load_lines_with_piece_shares(extracts: ExtractReader, rules: Rules) -> DataFrame:
    settlements = allocation.with_piece_amounts(
        _load_settlements(extracts, rules), rules.freight
    )
    return allocation.with_piece_shares(
        trips.with_header(_load_lines(extracts, rules), settlements)
    )


def _load_flagged_lines(extracts: ExtractReader, rules: Rules) -> DataFrame:
    return allocation.flag_surcharged(_load_lines(extracts, rules), extracts.lists)
