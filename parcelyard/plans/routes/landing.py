"""Ingest marketplace exports into the bronze layer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from parcelyard.functions.values import or_zero
from parcelyard.operators.columns import union_by_name
from parcelyard.plans.routes import cleaning
from parcelyard.rules import RouteRules
from parcelyard.session import run_concurrently
from parcelyard.sources.extracts import ExtractReader
from parcelyard.sources.sheets import rename_fields_to_headers
from parcelyard.sources.tables import Warehouse

# This table has a fixed schema; the other tables derive theirs from their queries.
DISPATCH_TABLE = "bronze.dispatches"
DISPATCH_COLUMNS = {
    "route_id": "bigint",
    "fecha": "date",
    "patente": "string",
    "subca": "string",
    "branch": "string",
    "parcels": "bigint",
    "success": "double",
    "visited": "double",
}


def create_dispatch_table(warehouse: Warehouse) -> None:
    """Create the dispatch table if it does not exist."""
    warehouse.table(DISPATCH_TABLE).create(DISPATCH_COLUMNS)


def load_dispatch_table(warehouse: Warehouse, dispatches: DataFrame) -> DataFrame:
    """Overwrite the dispatch table using its fixed column mapping. Fails if the table does not exist."""
    table = warehouse.table(DISPATCH_TABLE)
    table.replace_mapped(dispatches, {name: name for name in DISPATCH_COLUMNS})
    return table.read()


def land_reports(
    extracts: ExtractReader, warehouse: Warehouse, rules: RouteRules
) -> list[DataFrame]:
    """Publish and return the routes, dispatches and rates. The dispatch table must already exist."""
    dispatches = cleaning.clean_dispatches(
        extracts.table("dispatch_reports"), extracts.lists, rules
    )
    load_tasks = [
        partial(
            warehouse.publish,
            "bronze.routes",
            cleaning.clean_routes(extracts.table("route_reports")),
        ),
        partial(load_dispatch_table, warehouse, dispatches),
        partial(
            warehouse.publish, "bronze.rates", cleaning.clean_rate_card(extracts.lists)
        ),
    ]
    return run_concurrently(warehouse.spark, load_tasks)


def land_sheets(extracts: ExtractReader, warehouse: Warehouse) -> list[DataFrame]:
    """Publish and return the unused-vehicle requests and credits, using the original sheet headers as column names."""
    requests = rename_fields_to_headers(
        cleaning.deduplicate_requests(extracts.sheet("unused_requests")),
        "unused_requests",
    )
    credits = rename_fields_to_headers(extracts.sheet("credits"), "credits")
    return warehouse.publish_all(
        {"bronze.requests": requests, "bronze.credits": credits}
    )


def control_totals(extracts: ExtractReader, warehouse: Warehouse) -> DataFrame:
    """Return source and target row counts for each bronze table, plus a control total to check against the export."""

    def summarize_table(
        table_name: str, source: DataFrame, total_expr: Column
    ) -> DataFrame:
        target_totals = warehouse.read(f"bronze.{table_name}").agg(
            count("*").alias("rows_written"),
            or_zero(total_expr).cast("double").alias("total"),
        )
        rows_read = source.agg(count("*")).scalar()
        return target_totals.select(
            lit(table_name).alias("table_name"),
            rows_read.alias("rows_read"),
            "rows_written",
            "total",
        )

    return union_by_name(
        [
            summarize_table(
                "routes", extracts.table("route_reports"), F.sum("despachados")
            ),
            summarize_table(
                "dispatches", extracts.table("dispatch_reports"), F.sum("parcels")
            ),
            summarize_table(
                "rates", extracts.lists.rows("rate_card", "ta"), F.sum("corta")
            ),
            summarize_table(
                "requests", extracts.sheet("unused_requests", "id"), count("Fecha")
            ),
            summarize_table(
                "credits", extracts.sheet("credits", "amount"), F.sum("TOTAL A PAGAR")
            ),
        ]
    )
