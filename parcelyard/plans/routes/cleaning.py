"""Type casting and cleaning for the marketplace exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring

from parcelyard.functions.parsing import comma_number, dot_number, whole_number
from parcelyard.functions.text import bracketed, remove, trim_white_space
from parcelyard.operators.joins import lookup_join
from parcelyard.operators.selection import first_per_key
from parcelyard.rules import RouteRules
from parcelyard.sources.extracts import MasterLists
from parcelyard.sources.sheets import RECORD_KEY

PRICE_COLUMNS = ["corta", "larga", "moto", "auto", "chasis_8", "chasis_10"]
ANY_ZONE = 0

# Some dispatch report rows have shifted columns, which puts this vehicle model in the parcel count column.
_MISALIGNED_ROW_MARKER = "Fiorino"


def strip_plate_prefix() -> Column:
    """Return the licence plate without the prefix that the marketplace adds to same-day vehicles."""
    return remove("patente", "SDD-")


def clean_routes(reports: DataFrame) -> DataFrame:
    """Strip the same-day prefix from licence plates in the route reports."""
    return reports.withColumn("patente", strip_plate_prefix())


def clean_dispatches(
    reports: DataFrame, lists: MasterLists, rules: RouteRules
) -> DataFrame:
    """Parse the valid dispatches after the cutoff date and look up each service centre's branch."""
    valid = reports.where(
        (col("fecha") > rules.reports_after)
        & ~col("q_shp").eqNullSafe(_MISALIGNED_ROW_MARKER)
    )
    branches = lists.mapping("service_center", "svc", "prov_codigo").toDF(
        "subca", "branch"
    )
    return lookup_join(valid, branches, "subca").select(
        "route_id",
        "fecha",
        strip_plate_prefix().alias("patente"),
        "subca",
        "branch",
        whole_number("q_shp").alias("parcels"),
        dot_number("delivery_success").alias("success"),
        dot_number("pct_visitados").alias("visited"),
    )


def filter_nonempty_dispatches(dispatches: DataFrame) -> DataFrame:
    """Keep the cleaned dispatches with at least one parcel."""
    return dispatches.where(col("parcels") >= 1)


def clean_rate_card(lists: MasterLists) -> DataFrame:
    """Parse rate card prices as numbers, and extract branch and shift from labels such as `BRU (AM)`."""
    return lists.rows(
        "rate_card", "ta", "zona", "desde", "hasta", *PRICE_COLUMNS
    ).select(
        substring(trim_white_space("ta"), 1, 3).alias("branch"),
        bracketed("ta").alias("shift"),
        coalesce("zona", lit(ANY_ZONE)).alias("zone"),
        "desde",
        "hasta",
        *(comma_number(price_col).alias(price_col) for price_col in PRICE_COLUMNS),
    )


def deduplicate_requests(records: DataFrame) -> DataFrame:
    """Keep the first record of each unused-vehicle request, since overlapping exports produce duplicates."""
    return first_per_key(records, ["id"], RECORD_KEY)
