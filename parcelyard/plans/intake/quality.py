"""Data quality checks for inputs that silently become null: unparseable cells and keys missing from master lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from parcelyard.functions.text import blank_to_null
from parcelyard.operators.columns import union_by_name
from parcelyard.operators.joins import lookup_join
from parcelyard.sources.extracts import ExtractReader
from parcelyard.sources.layouts import SHEET_LAYOUTS
from parcelyard.sources.sheets import extract_field_values

# Fields that determine payment eligibility, timing or amount.
CHECKED_FIELDS = {
    "claims": ("case_id", "opened", "amount"),
    "credits": ("fecha", "amount"),
    "unused_requests": ("fecha",),
}

# Foreign key relationships as (extract table, column, master list, list key).
LIST_LOOKUPS = (
    ("scan_events", "prov_codigo", "branch", "prov_codigo"),
    ("shipments", "sucursal", "branch", "prov_codigo"),
    ("shipments", "id_shipper", "shipper", "id_shipper"),
    ("shipments", "id_shipper", "shipper_service", "id_shipper"),
    ("shipments", "id_ciudad_destino", "city", "id_ciudad"),
    ("shipments", "cp", "sla_target", "cp"),
    ("parcel_lines", "id_shipper", "shipper", "id_shipper"),
    ("route_reports", "service_center", "service_center", "svc"),
    ("dispatch_reports", "subca", "service_center", "svc"),
)


def profile_cells(
    sheet_rows: DataFrame, checked_fields: Mapping[str, Sequence[str]] = CHECKED_FIELDS
) -> DataFrame:
    """Count cells by file, checked field and `missing` flag.

    Each unparseable cell is returned as a separate row with its `row_no` and `value`.
    """
    is_missing = blank_to_null("value").isNull()
    checks = [
        when(
            (col("sheet") == sheet) & (col("field") == name),
            struct(
                lit(field.header).alias("header"),
                (~is_missing & field.read("value").isNull()).alias("bad"),
            ),
        )
        for sheet, field_names in checked_fields.items()
        for name, field in SHEET_LAYOUTS[sheet].items()
        if name in field_names
    ]
    cells = extract_field_values(sheet_rows, checked_fields).withColumn(
        "verdict", coalesce(*checks)
    )
    error_cols = [
        when(col("verdict.bad"), col(name)).alias(name) for name in ("row_no", "value")
    ]
    header = col("verdict.header").alias("field")
    return cells.groupBy(
        "file_path", "sheet", header, is_missing.alias("missing"), *error_cols
    ).count()


def get_invalid_cells(cell_profile: DataFrame) -> DataFrame:
    """Return the unparseable cells that need manual correction."""
    return cell_profile.dropna(subset=["row_no"]).select(
        "file_path", "sheet", "row_no", "field", "value"
    )


def count_cell_errors(cell_profile: DataFrame) -> DataFrame:
    """Return total, missing and unparseable counts and the first unparseable row number per file and checked field."""
    return cell_profile.groupBy("file_path", "sheet", "field").agg(
        F.sum("count").alias("records"),
        F.sum(when(col("missing"), col("count")).otherwise(0)).alias("missing"),
        count("row_no").alias("unreadable"),
        F.min("row_no").alias("first_bad_row"),
    )


def find_unmatched_keys(
    extracts: ExtractReader, lookups: Sequence[tuple[str, str, str, str]] = LIST_LOOKUPS
) -> DataFrame:
    """Return foreign key values missing from their master list, with the number of affected rows per extract.

    Each extract is read once and aggregated first, so only distinct values are anti-joined against the lists.
    """

    def build_key(list_name: str, column: str) -> Column:
        return struct(
            lit(list_name).alias("list_name"), col(column).cast("string").alias("value")
        )

    def read_foreign_keys(table: str) -> DataFrame:
        key_structs = (
            build_key(list_name, column)
            for name, column, list_name, _ in lookups
            if name == table
        )
        return extracts.table(table).select(
            inline(array(*key_structs)), lit(table).alias("table_name")
        )

    foreign_keys = union_by_name(
        map(read_foreign_keys, dict.fromkeys(table for table, *_ in lookups))
    ).dropna()
    keys = {list_name: key for _, _, list_name, key in lookups}
    master_keys = union_by_name(
        extracts.lists.rows(*key).select(inline(array(build_key(*key))))
        for key in keys.items()
    )
    key_counts = foreign_keys.groupBy(*foreign_keys.columns).agg(
        count("*").alias("row_count")
    )
    return lookup_join(
        key_counts,
        extracts.lists.for_join(master_keys),
        master_keys.columns,
        "left_anti",
    )
