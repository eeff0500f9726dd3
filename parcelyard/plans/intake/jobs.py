"""Job entry points for the intake domain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from parcelyard.operators.columns import union_by_name
from parcelyard.plans.intake import quality
from parcelyard.plans.intake.dimensions import build_lookup_dimensions
from parcelyard.sources.extracts import ExtractReader
from parcelyard.sources.scratch import materialize
from parcelyard.sources.sheets import explode_sheet_cells
from parcelyard.sources.tables import Warehouse
from parcelyard.sources.workbooks import (
    WORKBOOK_EXTENSIONS,
    scan_named_tables,
    scan_workbooks,
)


def land_workbooks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load every sheet of the workbooks in a directory tree into bronze, as rows of cells."""
    return Warehouse(spark, warehouse_dir).publish(
        "bronze.sheet_rows", scan_workbooks(spark, source_dir)
    )


def land_named_tables(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    table_name: str | None = None,
    extensions: Sequence[str] | None = WORKBOOK_EXTENSIONS,
) -> DataFrame:
    """Load named tables from the workbooks in a directory tree into bronze, regardless of position on the sheet."""
    tables = scan_named_tables(spark, source_dir, table_name, extensions)
    return Warehouse(spark, warehouse_dir).publish("bronze.named_table_rows", tables)


def promote_sheet_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label every exported sheet cell using its file's header row, whether or not the sheet layout is known."""
    return explode_sheet_cells(ExtractReader(spark, source_dir).table("sheet_rows"))


def quarantine_invalid_cells(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write cells with unparseable IDs, dates or amounts to a quarantine table and return error counts per file."""
    cell_profile = materialize(
        quality.profile_cells(ExtractReader(spark, source_dir).table("sheet_rows"))
    )
    Warehouse(spark, warehouse_dir).publish(
        "bronze.quarantined_cells", quality.get_invalid_cells(cell_profile)
    )
    return quality.count_cell_errors(cell_profile)


def master_list_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the branches, shippers, cities, postcodes and centres that are in use but missing from a master list."""
    return quality.find_unmatched_keys(ExtractReader(spark, source_dir))


def publish_lookup_dimensions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish one table per lookup dimension and return their union."""
    extracts = ExtractReader(spark, source_dir)
    dimensions = build_lookup_dimensions(
        extracts.lists, extracts.table("fleet_documents")
    )
    tables = {f"gold.dim_{name}": df for name, df in dimensions.items()}
    published = Warehouse(spark, warehouse_dir).publish_all(tables)
    return union_by_name(
        df.select(lit(name).alias("dimension"), "*")
        for name, df in zip(dimensions, published)
    )
