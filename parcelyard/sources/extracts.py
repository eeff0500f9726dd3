"""Read job inputs from raw extract folders or warehouse landing tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws
from pyspark.sql.types import StructType

from parcelyard.operators.columns import union_by_name
from parcelyard.operators.joins import lookup_join
from parcelyard.sources.files import Folder
from parcelyard.sources.schemas import EXTRACT_SCHEMAS
from parcelyard.sources.sheets import parse_sheet_records
from parcelyard.sources.tables import MissingTableError, Table, Warehouse

MAX_BROADCAST_LIST_BYTES = 8 * 1024 * 1024

# Candidate sets of bronze tables per extract. The first complete set is read, falling back to the same-named table.
LANDING_TABLES_BY_EXTRACT = {
    "trip_headers": [["trip_headers_full"], ["trip_headers_since"]],
    "parcel_lines": [["parcel_lines_full"], ["parcel_lines_since"]],
    "fleet_entities": [["trucks", "drivers", "trailers", "carriers"]],
    "fleet_documents": [["documents"]],
    "sheet_rows": [["named_table_rows", "sheet_rows"], ["named_table_rows"]],
}


class ExtractReader:
    """Reads each extract with its declared schema from the first folder that contains it.

    An extract is either a `<name>.parquet` file or directory, or a set of bronze tables if the folder is a warehouse.
    """

    def __init__(self, spark: SparkSession, folders: str | Sequence[str]):
        self.spark = spark
        folders = folders if isinstance(folders, (list, tuple)) else [folders]
        self.folders = [str(folder).rstrip("/") for folder in folders]

    def table(self, name: str) -> DataFrame:
        """Read all rows of an extract."""
        return self._find(name)[0]

    def sheet(self, name: str, *fields: str) -> DataFrame:
        """Parse one kind of exported sheet into typed records with the given fields (all by default)."""
        return parse_sheet_records(self.table("sheet_rows"), name, fields)

    @cached_property
    def lists(self) -> MasterLists:
        """Small lookup tables, such as holidays, branches, rate cards and shippers."""
        df, path = self._find("master_lists")
        return MasterLists(
            df,
            fit_in_memory=Folder(self.spark, path).size() <= MAX_BROADCAST_LIST_BYTES,
        )

    def _find(self, name: str) -> tuple[DataFrame, str]:
        """Locate an extract and return its DataFrame and path."""
        for folder in self.folders:
            if Folder(self.spark, folder).names(f"{name}.parquet"):
                path = f"{folder}/{name}.parquet"
                return self.spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(path), path
            for parts in [*LANDING_TABLES_BY_EXTRACT.get(name, []), [name]]:
                tables = {
                    part: Warehouse(self.spark, folder).table(f"bronze.{part}")
                    for part in parts
                }
                if all(table.exists() for table in tables.values()):
                    return _conform_to_extract(name, tables), tables[parts[0]].path
        raise MissingTableError(
            f"{name} is neither extracted nor landed in {', '.join(self.folders)}"
        )


def _conform_to_extract(name: str, tables: dict[str, Table]) -> DataFrame:
    """Union landing tables into the extract's schema. A named table acts as its own file and replaces its sheet."""
    parts = {part: table.read() for part, table in tables.items()}
    if (named_table_df := parts.pop("named_table_rows", None)) is not None:
        sheet_keys = named_table_df.where(col("row_no") == 1).select(
            "file_path", "sheet"
        )
        parts = {
            part: lookup_join(df, sheet_keys, sheet_keys.columns, "left_anti")
            for part, df in parts.items()
        }
        parts["named"] = named_table_df.withColumn(
            "file_path", concat_ws("#", "file_path", "table_name")
        )
    schema = StructType.fromDDL(EXTRACT_SCHEMAS[name])
    return union_by_name(parts.values()).select(
        *(col(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )


class MasterLists:
    """Manually maintained lookup tables. They have gaps and duplicate keys, so they are deduplicated before joins."""

    def __init__(self, lists_df: DataFrame, fit_in_memory: bool = False):
        self._stacked = lists_df
        self._fit_in_memory = fit_in_memory

    def rows(self, name: str, *columns: str) -> DataFrame:
        """Return the given columns of a list without cleaning or deduplication."""
        return self._stacked.where(col("list_name") == name).select(*columns)

    def mapping(self, name: str, key: str | Sequence[str], value: str) -> DataFrame:
        """Return a list's minimum value per key, ready to join to a fact table."""
        keys = [key] if isinstance(key, str) else key
        return self.for_join(
            self.rows(name, *keys, value).groupBy(*keys).agg(F.min(value).alias(value))
        )

    def members(self, name: str, *columns: str) -> DataFrame:
        """Return a list's distinct rows that contain no nulls, ready to join to a fact table."""
        return self.for_join(self.rows(name, *columns).dropna().distinct())

    def for_join(self, lookup_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a lookup derived from the lists if they fit in memory; otherwise it is shuffled."""
        return broadcast(lookup_df) if self._fit_in_memory else lookup_df
