"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place leaves it empty or partially written if the job fails. Instead, each load is
written to a new folder and then committed by a small, numbered JSON manifest that lists the table's folders:

    gold/route_settlement/load=3f2a.../part-*.parquet
    silver/parcel_lines_history/load=9c1d.../month=2026-09/part-*.parquet
    silver/parcel_lines_history/_versions/0000000002.json

Until the manifest exists, readers see the previous version. This module never deletes files; `Table.unused_folders`
lists what a retention job may remove. A table supports only one writer at a time.

Reading a table's folder as plain Parquet would include superseded loads, so a marker file makes such reads fail.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from parcelyard.operators.columns import select_mapped_columns, empty_dataframe
from parcelyard.session import run_concurrently
from parcelyard.sources.files import Folder
from parcelyard.sources.scratch import create_scratch_dir

Partition = str | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_NOTICE_PATH = "not_plain_parquet=read_through_warehouse/notice.json"


class MissingTableError(LookupError):
    """Raised when a table has never been written."""


@dataclass(frozen=True)
class _Version:
    number: int
    schema: dict
    partition_by: str | None
    folders: list[str]
    last_batch: int | None


class Table:
    """A versioned Parquet table. `partition_by` names a string column and only applies when the table is created."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = partition_by
        latest_manifest = self._folder.last_file("{[0-9],from-}*", within="_versions")
        self._version = (
            _Version(**self._folder.read_json(latest_manifest))
            if latest_manifest
            else None
        )

    @property
    def path(self) -> str:
        """The table's root path."""
        return self._folder.path

    @property
    def partition_by(self) -> str | None:
        """The partition column, if any."""
        return self._version.partition_by if self._version else self._partition_by

    def exists(self) -> bool:
        """Return whether a version has been published."""
        return self._version is not None

    def partitions(self) -> set[Partition]:
        """Return the partition values that have rows."""
        return set(self.loads())

    def loads(self) -> dict[Partition, list[str]]:
        """Return each partition's load folders, one per write, oldest first."""
        loads_by_partition: dict[Partition, list[str]] = {}
        for folder in self._version.folders if self._version else ():
            loads_by_partition.setdefault(_parse_partition_value(folder), []).append(
                folder
            )
        return loads_by_partition

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the given partitions (default: all) from the snapshot this instance opened or last committed."""
        return self.read_loads(self._folders_in(partitions))

    def read_with_origin(
        self, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Like `read`, but add each row's data file path as `_file` and its row index in that file as `_row`."""
        folders = self._folders_in(partitions)
        if not folders:
            return self.read_loads([]).withColumns({"_file": lit(""), "_row": lit(0)})
        return self.read_loads(folders).withColumns(
            {"_file": col("_metadata.file_path"), "_row": col("_metadata.row_index")}
        )

    def read_loads(self, folders: Sequence[str]) -> DataFrame:
        """Read the given load folders, as listed by `loads`."""
        schema = StructType.fromJson(self._published().schema)
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return df.select(*(f"`{name}`" for name in schema.names))

    def create(self, columns: Mapping[str, str]) -> None:
        """Create an empty table from a `{name: type}` mapping if it does not already exist."""
        if not self.exists():
            schema = StructType.fromDDL(
                ", ".join(
                    f"`{name}` {data_type}" for name, data_type in columns.items()
                )
            )
            self._publish(schema, [])

    def replace(self, rows: DataFrame) -> None:
        """Create or replace the table, using the schema of `rows`."""
        self._publish(rows.schema, self._write(rows))

    def replace_mapped(self, rows: DataFrame, mapping: Mapping[str, str]) -> None:
        """Overwrite an existing table using a `{target: source}` column mapping, preserving its schema."""
        schema = StructType.fromJson(self._published().schema)
        if set(mapping) != set(schema.names):
            raise ValueError(
                f"the mapping must fill exactly the columns of {self.path}: {', '.join(schema.names)}"
            )
        self.replace(select_mapped_columns(rows, mapping).to(schema))

    def append(self, rows: DataFrame, *, batch_id: int | None = None) -> None:
        """Append rows without rewriting existing files. New columns are null in existing rows."""
        self.replace_loads(rows, (), batch_id=batch_id)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[Partition],
        *,
        max_rows_per_file: int | None = None,
    ) -> None:
        """Atomically drop the given partitions and append the rows. New columns are null in existing rows."""
        replaced_folders = set(self._folders_in(partitions)) if self.exists() else ()
        self.replace_loads(rows, replaced_folders, max_rows_per_file=max_rows_per_file)

    def replace_loads(
        self,
        rows: DataFrame,
        folders: Collection[str],
        *,
        batch_id: int | None = None,
        max_rows_per_file: int | None = None,
    ) -> None:
        """Atomically drop the given load folders and append the rows.

        Streams pass `batch_id` for idempotent writes: if the last batch is replayed after a restart, it is skipped.
        """
        schema = rows.schema
        retained_folders = []
        last_batch_id = None
        if self._version:
            schema = _merge_schemas(StructType.fromJson(self._version.schema), schema)
            retained_folders = [
                folder for folder in self._version.folders if folder not in folders
            ]
            last_batch_id = self._version.last_batch
        if (
            batch_id is not None
            and last_batch_id is not None
            and batch_id <= last_batch_id
        ):
            if batch_id < last_batch_id:
                raise ValueError(
                    f"{self.path} is at batch {last_batch_id}, not {batch_id}: the stream lost its progress"
                )
            return
        new_folders = self._write(rows, max_rows_per_file)
        self._publish(
            schema,
            retained_folders + new_folders,
            last_batch_id if batch_id is None else batch_id,
        )

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or failed loads. In-progress loads are included, so call this between runs."""
        active_folders = set(self._published().folders)
        all_folders = (
            folder
            for load_dir in self._folder.names("load=*")
            for folder in self._folders_of(load_dir)
        )
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def old_version_files(self) -> list[str]:
        """List the manifests of earlier versions, or whole folders of them. They are no longer read."""
        path_parts = _version_file_path(self._published().number).split("/")
        return [
            "/".join([self.path, *path_parts[:depth], name])
            for depth in range(1, len(path_parts))
            for name in self._folder.names("/".join([*path_parts[:depth], "*"]))
            if name < path_parts[depth]
        ]

    def _published(self) -> _Version:
        if self._version is None:
            raise MissingTableError(f"there is no table at {self.path}")
        return self._version

    def _folders_in(self, partitions: Collection[Partition] | None) -> list[str]:
        folders = self._published().folders
        return [
            folder
            for folder in folders
            if partitions is None or _parse_partition_value(folder) in partitions
        ]

    def _write(
        self, rows: DataFrame, max_rows_per_file: int | None = None
    ) -> list[str]:
        load_dir = f"load={uuid4().hex}"
        # The manifest marks a load as complete, so Spark's _SUCCESS file is unnecessary.
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer = (
            writer.option("maxRecordsPerFile", max_rows_per_file)
            if max_rows_per_file
            else writer
        )
        writer.parquet(f"{self.path}/{load_dir}", partitionBy=self.partition_by)
        return self._folders_of(load_dir)

    def _folders_of(self, load_dir: str) -> list[str]:
        if not self.partition_by:
            return [load_dir]
        return [
            f"{load_dir}/{name}"
            for name in self._folder.names(f"{load_dir}/{self.partition_by}=*")
        ]

    def _publish(
        self, schema: StructType, folders: list[str], last_batch_id: int | None = None
    ) -> None:
        version_number = self._version.number + 1 if self._version else 1
        version = _Version(
            version_number,
            schema.jsonValue(),
            self.partition_by,
            folders,
            last_batch_id,
        )
        if not self._folder.names(_NOTICE_PATH):
            self._folder.create_json(
                _NOTICE_PATH,
                "Only some loads here are current. Read the table through Warehouse.",
            )
        self._folder.create_json(_version_file_path(version_number), asdict(version))
        self._version = version


def _version_file_path(version: int) -> str:
    """Return a version's manifest path, nested in ranges of 10,000 and 100 to keep directory listings small."""
    range_starts = sorted({version - version % 10_000, version - version % 100} - {0})
    return "/".join(
        [
            "_versions",
            *(f"from-{start:010d}" for start in range_starts),
            f"{version:010d}.json",
        ]
    )


def _parse_partition_value(folder: str) -> Partition:
    """Parse the partition value from a folder path. An unpartitioned table counts as a single null partition."""
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else unquote(value)


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Reject type changes so that both old and new files stay readable."""
    existing_types = {
        field.name.lower(): field.dataType.simpleString() for field in existing
    }
    for field in incoming:
        if (
            existing_types.get(field.name.lower(), field.dataType.simpleString())
            != field.dataType.simpleString()
        ):
            raise TypeError(
                f"column {field.name} is {existing_types[field.name.lower()]}, not {field.dataType.simpleString()}"
            )
    return StructType(
        [
            *existing,
            *(field for field in incoming if field.name.lower() not in existing_types),
        ]
    )


class Warehouse:
    """The bronze, silver and gold tables under one root folder, by default a scratch directory for this application."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/")
            if folder
            else create_scratch_dir(spark, "warehouse")
        )

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Open a table, named like `gold.route_settlement`, whether or not it exists yet."""
        return Table(
            self.spark, f"{self.folder}/{name.replace('.', '/')}", partition_by
        )

    def table_names(self) -> list[str]:
        """List the names of all published tables."""
        root = Folder(self.spark, self.folder)
        names = (
            f"{layer}.{name}"
            for layer in ("bronze", "silver", "gold")
            for name in root.names(f"{layer}/*")
        )
        return [name for name in names if self.table(name).exists()]

    def register_views(self) -> None:
        """Register the current version of each table as a temporary view, such as `gold_route_settlement`."""
        for name in self.table_names():
            self.read(name).createOrReplaceTempView(name.replace(".", "_"))

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or replace a table, then read it back."""
        table = self.table(name)
        table.replace(rows)
        return table.read()

    def publish_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Publish independent tables concurrently and return their DataFrames in input order."""
        return run_concurrently(
            self.spark, [partial(self.publish, name, df) for name, df in tables.items()]
        )
