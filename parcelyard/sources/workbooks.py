"""Recursively scan a folder of spreadsheet workbooks into rows of cells, by sheet or by named table.

Spark's file sources skip names that start with `_` or `.`, but users do give such names to workbooks and folders.
Files are therefore listed and opened through Arrow's file systems.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelyard.operators.joins import broadcast_if_few, lookup_join
from parcelyard.sources import xlsx
from parcelyard.sources.files import Folder
from parcelyard.sources.scratch import materialize

# "xslx" is a misspelling found in some offices' exports.
WORKBOOK_EXTENSIONS = ("xlsx", "xslx")

# Each table range includes its file path, so this limit is roughly 10 MB.
MAX_BROADCAST_TABLES = 50_000

_FILE_METADATA_SCHEMA = "file_path string, modified_at timestamp"
_ROWS_PER_BATCH = 10_000

# Pickle the reader modules by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class MissingNamedTableError(LookupError):
    """Raised when no workbook contains a table with the requested name."""


def scan_workbooks(
    spark: SparkSession, folder: str, extensions: Sequence[str] = WORKBOOK_EXTENSIONS
) -> DataFrame:
    """Read the non-empty rows of every sheet in every workbook, using the `sheet_rows` extract schema.

    Files are distributed across Spark tasks. Each task streams its workbooks' rows, holding only the compressed file
    and its shared strings in memory.
    """
    return _WorkbookSource(spark, folder, extensions).rows()


def scan_named_tables(
    spark: SparkSession,
    folder: str,
    name: str | None = None,
    extensions: Sequence[str] | None = WORKBOOK_EXTENSIONS,
) -> DataFrame:
    """Read named tables, optionally filtered by `name`, treating each as a separate sheet with its headers in row 1.

    The result has the `sheet_rows` schema plus `table_name`. Totals rows and cells outside a table are excluded.
    If `extensions` is None, every file is treated as a workbook.
    """
    workbooks = _WorkbookSource(spark, folder, extensions)
    tables = workbooks.tables()
    tables = materialize(tables.where(col("table_name") == name) if name else tables)
    if name and tables.isEmpty():
        raise MissingNamedTableError(
            f"no workbook in {folder} has a table named {name}"
        )

    metadata_cols = ["file_path", "table_name", "sheet", "modified_at"]
    row_no = col("row_no")
    ranges = tables.withColumn("width", size("headers")).drop("headers", "modified_at")
    # Spark estimates the size of the rows from the small list of input paths and would broadcast them by default.
    # Force a sort-merge join unless the ranges are small enough to broadcast: a broadcast hint overrides a merge hint.
    rows = workbooks.rows().hint("merge")
    ranges = broadcast_if_few(ranges, MAX_BROADCAST_TABLES)
    in_range = row_no.between(col("first_row"), col("last_row"))
    records = lookup_join(
        rows, ranges, ["file_path", "sheet"], "inner", where=in_range
    ).select(
        *metadata_cols,
        (row_no - col("first_row") + 2).alias("row_no"),
        F.slice("cells", "first_column", "width").alias("cells"),
    )
    return records.union(tables.select(*metadata_cols, lit(1), "headers"))


class _WorkbookSource:
    """The workbooks under a folder. The driver lists only the top level; executors list the subfolders."""

    def __init__(
        self, spark: SparkSession, folder: str, extensions: Sequence[str] | None
    ):
        self._uri = Folder(spark, folder).uri()
        fs, root = _open(self._uri)
        top_level_paths = pa.array(
            [entry.path for entry in fs.get_file_info(FileSelector(root))], pa.string()
        )
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        list_workbooks = partial(
            _list_files,
            self._uri,
            ("",) if extensions is None else tuple(f".{ext}" for ext in extensions),
        )
        self._paths = _flat_map_paths(
            spark.createDataFrame(pa.table({"path": top_level_paths})),
            list_workbooks,
            "path string",
        ).repartition(num_partitions)

    def rows(self) -> DataFrame:
        df = self._read(
            xlsx.workbook_rows, "sheet string, row_no bigint, cells array<string>"
        )
        return df.select("file_path", "sheet", "modified_at", "row_no", "cells")

    def tables(self) -> DataFrame:
        range_schema = "first_column int, first_row bigint, last_row bigint"
        return self._read(
            xlsx.workbook_tables,
            f"sheet string, table_name string, headers array<string>, {range_schema}",
        )

    def _read(
        self, reader: Callable[[bytes], Iterable[tuple]], schema: str
    ) -> DataFrame:
        df = _flat_map_paths(
            self._paths,
            partial(_read_workbooks, self._uri, reader),
            f"{_FILE_METADATA_SCHEMA}, {schema}",
        )
        return df.withColumn("modified_at", col("modified_at").cast("timestamp_ntz"))


def _flat_map_paths(
    paths: DataFrame, func: Callable[[list[str]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Flat-map `func` over the paths on the executors, emitting its rows in Arrow batches of bounded size."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in func(batch["path"].to_pylist()))
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return paths.mapInArrow(map_batches, schema)


def _open(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _list_files(
    uri: str, endings: tuple[str, ...], paths: list[str]
) -> Iterator[tuple]:
    fs, _ = _open(uri)
    for info in fs.get_file_info(paths):
        entries: list[FileInfo] = (
            [info]
            if info.is_file
            else fs.get_file_info(FileSelector(info.path, recursive=True))
        )
        yield from (
            (entry.path,)
            for entry in entries
            if entry.is_file and entry.path.endswith(endings)
        )


def _read_workbooks(
    uri: str, reader: Callable[[bytes], Iterable[tuple]], paths: list[str]
) -> Iterator[tuple]:
    fs, root = _open(uri)
    for entry in fs.get_file_info(paths):
        file_metadata = unquote(uri) + entry.path.removeprefix(root), entry.mtime
        try:
            with fs.open_input_file(entry.path) as stream:
                content = stream.read()
            yield from (file_metadata + row for row in reader(content))
        except Exception as error:
            raise ValueError(f"cannot read the workbook {file_metadata[0]}") from error
