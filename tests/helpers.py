"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true

from parcelyard.sources.files import Folder
from parcelyard.sources.schemas import EXTRACT_SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def to_arrow_schema(columns: str) -> pa.Schema:
    return pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, columns.split(","))
    )


def create_df(spark: SparkSession, columns: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = to_arrow_schema(columns)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        columns,
    )


def write_extract(path: Path, name: str, rows: Sequence[Mapping]) -> None:
    """Write rows to Parquet using the named extract's schema. Omitted columns are null."""
    schema = to_arrow_schema(EXTRACT_SCHEMAS[name])
    assert {column for row in rows for column in row} <= set(schema.names)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_extracts(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write every extract to `folder` and return its path. Extracts not in `tables` are empty."""
    assert set(tables) <= set(EXTRACT_SCHEMAS)
    for name in EXTRACT_SCHEMAS:
        write_extract(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_extract(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def sheet(
    name: str, *rows: Sequence[str | None], path: str = "/exports/a.xlsx"
) -> list[dict]:
    """Build the rows of an exported sheet. The first row is the header."""
    return [
        {"file_path": path, "sheet": name, "row_no": n, "cells": list(cells)}
        for n, cells in enumerate(rows, 1)
    ]


def master_list_rows(name: str, *rows: Mapping) -> list[dict]:
    """Build the rows of the named master list."""
    return [{"list_name": name, **row} for row in rows]


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a directory of extracts."""
    with duckdb.connect() as connection:
        for name in EXTRACT_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return in_order(zip(*(column.to_pylist() for column in table.columns)))


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=_sort_key)


def assert_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal, ignoring order and allowing for floating-point error."""
    actual = in_order(actual)
    expected = in_order(expected)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"found {found}, expected {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame, folder: str, sql: str, *, may_be_empty: bool = False
) -> None:
    """Assert that `result` has the same column names, types and rows as the reference query.

    Empty results would match trivially, so they fail unless `may_be_empty` is set.
    """
    actual = result.toArrow()
    expected = run_sql(folder, sql)
    assert may_be_empty or expected.num_rows
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows(rows_of(actual), rows_of(expected))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def inject_failure(df: DataFrame, condition: Column) -> DataFrame:
    """Return a DataFrame that raises during evaluation when a row matches `condition`."""
    return df.where(assert_true(~condition, "made to fail").isNull())


@contextmanager
def stopping_before_publishing(
    table: str, message: str = "made to fail"
) -> Iterator[None]:
    """Inject a failure between writing a table's files and committing them, and assert that the `with` block raises."""
    original_create_json = Folder.create_json

    def failing_create_json(folder: Folder, name: str, content) -> None:
        if folder.path.endswith(table):
            raise RuntimeError("made to fail")
        original_create_json(folder, name, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception, match=message):
        patch.setattr(Folder, "create_json", failing_create_json)
        yield


def _sort_key(value) -> tuple:
    if isinstance(value, (tuple, list)):
        return False, [_sort_key(item) for item in value]
    return value is None, round(value, 6) if isinstance(value, float) else value


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted
