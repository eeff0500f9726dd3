"""Parse rows of cells into named fields, using each file's own header row.

Row 1 of each sheet is the header. A record is any subsequent row with at least one non-null cell.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    lower,
    posexplode,
    struct,
    transform,
    trim,
    when,
)

from parcelyard.functions.text import blank_to_null, sanitize_name
from parcelyard.operators.columns import sanitize_column_names
from parcelyard.operators.joins import lookup_join
from parcelyard.sources.layouts import SHEET_LAYOUTS

# Columns that identify a record. Sorting by them gives the export order.
RECORD_KEY = ["file_path", "row_no"]


def extract_raw_records(
    sheet_rows: DataFrame, sheet: str, fields: Sequence[str]
) -> DataFrame:
    """Extract the records of one sheet type, with the fields as raw strings.

    Each field comes from the leftmost column whose trimmed header matches. A missing header or cell gives null.
    """
    positions = [_header_position(sheet, name).alias(name) for name in fields]
    records = _get_non_empty_rows(sheet_rows.where(col("sheet") == sheet), positions)
    return records.select(
        *RECORD_KEY, *(get("cells", col(name) - 1).alias(name) for name in fields)
    )


def extract_field_values(
    sheet_rows: DataFrame, fields_by_sheet: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Extract fields from several sheet types in one pass, as one `field`/`value` row per record and field."""

    def field_positions(sheet: str) -> Column:
        structs = (
            struct(
                lit(name).alias("field"), _header_position(sheet, name).alias("place")
            )
            for name in fields_by_sheet[sheet]
        )
        return when(col("sheet") == sheet, array(*structs))

    selected_rows = sheet_rows.where(col("sheet").isin(list(fields_by_sheet)))
    records = _get_non_empty_rows(
        selected_rows,
        [coalesce(*map(field_positions, fields_by_sheet)).alias("places")],
    ).select("*", inline("places"))
    return records.select(
        *RECORD_KEY, "sheet", "field", get("cells", col("place") - 1).alias("value")
    )


def parse_sheet_records(
    sheet_rows: DataFrame, sheet: str, fields: Sequence[str] = ()
) -> DataFrame:
    """Parse one sheet type into typed records with the given fields (default: all). Unparseable values are null."""
    layout = SHEET_LAYOUTS[sheet]
    fields = fields or list(layout)
    return extract_raw_records(sheet_rows, sheet, fields).withColumns(
        {name: layout[name].read(name) for name in fields}
    )


def rename_fields_to_headers(records: DataFrame, sheet: str) -> DataFrame:
    """Rename fields to their sanitized headers, which are the names the sheet owners know."""
    headers = {name: field.header for name, field in SHEET_LAYOUTS[sheet].items()}
    return sanitize_column_names(
        records.toDF(*(headers.get(name, name) for name in records.columns))
    )


def explode_sheet_cells(sheet_rows: DataFrame) -> DataFrame:
    """Explode all sheets into one row per non-null cell below the header, with its `position` and `column_name`.

    A column without a header gets a default name such as `Column7`. A name that duplicates an earlier one
    (case-insensitively) is suffixed with its position.
    """
    names = transform(
        "cells",
        lambda header, index: coalesce(
            sanitize_name(blank_to_null(header)), _default_column_name(index)
        ),
    )
    lowercase_names = transform(names, lambda name: lower(name))
    distinct_names = transform(
        names,
        lambda name, index: _deduplicate_column_name(name, index, lowercase_names),
    )
    data_rows = _join_header_columns(
        sheet_rows, [distinct_names.alias("names"), lowercase_names.alias("used")]
    )
    cells = data_rows.select("*", posexplode("cells").alias("index", "value")).where(
        col("value").isNotNull()
    )
    index = col("index")
    name = coalesce(
        get("names", index),
        _deduplicate_column_name(_default_column_name(index), index, col("used")),
    )
    return cells.select(
        "file_path",
        "sheet",
        "row_no",
        (index + 1).alias("position"),
        name.alias("column_name"),
        "value",
    )


def _header_position(sheet: str, field: str) -> Column:
    headers = transform("cells", lambda header: trim(header))
    return array_position(headers, SHEET_LAYOUTS[sheet][field].header).cast("int")


def _get_non_empty_rows(
    sheet_rows: DataFrame, header_exprs: Sequence[Column]
) -> DataFrame:
    return _join_header_columns(sheet_rows, header_exprs).where(
        array_max("cells").isNotNull()
    )


def _join_header_columns(
    sheet_rows: DataFrame, header_exprs: Sequence[Column]
) -> DataFrame:
    """Evaluate `header_exprs` once per header row and join the results to the data rows by file and sheet."""
    headers = sheet_rows.where(col("row_no") == 1).select(
        "file_path", "sheet", *header_exprs
    )
    return lookup_join(
        sheet_rows.where(col("row_no") > 1), headers, ["file_path", "sheet"], "inner"
    )


def _default_column_name(index: Column) -> Column:
    return concat(lit("Column"), index + 1)


def _deduplicate_column_name(
    name: Column, index: Column, lowercase_names: Column
) -> Column:
    is_duplicate = array_position(lowercase_names, lower(name)).between(1, index)
    return when(is_duplicate, concat(name, lit("_"), index + 1)).otherwise(name)
