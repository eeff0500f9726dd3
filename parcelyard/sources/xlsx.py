"""Stream the cells and named tables of an xlsx workbook using only the standard library. Runs on executors."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import cache
from io import BytesIO
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

_MAIN_NAMESPACE = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_RELATION_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_WORKBOOK_PART = "xl/workbook.xml"

# Built-in number format IDs that xlsx reserves for dates.
_DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|\\.')
_CELL_REFERENCE = re.compile(r"([A-Z]+)\$?([0-9]+)")
_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")


def workbook_rows(content: bytes) -> Iterator[tuple[str, int, list[str | None]]]:
    """Yield the sheet name, row number and cells of every non-empty row.

    Cells are strings, or None if missing. Numbers are returned as stored, and dates as `day/month/year HH:mm:ss`.
    """
    with ZipFile(BytesIO(content)) as package:
        workbook = _parse_workbook(package)
        resolver = _CellValueResolver(package, workbook)
        for sheet, part in _iter_sheets(package, workbook):
            row_no = 0
            for row in _iter_elements(package, part, "row"):
                row_no = int(row.get("r", row_no + 1))
                if cells := resolver.of_row(row):
                    yield sheet, row_no, cells


def workbook_tables(
    content: bytes,
) -> Iterator[tuple[str, str, list[str], int, int, int]]:
    """Yield the sheet, name, headers, first column, first data row and last data row of every named table."""
    with ZipFile(BytesIO(content)) as package:
        for sheet, part in _iter_sheets(package, _parse_workbook(package)):
            for table_part in _read_relationships(package, part, "/table").values():
                table = fromstring(package.read(table_part))
                bounds = _CELL_REFERENCE.findall(table.get("ref"))
                yield (
                    sheet,
                    table.get("displayName"),
                    [
                        _unescape(column.get("name"))
                        for column in table.iter(f"{_MAIN_NAMESPACE}tableColumn")
                    ],
                    _column_number(bounds[0][0]),
                    int(bounds[0][1]) + int(table.get("headerRowCount", 1)),
                    int(bounds[-1][1]) - int(table.get("totalsRowCount", 0)),
                )


def _parse_workbook(package: ZipFile) -> Element:
    workbook = fromstring(package.read(_WORKBOOK_PART))
    if workbook.tag != f"{_MAIN_NAMESPACE}workbook":
        raise ValueError(f"unsupported kind of workbook: {workbook.tag}")
    return workbook


def _iter_sheets(package: ZipFile, workbook: Element) -> Iterator[tuple[str, str]]:
    """Yield the name and part path of each sheet."""
    parts = _read_relationships(package, _WORKBOOK_PART)
    return (
        (sheet.get("name"), parts[sheet.get(_RELATION_ID)])
        for sheet in workbook.iter(f"{_MAIN_NAMESPACE}sheet")
    )


def _read_relationships(package: ZipFile, part: str, kind: str = "") -> dict[str, str]:
    """Map a part's relationship IDs to the paths of their target parts."""
    folder, name = posixpath.split(part)
    rels_path = f"{folder}/_rels/{name}.rels"
    relationships = (
        fromstring(package.read(rels_path)) if rels_path in package.namelist() else ()
    )
    return {
        rel.get("Id"): posixpath.normpath(
            posixpath.join("/", folder, rel.get("Target"))
        )[1:]
        for rel in relationships
        if rel.get("Type", "").endswith(kind)
    }


class _CellValueResolver:
    """Resolves cell values using the workbook's shared strings and date styles."""

    def __init__(self, package: ZipFile, workbook: Element):
        self._strings = [
            _extract_text(item)
            for item in _iter_elements(package, "xl/sharedStrings.xml", "si")
        ]
        self._date_styles = _date_styles(package)
        uses_1904_epoch = any(
            item.get("date1904") in ("1", "true")
            for item in workbook.iter(f"{_MAIN_NAMESPACE}workbookPr")
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        self._column_number = cache(_column_number)

    def of_row(self, row: Element) -> list[str | None]:
        """Return the row's cell values up to the last non-null one."""
        cells: list[str | None] = []
        column = 0
        for cell in row:
            address = cell.get("r")
            column = (
                self._column_number(address.rstrip("0123456789"))
                if address
                else column + 1
            )
            if (value := self._of_cell(cell)) is not None:
                cells += [None] * (column - 1 - len(cells))
                cells.append(value)
        return cells

    def _of_cell(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            inline = cell.find(f"{_MAIN_NAMESPACE}is")
            return None if inline is None else _extract_text(inline)
        raw_value = cell.findtext(f"{_MAIN_NAMESPACE}v")
        if not raw_value:
            return raw_value if cell_type == "str" else None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return "TRUE" if raw_value == "1" else "FALSE"
        if cell_type == "n" and cell.get("s") in self._date_styles:
            try:
                return f"{self._day_zero + timedelta(seconds=round(float(raw_value) * 86_400)):%d/%m/%Y %H:%M:%S}"
            except OverflowError:
                return raw_value
        return raw_value


def _iter_elements(package: ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream elements with the given tag from a part, if it exists, clearing each after use to free memory."""
    if part in package.namelist():
        with package.open(part) as stream:
            for _, element in iterparse(stream):
                if element.tag == _MAIN_NAMESPACE + tag:
                    yield element
                    element.clear()


def _extract_text(element: Element) -> str:
    text = element.findtext(f"{_MAIN_NAMESPACE}t")
    if text is None:
        text = "".join(
            run.findtext(f"{_MAIN_NAMESPACE}t", "")
            for run in element.findall(f"{_MAIN_NAMESPACE}r")
        )
    return _unescape(text)


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _date_styles(package: ZipFile) -> set[str]:
    """Return the indices of the cell styles that format numbers as dates."""
    date_format_ids = _DATE_FORMAT_IDS | {
        item.get("numFmtId")
        for item in _iter_elements(package, "xl/styles.xml", "numFmt")
        if re.search(
            "[dy]", _FORMAT_LITERALS.sub("", item.get("formatCode", "")).lower()
        )
    }
    return {
        str(index)
        for styles in _iter_elements(package, "xl/styles.xml", "cellXfs")
        for index, style in enumerate(styles)
        if style.get("numFmtId") in date_format_ids
    }


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
