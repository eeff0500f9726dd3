"""Tests for workbook ingestion, header promotion and cell validation."""

from zipfile import ZipFile

import pytest

from parcelyard.plans.branches.jobs import vehicle_needs
from parcelyard.plans.claims.jobs import claims_current_status
from parcelyard.plans.intake import jobs
from parcelyard.plans.intake.sql import QUARANTINED_CELLS_SQL
from parcelyard.sources.extracts import ExtractReader
from parcelyard.sources.workbooks import (
    MissingNamedTableError,
    scan_named_tables,
    scan_workbooks,
)
from tests.helpers import assert_matches_sql, rows_of, sheet

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def write_workbook(path, sheets, **extra_parts):
    """Write a workbook from each sheet's row XML and any extra XML parts."""
    path.parent.mkdir(parents=True, exist_ok=True)
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    rels_xml = "".join(
        f'<Relationship Id="r{i}" Target="{"/xl/" * i}worksheets/{i}.xml"/>'
        for i in range(len(sheets))
    )
    with ZipFile(path, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {MAIN_XMLNS} {RELATIONSHIPS_XMLNS}><sheets>{sheets_xml}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        for i, rows_xml in enumerate(sheets.values()):
            archive.writestr(
                f"xl/worksheets/{i}.xml",
                f"<worksheet {MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
        for name, xml in extra_parts.items():
            archive.writestr(f"xl/{name}.xml", f"<part {MAIN_XMLNS}>{xml}</part>")


def build_rows_xml(start_row, *rows):
    """Build the XML for consecutive rows, each given as a comma-separated string."""
    format_cell = '<c t="inlineStr"><is><t>{}</t></is></c>'.format
    return "".join(
        f'<row r="{i}">{"".join(map(format_cell, row.split(",")))}</row>'
        for i, row in enumerate(rows, start_row)
    )


def write_named_tables_workbook(path):
    """Write a workbook with a named table at C4 that has a totals row, an adjacent table, and unrelated text around them."""
    rows = [
        "x,x,title,x,x,x",
        "x,x,SUCURSALES,SEMANA,SUCURSALES,x",
        "x,x,BRU,5,DUN,x",
        "x,x,CEI,6,x,x",
        "x,x,Total,11",
    ]
    write_workbook(path, {"needs": build_rows_xml(3, *rows)})
    tables = [
        ('ref="C4:D7" totalsRowCount="1"', ["SUCURSALES", "SEMANA"]),
        ('ref="E4:E5"', ["SUCURSALES"]),
    ]
    with ZipFile(path, "a") as archive:
        rels_xml = "".join(
            f'<Relationship Id="t{i}" Type="x/table" Target="../tables/{i}.xml"/>'
            for i in (1, 2)
        )
        archive.writestr(
            "xl/worksheets/_rels/0.xml.rels",
            f"<Relationships>{rels_xml}</Relationships>",
        )
        for i, (table_attrs, headers) in enumerate(tables, 1):
            columns_xml = "".join(
                f'<tableColumn name="{header}"/>' for header in headers
            )
            archive.writestr(
                f"xl/tables/{i}.xml",
                f'<table {MAIN_XMLNS} displayName="Tabla{i}" {table_attrs}>{columns_xml}</table>',
            )


def test_all_cell_types_are_read_as_strings(spark, tmp_path):
    rows_xml = """
        <row r="2"><c r="B2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c><c r="D2" t="s"><v>2</v></c><c r="E2"/></row>
        <row><c><v>1.5</v></c><c t="b"><v>1</v></c><c t="e"><v>#DIV/0!</v></c><c t="str"><f>A1</f><v>x</v></c></row>
        <row><c s="1"><v>46295</v></c><c s="2"><v>46295.75</v></c><c s="3"><v>46295</v></c></row>
        <row r="7"><c r="A7" s="1"/></row>
        <row r="9"><c r="AB9" t="inlineStr"><is><t>a_x000D_\nb_x005F_x0041_ &amp; "c"</t></is></c></row>
    """
    shared_strings_xml = '<si><t xml:space="preserve"> año </t></si><si><r><t>ri</t></r><r><t>ch</t></r></si><si><t/></si>'
    styles_xml = """
        <numFmts>
            <numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/>
            <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/>
        </numFmts>
        <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
    """
    write_workbook(
        tmp_path / "a.xlsx",
        {"one": rows_xml},
        sharedStrings=shared_strings_xml,
        styles=styles_xml,
    )
    assert rows_of(scan_workbooks(spark, tmp_path), "row_no", "cells") == [
        (2, [None, " año ", "rich", ""]),
        (3, ["1.5", "TRUE", "#DIV/0!", "x"]),
        (4, ["30/09/2026 00:00:00", "30/09/2026 18:00:00", "46295"]),
        (9, [*[None] * 27, 'a\r\nb_x0041_ & "c"']),
    ]


def test_ingests_all_sheets_from_workbooks_matching_extension(
    spark, tmp_path, warehouse
):
    exports_dir = tmp_path / "exports"
    row_xml = "<row><c><v>1</v></c></row>"
    for name in ["a.xlsx", "oficina 1/año=2026/b.xslx", "c.xlsx.bak", "d.XLSX"]:
        write_workbook(exports_dir / name, {"one": row_xml, "two": row_xml})
    assert rows_of(
        jobs.land_workbooks(spark, exports_dir, warehouse.folder), "file_path", "sheet"
    ) == [
        (f"file:{exports_dir}/{name}", sheet_name)
        for name in ("a.xlsx", "oficina 1/año=2026/b.xslx")
        for sheet_name in ("one", "two")
    ]


def test_scan_includes_underscore_and_dot_prefixed_paths(spark, tmp_path):
    exports_dir = tmp_path / "año 100%"
    names = [".c.xlsx", "_2026/d.xlsx", "_b.xlsx", "a.xlsx"]
    for name in names:
        write_workbook(exports_dir / name, {"one": build_rows_xml(1, name)})
    assert rows_of(scan_workbooks(spark, exports_dir), "file_path", "cells") == [
        (f"file:{exports_dir}/{n}", [n]) for n in names
    ]


def test_named_tables_are_extracted_by_cell_range(spark, tmp_path):
    write_named_tables_workbook(tmp_path / "_needs.xlsx")
    table1_rows = [
        ("Tabla1", 1, ["SUCURSALES", "SEMANA"]),
        ("Tabla1", 2, ["BRU", "5"]),
        ("Tabla1", 3, ["CEI", "6"]),
    ]
    table2_rows = [("Tabla2", 1, ["SUCURSALES"]), ("Tabla2", 2, ["DUN"])]
    assert (
        rows_of(scan_named_tables(spark, tmp_path), "table_name", "row_no", "cells")
        == table1_rows + table2_rows
    )
    assert (
        rows_of(
            scan_named_tables(spark, tmp_path, "Tabla2"),
            "table_name",
            "row_no",
            "cells",
        )
        == table2_rows
    )
    with pytest.raises(MissingNamedTableError, match="Tabla3"):
        scan_named_tables(spark, tmp_path, "Tabla3")


def test_jobs_run_on_landed_sheets_and_named_tables(spark, tmp_path, warehouse, empty):
    exports_dir = tmp_path / "exports"
    sources = [warehouse.folder, empty]
    write_named_tables_workbook(exports_dir / "needs.xlsx")
    claims_xml = build_rows_xml(1, "ID DEL CASO,ESTADO", "7,Anulado", "7,Con penalidad")
    write_workbook(exports_dir / "claims.xlsx", {"claims": claims_xml})

    for landing_job in (jobs.land_workbooks, jobs.land_named_tables):
        landing_job(spark, exports_dir, warehouse.folder)
        status_df = claims_current_status(spark, sources, warehouse.folder)
        assert rows_of(status_df, "case_id", "status") == [("7", "Anulado")]
    needs_df = vehicle_needs(spark, warehouse.folder, warehouse.folder)
    assert rows_of(needs_df, "branch", "week") == [
        ("BRU", 5),
        ("CEI", 6),
        ("DUN", None),
    ]


def test_corrupt_workbook_error_includes_file_name(spark, tmp_path):
    # The corrupt content is synthetic test data.
    (tmp_path / "broken.xlsx").write_text("not a workbook")
    with pytest.raises(Exception, match="cannot read the workbook .*broken.xlsx"):
        scan_workbooks(spark, tmp_path).collect()


def test_headers_are_resolved_per_file(spark, extracts):
    rows = [
        *sheet(
            "needs",
            [" SEMANA ", None, "SUCURSALES", "SEMANA"],
            ["5", "?", "BRU", "9"],
            [None],
            [],
            ["x"],
            path="a",
        ),
        *sheet("needs", ["SUCURSALES", "semana"], ["CEI", "6"], [""], path="b"),
        *sheet("needs", ["SUCURSALES"], ["lost with its header"], path="c")[1:],
    ]
    needs_df = ExtractReader(spark, extracts(sheet_rows=rows)).sheet(
        "needs", "branch", "week"
    )
    assert rows_of(needs_df) == [
        ("a", 2, "BRU", 5),
        ("a", 5, None, None),
        ("b", 2, "CEI", None),
        ("b", 3, "", None),
    ]


def test_promoted_column_names_are_sanitized_and_unique(spark, extracts):
    headers = ["ENTITY ID (shipment, route etc)", " Año ", "AÑO", " ", "column6"]
    source = extracts(
        sheet_rows=sheet("any", headers, ["1", "2", "3", "4", "5", "6", None, "8"])
    )
    assert rows_of(
        jobs.promote_sheet_headers(spark, source), "value", "column_name"
    ) == [
        ("1", "ENTITY ID _shipment_ route etc_"),
        ("2", "Año"),
        ("3", "AÑO_3"),
        ("4", "Column4"),
        ("5", "column6"),
        ("6", "Column6_6"),
        ("8", "Column8"),
    ]


def test_invalid_cells_are_quarantined(spark, messy, warehouse):
    jobs.quarantine_invalid_cells(spark, messy, warehouse.folder)
    assert_matches_sql(
        warehouse.read("bronze.quarantined_cells"), messy, QUARANTINED_CELLS_SQL
    )
