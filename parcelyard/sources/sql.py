"""DuckDB subqueries for sheets and master lists, used by the `sql` modules to build their statements."""


def records(sheet: str, **headers: str) -> str:
    """Build a subquery for a sheet's records, with one string column per given header."""
    fields = ", ".join(
        f"r.cells[list_position([trim(cell, ' ') FOR cell IN h.cells], '{header}')] AS \"{name}\""
        for name, header in headers.items()
    )
    return f"""(
        SELECT r.file_path, r.row_no, {fields}
        FROM sheet_rows r JOIN sheet_rows h ON h.file_path = r.file_path AND h.sheet = r.sheet AND h.row_no = 1
        WHERE r.sheet = '{sheet}' AND r.row_no > 1 AND list_count(r.cells) > 0
    )"""


def master_list_query(list_name: str) -> str:
    """Build a subquery for the rows of one master list."""
    return f"(SELECT * FROM master_lists WHERE list_name = '{list_name}')"
