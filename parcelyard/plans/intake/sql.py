"""DuckDB reference queries that define the expected output of the intake jobs in tests."""

from collections.abc import Callable

from parcelyard.functions.sql import comma_number, day_text, dot_number, whole_number
from parcelyard.sources.sql import master_list_query, records

SHEET_HEADER_PROMOTION_SQL = """
    WITH widths AS (SELECT file_path, sheet, max(len(cells)) AS width FROM sheet_rows GROUP BY ALL),
    positions AS (
        SELECT file_path, sheet, cells, unnest(range(1, width + 1))::INT AS position
        FROM sheet_rows JOIN widths USING (file_path, sheet) WHERE row_no = 1
    ),
    plain AS (
        SELECT *,
            coalesce(translate(nullif(trim(cells[position], ' '), ''), '(),.', '____'), 'Column' || position) AS name
        FROM positions
    ),
    names AS (
        SELECT file_path, sheet, position,
            CASE WHEN position = min(position) OVER (PARTITION BY file_path, sheet, lower(name)) THEN name
                ELSE name || '_' || position END AS column_name
        FROM plain
    )
    SELECT file_path, sheet, row_no, position, column_name, cells[position] AS value
    FROM sheet_rows JOIN names USING (file_path, sheet) WHERE row_no > 1 AND cells[position] IS NOT NULL
"""


def _build_cell_check_sql(sheet: str, header: str, parser: Callable[[str], str]) -> str:
    return f"""
        SELECT file_path, '{sheet}' AS sheet, row_no, '{header}' AS field, value,
            coalesce(trim(value, ' '), '') = '' AS blank, {parser("value")} IS NULL AS unread
        FROM {records(sheet, value=header)}
    """


_CHECKED_CELLS = f"""
    {_build_cell_check_sql("claims", "ID DEL CASO", whole_number)}
    UNION ALL {_build_cell_check_sql("claims", "FECHA DEL CASO", day_text)}
    UNION ALL {_build_cell_check_sql("claims", "VALOR DE LA COMPRA", dot_number)}
    UNION ALL {_build_cell_check_sql("credits", "FECHA", day_text)}
    UNION ALL {_build_cell_check_sql("credits", "TOTAL A PAGAR", comma_number)}
    UNION ALL {_build_cell_check_sql("unused_requests", "Fecha", day_text)}
"""

QUARANTINED_CELLS_SQL = f"SELECT file_path, sheet, row_no, field, value FROM ({_CHECKED_CELLS}) WHERE unread AND NOT blank"

INVALID_CELL_REPORT_SQL = f"""
    SELECT file_path, sheet, field, count(*) AS records, count(*) FILTER (blank) AS missing,
        count(*) FILTER (unread AND NOT blank) AS unreadable,
        min(row_no) FILTER (unread AND NOT blank) AS first_bad_row
    FROM ({_CHECKED_CELLS}) GROUP BY ALL
"""

LOOKUP_DIMENSIONS_SQL = f"""
    SELECT DISTINCT * FROM (
        SELECT 'holiday' AS dimension, strftime(fecha, '%Y-%m-%d') AS code, NULL::VARCHAR AS label
        FROM {master_list_query("holiday")} WHERE year(fecha) > 2024
        UNION ALL SELECT 'city', id_ciudad::VARCHAR, prov_codigo FROM {master_list_query("city")}
        UNION ALL SELECT 'service_center', svc, prov_codigo FROM {master_list_query("service_center")}
        UNION ALL SELECT 'service', id_servicio::VARCHAR, nombre FROM {master_list_query("service")}
        UNION ALL SELECT 'sla_target', id_servicio || ' - ' || cp, sla::VARCHAR FROM {master_list_query("sla_target")}
        UNION ALL SELECT 'vehicle_type', cod_tipo_vehiculo, tipo_vehiculo FROM fleet_documents
    ) WHERE code IS NOT NULL
"""

MASTER_LIST_GAPS_SQL = """
    WITH uses AS (
        SELECT 'branch' AS list_name, prov_codigo AS value, 'scan_events' AS table_name FROM scan_events
        UNION ALL SELECT 'branch', sucursal, 'shipments' FROM shipments
        UNION ALL SELECT unnest(['shipper', 'shipper_service']), id_shipper::VARCHAR, 'shipments' FROM shipments
        UNION ALL SELECT 'city', id_ciudad_destino::VARCHAR, 'shipments' FROM shipments
        UNION ALL SELECT 'sla_target', cp, 'shipments' FROM shipments
        UNION ALL SELECT 'shipper', id_shipper::VARCHAR, 'parcel_lines' FROM parcel_lines
        UNION ALL SELECT 'service_center', service_center, 'route_reports' FROM route_reports
        UNION ALL SELECT 'service_center', subca, 'dispatch_reports' FROM dispatch_reports
    ),
    known AS (
        SELECT list_name,
            CASE list_name WHEN 'branch' THEN prov_codigo WHEN 'city' THEN id_ciudad::VARCHAR WHEN 'sla_target' THEN cp
                WHEN 'service_center' THEN svc ELSE id_shipper::VARCHAR END AS value
        FROM master_lists
    )
    SELECT *, count(*) AS row_count FROM uses ANTI JOIN known USING (list_name, value)
    WHERE value IS NOT NULL GROUP BY ALL
"""
