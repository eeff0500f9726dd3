"""DuckDB reference queries for testing the attendance tables with the default rules and run date."""

from parcelyard.functions.sql import day_text, parse_fraction
from parcelyard.plans.routes.sql import CLEAN_DISPATCHES_SQL
from parcelyard.plans.workforce.driver_sql import DRIVER_MASTER_SQL
from parcelyard.sources.sql import records

MANIFEST_ATTENDANCE_SQL = f"""
    SELECT DISTINCT id_liquidacion, p.legajo_nro AS legajo, apellido_y_nombre AS driver,
        p.legajo_nro || '_' || strftime(fecha_caratula, '%Y%m%d') || '_RED_' || prov_codigo AS id,
        fecha_caratula AS fecha, prov_codigo AS branch, cant_piezas AS pieces,
        {parse_fraction("productividad")} AS productivity
    FROM trip_headers JOIN personnel p USING (id_legajo)
    WHERE fecha_caratula >= DATE '2026-08-01' AND tipo_vehiculo IS NOT NULL
        AND empresa NOT IN ('PROPIA', 'GESTION', 'EMPLEADO', 'COLABORADOR', '')
"""

DISPATCH_ATTENDANCE_SQL = f"""
    SELECT coalesce(legajo_nro, 'SIN LEGAJO') || '_' || strftime(fecha, '%Y%m%d') || '_CARRITOS_ ' || branch AS id,
        route_id, fecha, d.patente, branch, legajo_nro, apellido_y_nombre AS driver, parcels,
        parcels - round_even(visited * parcels, 0)::BIGINT AS unvisited, success
    FROM ({CLEAN_DISPATCHES_SQL}) d LEFT JOIN ({DRIVER_MASTER_SQL}) m ON m.patente = d.patente
    WHERE parcels >= 1
"""

ROUTE_DRIVER_EXPORT_SQL = f"""
    SELECT fecha::TIMESTAMP AS fecha, left(legajo_nro, 12) AS legajo_nro, left(patente, 10) AS patente,
        left(branch, 3) AS sucursal
    FROM ({DISPATCH_ATTENDANCE_SQL})
"""

_APP_TRIPS = records(
    "app_trips",
    opened="createdAt",
    branch="alias",
    driver="nombre_completo",
    legajo="legajo_nro",
)

ATTENDANCE_UNIFIED_SQL = f"""
    SELECT 'manifest' AS feed, id, fecha, branch, legajo, driver, 'RED' AS modality, pieces, productivity
    FROM ({MANIFEST_ATTENDANCE_SQL})
    UNION ALL
    SELECT 'dispatch', id, fecha, branch, coalesce(legajo_nro, 'SIN LEGAJO'), coalesce(driver, 'PATENTE: ' || patente),
        'CARRITOS', parcels, success
    FROM ({DISPATCH_ATTENDANCE_SQL})
    UNION ALL
    SELECT 'app', legajo || '_' || strftime(fecha, '%Y%m%d') || '_RED_' || branch, fecha, branch, legajo, driver,
        'RED', NULL, NULL
    FROM (SELECT *, {day_text("opened")} AS fecha FROM {_APP_TRIPS})
    WHERE fecha > DATE '2026-01-01' AND legajo LIKE 'P%'
"""

ATTENDANCE_SCORE_SQL = f"""
    SELECT DISTINCT ON (id) * EXCLUDE (feed),
        5 + CASE WHEN pieces IS NULL THEN 0 WHEN pieces >= 70 THEN 3 WHEN pieces >= 50 THEN 2 ELSE 1 END
          + CASE WHEN productivity IS NULL THEN 0 WHEN productivity >= 0.95 THEN 5 WHEN productivity >= 0.9 THEN 4
                WHEN productivity >= 0.8 THEN 3 WHEN productivity >= 0.7 THEN 2 ELSE 1 END AS points
    FROM ({ATTENDANCE_UNIFIED_SQL})
    ORDER BY id, points DESC, fecha, branch, legajo, driver, modality, pieces, productivity
"""

ATTENDANCE_RANKING_SQL = f"""
    WITH daily AS (
        SELECT strftime(fecha, '%Y-%m') AS month, branch, legajo, fecha, sum(points) AS points
        FROM ({ATTENDANCE_SCORE_SQL}) WHERE id IS NOT NULL AND legajo <> 'SIN LEGAJO' GROUP BY ALL
    ),
    numbered AS (
        SELECT *, day(fecha) - row_number() OVER (PARTITION BY month, branch, legajo ORDER BY fecha) AS run FROM daily
    ),
    runs AS (SELECT month, branch, legajo, run, count(*) AS days, sum(points) AS points FROM numbered GROUP BY ALL),
    monthly AS (
        SELECT month, branch, legajo, sum(days)::BIGINT AS days, sum(points)::BIGINT AS points, max(days) AS longest_run
        FROM runs GROUP BY ALL
    )
    SELECT *, rank() OVER (PARTITION BY month, branch ORDER BY points DESC)::INT AS place FROM monthly
"""
