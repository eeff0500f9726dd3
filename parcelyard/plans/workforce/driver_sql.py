"""DuckDB reference queries for testing the driver master, plate clusters and retention with the default rules."""

DRIVER_MASTER_SQL = """
    WITH records AS (
        SELECT * REPLACE (nullif(trim(patente, ' '), '') AS patente), coalesce(ref_estado = 'AC', false) AS active
        FROM personnel WHERE id_legajo NOT IN (1000000007, 1000000011) AND legajo_nro LIKE 'P%'
    ),
    kept AS (
        SELECT DISTINCT ON (legajo_nro) * FROM records
        ORDER BY legajo_nro, active DESC, patente IS NULL, id_legajo DESC,
            empresa, apellido_y_nombre, ref_estado, sucursal, descripcion, patente, fecha_ingreso
    ),
    holders AS (SELECT * FROM kept QUALIFY active OR NOT bool_or(active) OVER (PARTITION BY patente))
    SELECT legajo_nro, empresa, apellido_y_nombre, ref_estado, sucursal, descripcion, upper(patente) AS patente,
        fecha_ingreso
    FROM holders WHERE empresa IS DISTINCT FROM 'PROPIA'
"""

DRIVER_PLATE_CLUSTERS_SQL = """
    WITH RECURSIVE held AS (
        SELECT DISTINCT legajo_nro, nullif(upper(trim(patente, ' ')), '') AS plate
        FROM personnel WHERE legajo_nro IS NOT NULL
    ),
    links AS (SELECT DISTINCT a.legajo_nro AS here, b.legajo_nro AS there FROM held a JOIN held b USING (plate)),
    reached AS (
        SELECT DISTINCT legajo_nro, legajo_nro AS other FROM held
        UNION
        SELECT there, other FROM reached JOIN links ON here = legajo_nro WHERE other < there
    ),
    members AS (SELECT legajo_nro, min(other) AS cluster FROM reached GROUP BY ALL),
    sizes AS (
        SELECT cluster, count(DISTINCT legajo_nro) AS drivers, count(DISTINCT plate) AS plates
        FROM members JOIN held USING (legajo_nro) GROUP BY ALL
    )
    SELECT legajo_nro, cluster, drivers, plates FROM members JOIN sizes USING (cluster)
"""

DRIVER_RETENTION_SQL = """
    WITH trips AS (
        SELECT legajo_nro, prov_codigo, fecha_caratula, date_trunc('month', fecha_caratula) AS month FROM trip_headers
        WHERE legajo_nro LIKE 'P%' AND legajo_nro <> 'P29999999'
            AND fecha_caratula > DATE '1900-01-01' AND fecha_caratula <= DATE '2026-09-30'
    ),
    starts AS (
        SELECT DISTINCT ON (legajo_nro) legajo_nro, prov_codigo AS branch, month AS first FROM trips
        ORDER BY fecha_caratula, prov_codigo NULLS LAST
    ),
    followed AS (
        SELECT *, EXISTS (SELECT 1 FROM trips WHERE legajo_nro = s.legajo_nro AND month = later) AS drives,
            NOT EXISTS (SELECT 1 FROM trips WHERE legajo_nro = s.legajo_nro AND month >= later) AS has_left
        FROM (SELECT *, unnest(generate_series(first, DATE '2026-09-01', INTERVAL 1 MONTH)) AS later FROM starts) s
    )
    SELECT branch, strftime(first, '%Y-%m') AS cohort, strftime(later, '%Y-%m') AS month,
        date_diff('month', first, later)::INT AS months_since, count(*) AS drivers, count(*) FILTER (drives) AS active,
        count(*) FILTER (has_left) AS gone, active / drivers AS retention
    FROM followed GROUP BY branch, first, later
"""
