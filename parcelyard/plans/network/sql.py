"""DuckDB reference queries for testing the network jobs with the default rules and run date."""

from parcelyard.functions.sql import (
    comma_number,
    day_text,
    seconds_between,
    whole_number,
)
from parcelyard.sources.sql import master_list_query, records

VALID_MEASUREMENTS_SQL = """
    SELECT * FROM parcel_measurements
    WHERE aud_fecha_proc IS NOT NULL AND (feed <> 'sorter' OR id_shipper NOT IN (7003, 7004))
"""

PARCEL_DIMENSIONS_SQL = f"""
    SELECT DISTINCT ON (codigo, sucursal) codigo, ciu_codigo AS sucursal, aud_fecha_proc, id_shipper,
        trim(equipo, ' ') AS equipo, peso_final_cubi AS total_peso, aforado AS peso_volumetrico_total,
        alto_cu AS altura_total, largo_cu AS largo_total, ancho_cu AS ancho_total
    FROM ({VALID_MEASUREMENTS_SQL}) WHERE aud_fecha_proc >= TIMESTAMP '2025-09-30'
    ORDER BY 1, 2, 3 DESC, 4, 5, 6, 7, 8, 9, 10
"""

_TRIP_COLUMNS = {
    "estado": "Estado",
    "operacion": "Operacion",
    "nro_viaje": "Nro_Viaje",
    "left_at": "Fecha_Salida_Viaje",
}

LINEHAUL_TRIPS_SQL = f"""
    WITH loads AS (
        SELECT * FROM {records("consignments", **_TRIP_COLUMNS, client="CLIENTE")} WHERE client = 'Troncales Propios'
    )
    SELECT file_path, row_no, estado, operacion, nro_viaje, {day_text("left_at")} AS departure,
        {comma_number("pay")} AS a_pagar, {whole_number("distance")} AS km
    FROM {records("linehaul", **_TRIP_COLUMNS, pay="A_Pagar", distance="Km")}
    SEMI JOIN loads USING (estado, operacion, nro_viaje, left_at)
    WHERE departure >= DATE '2025-09-30'
"""

VOLUME_BY_DUE_DATE_SQL = f"""
    SELECT id_informes_test, 'Paquetería' AS line, id_shipper, cp, sucursal AS branch, vto_sla_servicio AS due,
        if(peso_tomado = 0, 1, peso_tomado) AS weight
    FROM shipments WHERE linea = 'PAQUETERIA' AND fecha_ge <> DATE '1900-01-01'
    UNION ALL
    SELECT id_informes_test, 'Postal', id_shipper, cp,
        (SELECT min(prov_codigo) FROM {master_list_query("city")} WHERE id_ciudad = id_ciudad_destino), vto_sla_servicio, 1
    FROM shipments WHERE linea = 'POSTAL' AND aud_fecha_proc >= DATE '2025-12-01'
"""

SORTED_SCAN_EXPORT_SQL = """
    SELECT id_movimiento,
        row_number() OVER (ORDER BY prov_codigo NULLS LAST, chk_fecha DESC NULLS LAST, id_movimiento) - 1 AS position,
        prov_codigo, chk_fecha, gui_numero, chk_codigo
    FROM (SELECT DISTINCT * FROM scan_events)
"""

BRANCH_TRANSIT_PATHS_SQL = f"""
    WITH RECURSIVE hops AS (
        SELECT prov_codigo AS origin, lead(prov_codigo) OVER journey AS destination,
            {seconds_between("chk_fecha", "lead(chk_fecha) OVER journey")} AS seconds
        FROM (SELECT DISTINCT * FROM scan_events)
        WHERE gui_numero IS NOT NULL AND chk_fecha IS NOT NULL AND prov_codigo IS NOT NULL
        WINDOW journey AS (PARTITION BY gui_numero ORDER BY chk_fecha, id_movimiento)
    ),
    direct AS MATERIALIZED (
        SELECT origin, destination, list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS seconds, 1 AS links
        FROM hops WHERE origin <> destination GROUP BY origin, destination HAVING count(*) >= 3
    ),
    relaxed AS (
        SELECT 1 AS step, * FROM direct
        UNION ALL
        SELECT step + 1, p.origin, d.destination, min(p.seconds + d.seconds),
            arg_min(p.links + d.links, (p.seconds + d.seconds, p.links + d.links))
        FROM relaxed p
        JOIN (SELECT * FROM direct UNION SELECT destination, destination, 0, 0 FROM direct) d
            ON d.origin = p.destination
        WHERE p.origin <> d.destination AND step < (SELECT count(DISTINCT origin) FROM direct)
        GROUP BY step, p.origin, d.destination
    )
    SELECT origin, destination, seconds, links FROM relaxed QUALIFY step = max(step) OVER ()
"""

FIRST_ATTEMPT_SUCCESS_SQL = """
    WITH firsts AS (
        SELECT DISTINCT ON (gui_numero) * FROM scan_events
        WHERE gui_numero IS NOT NULL AND chk_fecha IS NOT NULL AND chk_codigo IN ('DL', 'EI', 'CA', 'NT', 'ST')
        ORDER BY gui_numero, chk_fecha, id_movimiento
    )
    SELECT prov_codigo, date_trunc('week', chk_fecha)::DATE AS week_start, count(*) AS waybills,
        count(*) FILTER (chk_codigo IN ('DL', 'EI')) AS delivered, count(*) FILTER (chk_codigo = 'CA') AS absent,
        count(*) FILTER (chk_codigo IN ('NT', 'ST')) AS not_visited, delivered / waybills AS success_rate
    FROM firsts GROUP BY 1, 2
"""

TOP_SHIPPER_POSTCODES_SQL = """
    SELECT id_shipper, codigo_postal, count(*) AS lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
    FROM parcel_lines WHERE id_shipper IS NOT NULL AND codigo_postal IS NOT NULL
    GROUP BY id_shipper, codigo_postal QUALIFY 2000 * lines >= total_lines
"""

# Exact baselines for checking the accuracy of the two approximate jobs.
EXACT_WEEKLY_WAYBILLS_SQL = """
    SELECT date_trunc('week', chk_fecha)::DATE AS week_start, prov_codigo,
        count(*) AS scans, count(DISTINCT gui_numero) AS waybills
    FROM scan_events WHERE gui_numero IS NOT NULL AND prov_codigo IS NOT NULL AND chk_fecha IS NOT NULL
    GROUP BY GROUPING SETS ((week_start, prov_codigo), (week_start))
"""

SORTED_DELIVERY_TIMES_SQL = f"""
    WITH pickups AS (
        SELECT gui_numero, min(chk_fecha) AS picked_up FROM scan_events WHERE chk_codigo = 'PI' GROUP BY ALL
    ),
    deliveries AS (
        SELECT DISTINCT ON (gui_numero) * FROM scan_events WHERE chk_codigo IN ('DL', 'EI')
        ORDER BY gui_numero, chk_fecha NULLS LAST, id_movimiento
    )
    SELECT prov_codigo, strftime(chk_fecha, '%Y-%m') AS month,
        list_sort(list({seconds_between("picked_up", "chk_fecha")})) AS times
    FROM pickups JOIN deliveries USING (gui_numero) WHERE chk_fecha >= picked_up GROUP BY ALL
"""
