"""DuckDB reference queries for testing the SLA jobs with the default rules and run date."""

from parcelyard.functions.sql import trim_whitespace
from parcelyard.sources.sql import master_list_query

SLA_SHIPMENTS_SQL = f"""
    SELECT id_informes_test, v.id_servicio, s.id_shipper, cli_codigo, gui_numero, s.cp, fecha_ge, fecha_pi,
        dld_chk_codigo, dld_chk_fecha,
        (SELECT min(sla) FROM {master_list_query("sla_target")} t WHERE t.id_servicio = v.id_servicio AND t.cp = s.cp) AS sla
    FROM shipments s
    JOIN (SELECT DISTINCT id_shipper, id_servicio FROM {master_list_query("shipper_service")}) v USING (id_shipper)
    WHERE linea = 'PAQUETERIA' AND fecha_ge >= DATE '2026-06-22' AND v.id_servicio IS NOT NULL
        AND (v.id_servicio IN (4, 5, 17) OR s.id_shipper IN (SELECT id_shipper FROM {master_list_query("member")}))
"""

SHIPMENT_MILESTONES_SQL = """
    SELECT gui_numero,
        max(day) FILTER (chk_codigo = 'RC' AND day >= DATE '2026-06-22') AS fecha_rc,
        max(day) FILTER (chk_codigo = 'AS' AND day >= DATE '2026-06-22') AS fecha_as,
        max(day) FILTER (chk_codigo = 'DV' AND day >= DATE '2026-06-22') AS fecha_dv,
        min(day) FILTER (chk_codigo IN ('DL', 'EI') AND day >= DATE '2026-04-03') AS fecha_dl
    FROM (SELECT *, chk_fecha::DATE AS day FROM scan_events) WHERE gui_numero IS NOT NULL
    GROUP BY gui_numero HAVING coalesce(fecha_rc, fecha_as, fecha_dv, fecha_dl) IS NOT NULL
"""

SHIPMENT_CALENDAR_SQL = f"""
    WITH days AS (
        SELECT unnest(generate_series(min(fecha_ge), max(fecha_ge), INTERVAL 1 DAY))::DATE AS fecha
        FROM ({SLA_SHIPMENTS_SQL})
    ),
    marked AS (
        SELECT fecha, (
            isodow(fecha) <= 5 AND NOT EXISTS (SELECT 1 FROM {master_list_query("holiday")} h WHERE h.fecha = days.fecha)
        )::INT AS is_business
        FROM days
    )
    SELECT *, sum(is_business) OVER (ORDER BY fecha)::INT AS business_index FROM marked
"""

SLA_BUSINESS_DAYS_SQL = f"""
    WITH calendar AS (SELECT fecha, business_index AS n FROM ({SHIPMENT_CALENDAR_SQL}))
    SELECT DISTINCT id_informes_test, fecha_pi, fecha_as, fecha_dl,
        CASE WHEN arrived.n >= picked.n THEN arrived.n - picked.n END AS pickup_to_branch,
        CASE WHEN delivered.n >= arrived.n THEN delivered.n - arrived.n END AS last_mile
    FROM ({SLA_SHIPMENTS_SQL}) LEFT JOIN ({SHIPMENT_MILESTONES_SQL}) USING (gui_numero)
    LEFT JOIN calendar picked ON picked.fecha = fecha_pi
    LEFT JOIN calendar arrived ON arrived.fecha = fecha_as
    LEFT JOIN calendar delivered ON delivered.fecha = fecha_dl
"""

SLA_COMPLIANCE_SQL = f"""
    WITH orders AS (
        SELECT DISTINCT ON (shipment_key) id_shipper::VARCHAR || coalesce('-' || cli_codigo, '') AS shipment_key, *
        FROM ({SLA_SHIPMENTS_SQL}) ORDER BY shipment_key, id_informes_test, id_servicio
    ),
    dated AS (
        SELECT *,
            CASE WHEN dld_chk_fecha IS NULL OR dld_chk_fecha = DATE '1900-01-01' OR dld_chk_codigo IN ('NT', 'ST')
                THEN fecha_dl ELSE dld_chk_fecha END AS visited
        FROM orders LEFT JOIN ({SHIPMENT_MILESTONES_SQL}) USING (gui_numero)
    )
    SELECT shipment_key, id_informes_test, id_shipper, id_servicio, fecha_ge, sla, dated.fecha_dl AS delivered,
        if(delivered < fecha_ge, 0, delivered - fecha_ge)::INT AS delivery_days,
        if(visited < fecha_ge, NULL, visited - fecha_ge)::INT AS visit_days,
        CASE WHEN sla IS NULL THEN 'CP sin SLA' WHEN delivery_days <= sla THEN 'CUMPLE SLA ENTREGA'
            ELSE 'NO CUMPLE SLA ENTREGA' END AS delivery_result,
        CASE WHEN sla IS NULL THEN 'CP sin SLA' WHEN visit_days <= sla THEN 'CUMPLE SLA 1° VISITA'
            ELSE 'NO CUMPLE SLA 1° VISITA' END AS visit_result,
        pickup_to_branch, last_mile
    FROM dated JOIN ({SLA_BUSINESS_DAYS_SQL}) USING (id_informes_test)
"""

_PAPER_FLAG_EXPR = f"if(s.id_shipper IN (SELECT id_shipper FROM {master_list_query('paper')}), 'SI', 'NO')"

SHIPPER_DIRECTORY_SQL = f"""
    SELECT id_shipper, id_shipper::VARCHAR || coalesce(' - ' || nombre, '') AS label,
        {trim_whitespace("replace(replace(upper(direccion), 'AV', ''), '.', '')")} AS address, {_PAPER_FLAG_EXPR} AS paper
    FROM {master_list_query("shipper")} s WHERE id_shipper IN (SELECT id_shipper FROM {master_list_query("member")})
"""

SHIPPER_GROUPS_SQL = f"""
    SELECT s.id_shipper, min(s.nombre) AS nombre, coalesce(min(g.grupo), 'Sin Agrupar') AS grupo, {_PAPER_FLAG_EXPR} AS paper
    FROM {master_list_query("shipper")} s LEFT JOIN {master_list_query("shipper_group")} g ON g.id_shipper = s.id_shipper
    WHERE s.id_shipper IS NOT NULL GROUP BY s.id_shipper
"""

SLA_SCORECARD_SQL = f"""
    WITH weekly AS (
        SELECT coalesce(grupo, 'Sin Agrupar') AS grupo, date_trunc('week', fecha_ge)::DATE AS week_start,
            count(*) AS shipments, count(sla) AS with_target,
            count(*) FILTER (delivery_result = 'CUMPLE SLA ENTREGA') AS on_time,
            list(delivery_days ORDER BY delivery_days) FILTER (delivery_days IS NOT NULL) AS days
        FROM ({SLA_COMPLIANCE_SQL}) LEFT JOIN ({SHIPPER_GROUPS_SQL}) USING (id_shipper) GROUP BY 1, 2
    )
    SELECT * EXCLUDE (days), on_time / nullif(with_target, 0) AS on_time_rate,
        days[(len(days) + 1) // 2] AS median_days, days[(9 * len(days) + 9) // 10] AS p90_days
    FROM weekly
"""

OPEN_PARCEL_BACKLOG_SQL = """
    WITH endings AS (
        SELECT gui_numero, min(chk_fecha::DATE) AS ended FROM scan_events
        WHERE chk_codigo IN ('DL', 'EI', 'DV') GROUP BY ALL
    ),
    parcel_days AS (
        SELECT sucursal, fecha_ge, ended, vto_sla_servicio,
            unnest(generate_series(DATE '2026-06-22', DATE '2026-09-30', INTERVAL 1 DAY))::DATE AS day
        FROM shipments LEFT JOIN endings USING (gui_numero)
        WHERE linea = 'PAQUETERIA' AND sucursal IS NOT NULL AND fecha_ge <> DATE '1900-01-01'
    )
    SELECT sucursal, day, count(*) FILTER (is_open) AS open_parcels,
        count(*) FILTER (is_open AND vto_sla_servicio < day) AS overdue_parcels
    FROM (SELECT *, fecha_ge <= day AND (ended IS NULL OR ended > day) AS is_open FROM parcel_days) GROUP BY ALL
"""
