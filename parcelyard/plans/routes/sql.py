"""DuckDB reference queries for the route jobs under the default rules. Tests compare job output against them."""

from parcelyard.functions.sql import (
    comma_number,
    day_text,
    dot_number,
    half_month_label,
    trim_whitespace,
    whole_number,
)
from parcelyard.plans.workforce.driver_sql import DRIVER_MASTER_SQL
from parcelyard.sources.sql import master_list_query, records

CLEAN_DISPATCHES_SQL = f"""
    SELECT route_id, d.fecha, replace(patente, 'SDD-', '') AS patente, subca,
        (SELECT min(prov_codigo) FROM {master_list_query("service_center")} WHERE svc = subca) AS branch,
        {whole_number("q_shp")} AS parcels, {dot_number("delivery_success")} AS success,
        {dot_number("pct_visitados")} AS visited
    FROM dispatch_reports d WHERE d.fecha > DATE '2026-01-01' AND q_shp IS DISTINCT FROM 'Fiorino'
"""

_BRACKETED_TEXT_EXPR = "CASE WHEN contains(ta, '(') THEN split_part(substr(ta, instr(ta, '(') + 1), ')', 1) END"
_PRICE_COLUMNS = ("corta", "larga", "moto", "auto", "chasis_8", "chasis_10")

CLEAN_RATE_CARD_SQL = f"""
    SELECT left({trim_whitespace("ta")}, 3) AS branch, nullif({trim_whitespace(_BRACKETED_TEXT_EXPR)}, '') AS shift,
        coalesce(zona, 0) AS zone, desde, hasta, {", ".join(f"{comma_number(price)} AS {price}" for price in _PRICE_COLUMNS)}
    FROM {master_list_query("rate_card")}
"""

HOME_BRANCHES_SQL = f"""
    SELECT patente, branch, count(DISTINCT fecha) AS days FROM ({CLEAN_DISPATCHES_SQL})
    WHERE parcels >= 1 AND patente IS NOT NULL GROUP BY patente, branch
    QUALIFY row_number() OVER (PARTITION BY patente ORDER BY days DESC, branch NULLS LAST) = 1
"""

ROUTE_DISPATCH_RECONCILIATION_SQL = f"""
    WITH mentions AS (
        SELECT 'report' AS system, id_ruta, fecha, replace(patente, 'SDD-', '') AS plate, despachados AS parcels,
            '' AS written
        FROM route_reports
        UNION ALL
        SELECT 'dispatch', route_id, fecha, replace(patente, 'SDD-', ''), {whole_number("q_shp")}, trim(q_shp, ' ')
        FROM dispatch_reports
    )
    SELECT id_ruta, min(fecha) AS first_day,
        count(*) FILTER (system = 'report') AS reports, count(*) FILTER (system = 'dispatch') AS dispatches,
        CASE WHEN dispatches = 0 THEN 'NO DISPATCH' WHEN reports = 0 THEN 'NO REPORT'
            WHEN count(*) FILTER (fecha IS NULL OR (parcels IS NULL AND written <> '')) > 0 THEN 'UNREADABLE'
            WHEN count(DISTINCT fecha) > 1 THEN 'DAY' WHEN count(DISTINCT plate) > 1 THEN 'PLATE'
            WHEN count(DISTINCT parcels) > 1 THEN 'PARCELS' ELSE 'OK' END AS finding
    FROM mentions WHERE id_ruta IS NOT NULL GROUP BY id_ruta
"""

ENRICHED_ROUTES_SQL = f"""
    WITH dispatches AS ({CLEAN_DISPATCHES_SQL}),
    holders AS (SELECT * FROM ({DRIVER_MASTER_SQL}) QUALIFY legajo_nro = min(legajo_nro) OVER (PARTITION BY patente)),
    reports AS (
        SELECT * REPLACE (replace(patente, 'SDD-', '') AS patente) FROM route_reports
        WHERE fecha > DATE '2026-01-01' AND despachados IS DISTINCT FROM 0
    )
    SELECT id_ruta, fecha, nombre_transportista, r.patente, despachados, entregados, no_visitado,
        coalesce(
            (SELECT min(d.branch) FROM dispatches d WHERE parcels >= 1 AND d.fecha = r.fecha AND d.patente = r.patente),
            home.branch
        ) AS branch,
        CASE WHEN km <= 50 THEN 1 WHEN km <= 100 THEN 2 WHEN km <= 150 THEN 3 WHEN km <= 200 THEN 4
            WHEN km <= 250 THEN 5 WHEN km > 250 THEN 6 END AS zone,
        coalesce(left(turno_despacho, 2), 'AM') AS shift, coalesce(ambulancia, 'NORMAL') AS route_class,
        legajo_nro, empresa, {trim_whitespace("descripcion")} AS vehicle
    FROM reports r
    LEFT JOIN ({HOME_BRANCHES_SQL}) home ON home.patente = r.patente
    LEFT JOIN holders ON holders.patente = r.patente
"""

_RATE_IN_EFFECT_CONDITION = "c.branch = r.branch AND c.desde <= r.fecha AND (c.hasta IS NULL OR c.hasta >= r.fecha)"
_RATE_MATCH_CONDITION = f"{_RATE_IN_EFFECT_CONDITION} AND (c.zone = r.applied_zone OR c.zone = 0) AND (c.shift IS NULL OR c.shift = r.shift)"

_ZONED_ROUTES = f"""
    WITH card AS ({CLEAN_RATE_CARD_SQL}),
    capped AS (
        SELECT *, (SELECT max(c.zone) FROM card c WHERE {_RATE_IN_EFFECT_CONDITION} AND c.zone > 0) AS cap FROM ({ENRICHED_ROUTES_SQL}) r
    ),
    zoned AS (SELECT *, CASE WHEN zone > cap THEN cap ELSE zone END::INT AS applied_zone FROM capped)
"""

_RATE_MATCHES = f"""
    {_ZONED_ROUTES}
    SELECT r.*, c.zone AS card_zone, desde,
        coalesce(
            CASE vehicle WHEN 'MOTO' THEN moto WHEN 'AUTO' THEN auto WHEN 'CAMIONETA GRANDE' THEN larga
                WHEN 'CHASIS 6/8 PALLETS' THEN chasis_8 WHEN 'IDEM CHASIS CON PALA' THEN chasis_8
                WHEN 'CHASIS 10/12 PALLETS' THEN chasis_10 END,
            corta
        ) AS rate
    FROM zoned r JOIN card c ON {_RATE_MATCH_CONDITION}
"""

ROUTE_RATE_MATCH_SQL = f"""
    SELECT id_ruta, fecha, patente, branch, shift, zone, applied_zone, card_zone, desde, rate FROM ({_RATE_MATCHES})
"""

ROUTES_WITHOUT_RATE_SQL = f"""
    {_ZONED_ROUTES}
    SELECT id_ruta, fecha, patente, branch, zone, shift,
        CASE WHEN branch IS NULL THEN 'NO BRANCH'
            WHEN NOT EXISTS (SELECT 1 FROM card c WHERE c.branch = r.branch) THEN 'NO CARD'
            WHEN NOT EXISTS (SELECT 1 FROM card c WHERE {_RATE_IN_EFFECT_CONDITION}) THEN 'NO PERIOD'
            ELSE 'NO ZONE OR SHIFT' END AS reason
    FROM zoned r WHERE NOT EXISTS (SELECT 1 FROM card c WHERE {_RATE_MATCH_CONDITION})
"""

ROUTE_SETTLEMENT_SQL = f"""
    WITH judged AS (
        SELECT *,
            CASE WHEN route_class = 'AMBULANCIA' THEN if(fecha >= DATE '2026-07-01', 'AMBULANCIA', 'NO')
                WHEN no_visitado > 10 THEN 'NO' ELSE 'SI' END AS status
        FROM ({_RATE_MATCHES})
    )
    SELECT DISTINCT ON (id_ruta, nombre_transportista, entregados)
        id_ruta, nombre_transportista, entregados, fecha, patente, branch, zone, legajo_nro, empresa, status,
        round_even(no_visitado * despachados / 100, 0)::BIGINT AS unvisited,
        CASE status WHEN 'NO' THEN 0 WHEN 'SI' THEN rate
            ELSE CASE WHEN no_visitado <= 10 THEN rate WHEN no_visitado <= 20 THEN rate * 0.5
                WHEN no_visitado > 20 THEN 0 END
        END * if(empresa = 'EMPLEADO', 0.53, 1) AS amount
    FROM judged
    ORDER BY id_ruta, nombre_transportista, entregados, desde DESC,
        fecha, patente, branch, zone, legajo_nro, empresa, status, unvisited, amount
"""

_REQUEST_RECORDS = records(
    "unused_requests", id="id", day="Fecha", patente="Patente", unit="Tipo de unidad"
)

_REQUESTS = f"""
    SELECT DISTINCT ON (id) {day_text("day")} AS fecha, patente, unit FROM {_REQUEST_RECORDS}
    ORDER BY id, file_path, row_no
"""

UNUSED_VEHICLE_PAY_SQL = f"""
    WITH requests AS ({_REQUESTS}),
    plates AS (
        SELECT patente, branch, min(legajo_nro) AS legajo_nro FROM ({ROUTE_SETTLEMENT_SQL})
        WHERE branch IS NOT NULL GROUP BY ALL
    ),
    pairs AS (
        SELECT r.*, c.zone, desde, corta, bool_or(c.zone > 0) OVER (PARTITION BY r.branch)::INT AS target
        FROM (SELECT * FROM requests JOIN plates USING (patente)) r JOIN ({CLEAN_RATE_CARD_SQL}) c ON {_RATE_IN_EFFECT_CONDITION}
    )
    SELECT DISTINCT ON (fecha, patente, branch) fecha, patente, branch, legajo_nro,
        (SELECT min(lower(q.unit)) FROM requests q WHERE q.fecha = p.fecha AND q.patente = p.patente) AS unit_type,
        strftime(fecha, '%Y%m') AS year_month, corta * 0.4 AS amount
    FROM pairs p WHERE zone = target ORDER BY fecha, patente, branch, desde DESC, corta NULLS LAST
"""

_CREDIT_RECORDS = records(
    "credits",
    period="PERIODO",
    entity="ENTITY ID (shipment, route etc)",
    concept="CONCEPTO BILLING",
    vehicle="VEHICULO",
    branch="Sucursal",
    svc="SVC",
    payable="TOTAL A PAGAR",
)

UNUSED_VEHICLE_CREDITS_SQL = f"""
    SELECT file_path, row_no, period[1:4] AS year, period[5:6] AS month, period[1:4] || period[5:6] AS year_month,
        branch, svc, vehicle, {whole_number("entity")} AS units, {comma_number("payable")} AS amount
    FROM {_CREDIT_RECORDS} WHERE concept = 'unused_vehicles (+)'
"""

UNUSED_VEHICLE_BALANCE_SQL = f"""
    WITH pay AS (
        SELECT year_month, branch, count(*) AS n, sum(amount) AS money FROM ({UNUSED_VEHICLE_PAY_SQL}) GROUP BY ALL
    ),
    credit AS (
        SELECT year_month, branch, sum(units) AS n, sum(amount) AS money FROM ({UNUSED_VEHICLE_CREDITS_SQL}) GROUP BY ALL
    )
    SELECT coalesce(p.year_month, c.year_month) AS year_month, coalesce(p.branch, c.branch) AS branch,
        coalesce(p.n, 0) AS paid_vehicles, coalesce(p.money, 0) AS paid,
        coalesce(c.n, 0)::BIGINT AS credited_vehicles, coalesce(c.money, 0) AS credited,
        credited / nullif(paid, 0) AS coverage
    FROM pay p FULL JOIN credit c
        ON p.year_month IS NOT DISTINCT FROM c.year_month AND p.branch IS NOT DISTINCT FROM c.branch
"""

CARRIER_PAYOUTS_SQL = f"""
    WITH items AS (
        SELECT 'trip' AS kind, legajo_nro, fecha_caratula AS day, tot_a_pagar AS amount FROM trip_headers
        WHERE legajo_nro <> 'P29999999' AND prov_codigo IS NOT NULL AND fecha_caratula IS NOT NULL
        QUALIFY id_liquidacion = max(id_liquidacion) OVER (PARTITION BY legajo_nro, prov_codigo, fecha_caratula)
        UNION ALL SELECT 'route', legajo_nro, fecha, amount FROM ({ROUTE_SETTLEMENT_SQL})
        UNION ALL SELECT 'unused', legajo_nro, fecha, amount FROM ({UNUSED_VEHICLE_PAY_SQL})
    )
    SELECT legajo_nro, {half_month_label("day")} AS period,
        count(*) FILTER (kind = 'trip') AS trips, coalesce(sum(amount) FILTER (kind = 'trip'), 0) AS trip_pay,
        count(*) FILTER (kind = 'route') AS routes, coalesce(sum(amount) FILTER (kind = 'route'), 0) AS route_pay,
        count(*) FILTER (kind = 'unused') AS unused, coalesce(sum(amount) FILTER (kind = 'unused'), 0) AS unused_pay,
        coalesce(sum(amount), 0) AS total_pay
    FROM items WHERE legajo_nro IS NOT NULL GROUP BY ALL
"""

ROUTE_BRONZE_LOAD_SQL = f"""
    WITH loads AS (
        SELECT 'routes' AS table_name, count(*) AS rows_read, count(*) AS rows_written,
            sum(despachados)::DOUBLE AS total
        FROM route_reports
        UNION ALL
        SELECT 'dispatches', (SELECT count(*) FROM dispatch_reports), count(*), sum(parcels)
        FROM ({CLEAN_DISPATCHES_SQL})
        UNION ALL SELECT 'rates', count(*), count(*), sum(corta) FROM ({CLEAN_RATE_CARD_SQL})
        UNION ALL
        SELECT 'requests', (SELECT count(*) FROM {_REQUEST_RECORDS}), count(*), count(fecha) FROM ({_REQUESTS})
        UNION ALL SELECT 'credits', count(*), count(*), sum({comma_number("payable")}) FROM {_CREDIT_RECORDS}
    )
    SELECT * REPLACE (coalesce(total, 0) AS total) FROM loads
"""
