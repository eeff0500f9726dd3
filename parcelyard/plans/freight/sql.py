"""DuckDB reference queries used by the tests to verify freight job output under the default rules."""

from parcelyard.functions.sql import day_text, parse_fraction, whole_number
from parcelyard.sources.sql import master_list_query, records

_NON_TEST_ACCOUNT_CONDITION = "legajo_nro IS DISTINCT FROM 'P29999999'"
_TRIP_KEY = "legajo_nro, prov_codigo, fecha_caratula"
_TRIP_ID_EXPR = "legajo_nro || prov_codigo || strftime(fecha_caratula, '%Y%m%d')"

HEADERS_AND_LINES_SQL = """
    SELECT 'trip_headers' AS table_name, fecha_caratula, fecha_liquidacion, tot_a_pagar AS amount FROM trip_headers
    UNION ALL
    SELECT 'parcel_lines', fecha_caratula, fecha_liquidacion, costo_paq FROM parcel_lines
"""

FREIGHT_BRONZE_LOAD_SQL = f"""
    WITH source AS ({HEADERS_AND_LINES_SQL}),
    loads AS (
        SELECT 'full' AS load_name, * FROM source
        UNION ALL
        SELECT 'since', * FROM source WHERE fecha_caratula >= DATE '2026-01-01'
    )
    SELECT load_name, table_name, strftime(fecha_caratula, '%Y-%m') AS month,
        count(*) AS row_count, sum(amount) AS amount
    FROM loads GROUP BY ALL
"""

FREIGHT_TRIPS_SQL = f"""
    SELECT id_liquidacion, {_TRIP_ID_EXPR} AS trip_id, replace(tipo_vehiculo, 'NO APLICA', 'CAMIONETA CHICA') AS vehicle,
        cal_min, coalesce(entregadas, 0) + coalesce(devueltas, 0) AS piezas,
        {parse_fraction("productividad")} AS productivity, tot_a_pagar
    FROM trip_headers WHERE {_NON_TEST_ACCOUNT_CONDITION}
"""

_LINES = f"""
    SELECT l.* EXCLUDE (zona), {_TRIP_ID_EXPR} AS trip_id, h.id_liquidacion,
        coalesce(chk_codigo IN ('DL', 'DV'), false) AS closed,
        CASE WHEN chk_codigo IN ('DL', 'DV') AND prov_codigo = 'GUA' THEN 1 ELSE l.zona END AS zona,
        replace(tipo_vehiculo, 'NO APLICA', 'CAMIONETA CHICA') AS vehicle,
        coalesce(entregadas, 0) + coalesce(devueltas, 0) AS piezas, {parse_fraction("productividad")} AS productivity,
        cal_min, tot_zona, tot_liqui, peaje, tot_pagado, coalesce(tot_a_pagar, 0) AS payable,
        coalesce(p_pagado, 0) AS p
    FROM parcel_lines l
    LEFT JOIN (
        SELECT * FROM trip_headers
        QUALIFY id_liquidacion = max(id_liquidacion) OVER (PARTITION BY legajo_nro, prov_codigo, fecha_caratula)
    ) h USING (legajo_nro, prov_codigo, fecha_caratula)
    WHERE {_NON_TEST_ACCOUNT_CONDITION}
"""


def _build_surcharge_expr(condition: str, formula: str) -> str:
    return f"""CASE WHEN ({condition}) IS NOT TRUE THEN 0 WHEN costo_paq IS NULL THEN NULL
        WHEN costo_paq <= 0 THEN 0 ELSE {formula} END"""


_RECIPIENT_ABSENT_CONDITION = "chk_codigo = 'CA'"

ALLOCATED_LINES_SQL = f"""
    WITH lines AS ({_LINES}),
    marked AS (
        SELECT *,
            EXISTS (
                SELECT 1 FROM {master_list_query("zone_surcharge")} z
                WHERE z.prov_codigo = l.prov_codigo AND z.zona = l.zona AND z.tot_zona IS NOT NULL
                    AND z.desde <= l.fecha_caratula AND (z.hasta IS NULL OR z.hasta >= l.fecha_caratula)
            ) AS flagged,
            CASE WHEN vehicle IS NOT NULL AND vehicle <> 'CAMIONETA GRANDE' AND vehicle <> 'CHASIS' THEN cal_min
                WHEN vehicle = 'CAMIONETA GRANDE' AND cal_min = 'NO' THEN 'NO' ELSE 'SE' END AS minimum_mode,
            CASE WHEN cal_min = 'NO' THEN NULL
                WHEN vehicle LIKE 'CHASIS%'
                    THEN payable - ((coalesce(tot_liqui, 0) + coalesce(peaje, 0)) + coalesce(tot_zona, 0))
                WHEN vehicle = 'CAMIONETA GRANDE' THEN payable - coalesce(tot_pagado, 0) END AS day_rate,
            fecha_caratula >= DATE '2025-11-01' AND upper(prov_codigo) NOT IN ('BRU', 'CEI', 'DUN', 'ESP') AS eased
        FROM lines l
    )
    SELECT *,
        CASE WHEN flagged AND closed
            THEN tot_zona / count(*) FILTER (flagged) OVER (PARTITION BY legajo_nro, prov_codigo, fecha_caratula)
            ELSE 0 END AS zone_share,
        CASE WHEN NOT closed THEN 0 WHEN piezas = 0 THEN NULL WHEN minimum_mode IN ('NO', 'SE') THEN 0
            ELSE (payable - coalesce(tot_pagado, 0)) / piezas END AS minimum_share,
        CASE WHEN NOT closed THEN 0 WHEN piezas = 0 THEN NULL ELSE day_rate / piezas END AS day_rate_share,
        CASE WHEN NOT closed THEN 0
            WHEN vehicle LIKE 'CHASIS%' OR (cal_min = 'SI' AND vehicle IS DISTINCT FROM 'CAMIONETA GRANDE') THEN 0
            WHEN piezas = 0 OR productivity IS NULL THEN NULL
            WHEN productivity >= if(eased, 0.90, 0.95)::DOUBLE THEN payable * (0.10e0 / 1.10e0) / piezas * p
            WHEN productivity < if(eased, 0.80, 0.85)::DOUBLE THEN -payable * (0.10e0 / 0.90e0) / piezas * p
            ELSE 0 END AS productivity_share,
        {_build_surcharge_expr("id_shipper = 7002", f"if({_RECIPIENT_ABSENT_CONDITION}, costo_paq * 0.2, tarifa_base * 0.2)")} AS insurer,
        {_build_surcharge_expr("peso_utiliza >= 35", f"if({_RECIPIENT_ABSENT_CONDITION}, tarifa_base * 0.3 * 0.35, tarifa_base * 0.35)")} AS heavy,
        {_build_surcharge_expr("legajo_nro LIKE 'P1%'", "costo_paq * 0.1 * p")} AS agency,
        {_build_surcharge_expr(_RECIPIENT_ABSENT_CONDITION, "if(id_producto = 148, tarifa_base * 0.3 * p, tarifa_base * 0.8 * 0.3 * p)")} AS absent,
        {_build_surcharge_expr("farma = 'SI'", f"if({_RECIPIENT_ABSENT_CONDITION}, tarifa_base * 0.3 * 0.25 * p, tarifa_base * 0.25 * p)")} AS pharma,
        CASE WHEN id_producto <> 148 THEN 'Postal' WHEN id_shipper = 7002 THEN 'Insurer' WHEN farma = 'SI' THEN 'Farma'
            WHEN peso_utiliza >= 35 THEN 'PQ Grande' ELSE 'PQ Chico' END AS parcel_type,
        CASE WHEN id_producto <> 148 THEN 'Postal' WHEN id_shipper = 7002 THEN 'Insurer'
            WHEN id_shipper = 7001 THEN 'Marketplace' WHEN id_shipper BETWEEN 7011 AND 7016 THEN 'CrossBorder'
            WHEN farma = 'SI' THEN 'Salud' WHEN id_shipper BETWEEN 7021 AND 7025 THEN 'Bigger'
            ELSE 'Logística' END AS segment,
        costo_paq * p_pagado AS real_cost
    FROM marked
"""

FREIGHT_LINES_SQL = f"SELECT id_pieza, trip_id, id_liquidacion, closed, zona, vehicle, piezas, productivity FROM ({_LINES})"

FREIGHT_ZONE_SHARE_SQL = (
    f"SELECT id_pieza, trip_id, flagged, zone_share FROM ({ALLOCATED_LINES_SQL})"
)

FREIGHT_MINIMUM_DAY_RATE_SQL = f"""
    SELECT id_pieza, trip_id, minimum_mode, minimum_share, day_rate, day_rate_share FROM ({ALLOCATED_LINES_SQL})
"""

FREIGHT_PRODUCTIVITY_SHARE_SQL = (
    f"SELECT id_pieza, trip_id, productivity_share FROM ({ALLOCATED_LINES_SQL})"
)

FREIGHT_SURCHARGES_SQL = f"SELECT id_pieza, chk_codigo, insurer, heavy, agency, absent, pharma FROM ({ALLOCATED_LINES_SQL})"

FREIGHT_CLASSIFICATION_SQL = (
    f"SELECT id_pieza, id_shipper, parcel_type, segment FROM ({ALLOCATED_LINES_SQL})"
)

FREIGHT_COST_BREAKDOWN_SQL = f"""
    SELECT id_pieza, trip_id, prov_codigo, fecha_caratula, id_shipper, chk_codigo, zona, piezas,
        zone_share, minimum_share, day_rate_share, productivity_share, insurer, heavy, agency, absent, pharma,
        parcel_type, segment, real_cost
    FROM ({ALLOCATED_LINES_SQL})
"""

TOTAL_COST_EXPR = "list_sum([real_cost, zone_share, minimum_share, day_rate_share, productivity_share])"

FREIGHT_COST_SUMMARY_SQL = f"""
    WITH costs AS (SELECT *, strftime(fecha_caratula, '%Y-%m') AS month FROM ({FREIGHT_COST_BREAKDOWN_SQL})),
    totals AS (
        SELECT (3 - grouping(month) - grouping(prov_codigo) - grouping(segment))::INT AS level,
            month, prov_codigo, segment, count(*) AS lines,
            count(*) FILTER (chk_codigo IN ('DL', 'DV')) AS closed_lines, coalesce(sum(real_cost), 0) AS real_cost,
            coalesce(sum(list_sum([insurer, heavy, agency, absent, pharma])), 0) AS surcharges,
            coalesce(sum({TOTAL_COST_EXPR}), 0) AS total_cost
        FROM costs GROUP BY ROLLUP (month, prov_codigo, segment)
    )
    SELECT *, total_cost / nullif(closed_lines, 0) AS cost_per_closed FROM totals
"""

TRIP_RECONCILIATION_SQL = """
    WITH settled AS (
        SELECT legajo_nro, prov_codigo, fecha_caratula, entregadas, tot_liqui, count(*) OVER trip AS headers
        FROM trip_headers WINDOW trip AS (PARTITION BY legajo_nro, prov_codigo, fecha_caratula)
        QUALIFY id_liquidacion = max(id_liquidacion) OVER trip
    ),
    carried AS (
        SELECT legajo_nro, prov_codigo, fecha_caratula, count(*) AS lines,
            count(*) FILTER (chk_codigo = 'DL') AS delivered, coalesce(sum(costo_paq * p_pagado), 0) AS cost
        FROM parcel_lines GROUP BY ALL
    )
    SELECT legajo_nro, prov_codigo, fecha_caratula, coalesce(s.headers, 0) AS headers, coalesce(c.lines, 0) AS lines,
        coalesce(delivered, 0) AS delivered_lines, coalesce(cost, 0) AS line_cost, entregadas, tot_liqui,
        CASE WHEN s.headers IS NULL THEN 'NO HEADER' WHEN c.lines IS NULL THEN 'NO LINES'
            WHEN s.headers > 1 THEN 'SETTLED TWICE' WHEN entregadas IS NULL OR entregadas <> delivered THEN 'COUNT'
            WHEN tot_liqui IS NULL OR abs(tot_liqui - cost) > 1.001 THEN 'AMOUNT' ELSE 'OK' END AS finding
    FROM settled s FULL JOIN carried c USING (legajo_nro, prov_codigo, fecha_caratula)
    WHERE legajo_nro IS NOT NULL AND prov_codigo IS NOT NULL AND fecha_caratula IS NOT NULL
"""

BILLED_WEIGHT_AUDIT_SQL = """
    WITH weights AS (
        SELECT DISTINCT ON (codigo) codigo, peso_final_cubi AS kg FROM parcel_measurements
        WHERE aud_fecha_proc IS NOT NULL AND peso_final_cubi > 0 AND peso_final_cubi < 1000
        ORDER BY codigo, aud_fecha_proc DESC, peso_final_cubi DESC
    )
    SELECT id_shipper, count(*) AS lines,
        count(*) FILTER (kg IS NOT NULL AND peso_utiliza IS NOT NULL) AS measured_lines,
        count(*) FILTER (kg > 1.25 * peso_utiliza) AS underbilled,
        coalesce(sum(kg - peso_utiliza) FILTER (kg > 1.25 * peso_utiliza), 0) AS excess_kg,
        count(*) FILTER (kg >= 35 AND peso_utiliza < 35) AS missed_heavy
    FROM parcel_lines LEFT JOIN weights ON codigo = id_pieza::VARCHAR
    GROUP BY id_shipper
"""

DOUBLE_PAID_PARCELS_SQL = f"""
    WITH numbered AS (
        SELECT *, costo_paq * p_pagado AS cost, row_number() OVER (PARTITION BY l) AS copy
        FROM parcel_lines l WHERE {_NON_TEST_ACCOUNT_CONDITION}
    ),
    judged AS (
        SELECT *, abs(tot_liqui - sum(cost) FILTER (copy = 1) OVER trip) <= 1.001 AS pays_distinct,
            abs(tot_liqui - sum(cost) OVER trip) <= 1.001 AS pays_all
        FROM numbered LEFT JOIN (
            SELECT DISTINCT ON ({_TRIP_KEY}) {_TRIP_KEY}, id_liquidacion, tot_liqui
            FROM trip_headers ORDER BY id_liquidacion DESC
        ) USING ({_TRIP_KEY})
        WINDOW trip AS (PARTITION BY {_TRIP_KEY})
    ),
    closings AS (
        SELECT *, row_number() OVER (PARTITION BY id_pieza, {_TRIP_KEY} ORDER BY cost DESC, copy) AS place,
            CASE WHEN pays_distinct THEN copy = 1 WHEN pays_all THEN true
                ELSE place = 1 AND id_liquidacion IS NOT NULL END AS was_paid
        FROM judged WHERE chk_codigo IN ('DL', 'DV') AND cost > 0 AND id_pieza IS NOT NULL
    )
    SELECT id_pieza, count(*) AS closed_lines, count(*) FILTER (place = 1) AS trips,
        sum(if(was_paid, cost, 0)) AS paid, paid - max(if(was_paid, cost, 0)) AS overpaid,
        CASE WHEN count(DISTINCT id_liquidacion) > 1 THEN 'TWO TRIPS' WHEN count(*) FILTER (was_paid) > 1
            THEN 'REPEAT PAID' WHEN trips > 1 THEN 'NOT SETTLED' ELSE 'REPEATED ROW' END AS finding
    FROM closings GROUP BY id_pieza HAVING count(*) > 1
"""

FREIGHT_HISTORY_GAPS_SQL = f"""
    SELECT table_name, strftime(fecha_caratula, '%Y-%m') AS month,
        (fecha_liquidacion - fecha_caratula - 35 + 6) // 7 AS weeks_over, count(*) AS row_count, sum(amount) AS amount
    FROM ({HEADERS_AND_LINES_SQL}) WHERE fecha_caratula < fecha_liquidacion - 35 GROUP BY ALL
"""

_DAILY_RATES = """
    SELECT fecha_caratula AS day, max(tarifa_base) AS base FROM parcel_lines
    WHERE legajo_nro LIKE 'P2%' AND tarifa_base IS NOT NULL AND fecha_caratula > DATE '2026-07-01' GROUP BY ALL
"""

RATE_HISTORY_SQL = f"""
    WITH changes AS (SELECT * FROM ({_DAILY_RATES}) QUALIFY base IS DISTINCT FROM lag(base) OVER (ORDER BY day))
    SELECT day AS valid_from, coalesce(lead(day) OVER (ORDER BY day) - 1, DATE '9999-12-31') AS valid_to,
        base, base * 0.51 AS unit_pay, 64 * (base * 0.51) AS minimum_pay
    FROM changes
"""

_PIECE_TRIPS = records(
    "piece_trips",
    who="legajo_nro",
    branch="prov_codigo",
    day="fecha_caratula",
    done="entregadas",
)

PIECE_RATE_SETTLEMENT_SQL = f"""
    WITH rates AS ({_DAILY_RATES}),
    trips AS (
        SELECT 'manifest' AS feed, legajo_nro, prov_codigo, fecha_caratula, entregadas FROM trip_headers
        WHERE legajo_nro LIKE 'P2%' AND tipo_vehiculo = 'NO APLICA'
        UNION ALL
        SELECT 'route', who, branch, {day_text("day")}, {whole_number("done")} FROM {_PIECE_TRIPS}
    ),
    rated AS (
        SELECT *, (SELECT arg_max(base, day) FROM rates WHERE day <= fecha_caratula) * 0.51 AS unit_pay
        FROM trips WHERE fecha_caratula > DATE '2026-07-15'
    )
    SELECT *, 64 * unit_pay AS minimum_pay,
        CASE WHEN entregadas > 64 THEN (entregadas - 64) * unit_pay WHEN entregadas IS NOT NULL THEN 0 END AS extra,
        minimum_pay + extra AS total_pay
    FROM rated
"""
