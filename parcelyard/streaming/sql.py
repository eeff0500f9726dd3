"""DuckDB reference queries for tests: the expected contents of each live table after ingesting a full extract."""

from parcelyard.functions.sql import half_month_label, seconds_between
from parcelyard.plans.claims.sql import CLEAN_CLAIMS_SQL, STATUS_RANK_EXPR
from parcelyard.plans.network.sql import VALID_MEASUREMENTS_SQL

_WAYBILL_SCANS = "SELECT DISTINCT * FROM scan_events WHERE gui_numero IS NOT NULL AND chk_fecha IS NOT NULL"

LIVE_MILESTONES = f"""
    SELECT gui_numero,
        max(chk_fecha::DATE) FILTER (chk_codigo = 'RC') AS fecha_rc,
        max(chk_fecha::DATE) FILTER (chk_codigo = 'AS') AS fecha_as,
        max(chk_fecha::DATE) FILTER (chk_codigo = 'DV') AS fecha_dv,
        min(chk_fecha::DATE) FILTER (chk_codigo IN ('DL', 'EI')) AS fecha_dl,
        last(chk_codigo ORDER BY chk_fecha, id_movimiento) AS last_code, max(chk_fecha) AS last_time, count(*) AS scans
    FROM ({_WAYBILL_SCANS}) GROUP BY gui_numero
"""

LIVE_HOURLY_COUNTS = """
    SELECT prov_codigo, date_trunc('hour', chk_fecha) AS hour_start, chk_codigo, count(*) AS scans,
        count(*) FILTER (aud_fecha_proc > chk_fecha + INTERVAL 1 HOUR) AS late_scans
    FROM (SELECT DISTINCT * FROM scan_events) WHERE aud_fecha_proc <= chk_fecha + INTERVAL 840 HOUR GROUP BY ALL
"""

REJECTED_SCANS = """
    SELECT DISTINCT * FROM scan_events WHERE chk_fecha IS NULL OR aud_fecha_proc > chk_fecha + INTERVAL 840 HOUR
"""

LIVE_ATTEMPTS = f"""
    WITH scans AS ({_WAYBILL_SCANS})
    SELECT DISTINCT ON (a.id_movimiento) a.id_movimiento, a.gui_numero, a.prov_codigo, a.chk_fecha AS left_at,
        o.chk_codigo AS outcome, {seconds_between("a.chk_fecha", "o.chk_fecha")} AS seconds
    FROM (SELECT * FROM scans WHERE chk_codigo = 'ER') a
    LEFT JOIN (SELECT * FROM scans WHERE chk_codigo IN ('DL', 'EI', 'CA', 'NT', 'ST')) o
        ON o.gui_numero = a.gui_numero AND o.chk_fecha > a.chk_fecha AND o.chk_fecha <= a.chk_fecha + INTERVAL 24 HOUR
    ORDER BY a.id_movimiento, o.chk_fecha, o.id_movimiento
"""

LIVE_CLAIM_CASES = f"""
    SELECT DISTINCT ON (case_id) case_id, status, {STATUS_RANK_EXPR} AS status_rank, amount,
        count(*) OVER (PARTITION BY case_id) AS records
    FROM ({CLEAN_CLAIMS_SQL}) WHERE case_id IS NOT NULL
    ORDER BY case_id, status_rank DESC NULLS LAST, file_path DESC, row_no DESC
"""

LIVE_DIMENSIONS = f"""
    SELECT DISTINCT ON (codigo, ciu_codigo)
        codigo, ciu_codigo, aud_fecha_proc, id_shipper, peso_final_cubi, alto_cu, largo_cu, ancho_cu
    FROM ({VALID_MEASUREMENTS_SQL}) ORDER BY 1, 2, 3 DESC, 4, 5, 6, 7, 8
"""

LIVE_EARNINGS = f"""
    WITH trips AS (
        SELECT *, count(*) OVER trip AS settlements FROM trip_headers
        WHERE legajo_nro <> 'P29999999' AND prov_codigo IS NOT NULL AND fecha_caratula IS NOT NULL
        WINDOW trip AS (PARTITION BY legajo_nro, prov_codigo, fecha_caratula)
        QUALIFY id_liquidacion = max(id_liquidacion) OVER trip
    )
    SELECT legajo_nro, {half_month_label("fecha_caratula")} AS period, count(*) AS trips,
        count(*) FILTER (settlements > 1) AS resettled, coalesce(sum(entregadas), 0)::BIGINT AS delivered,
        coalesce(sum(tot_a_pagar), 0) AS earnings
    FROM trips GROUP BY ALL
"""
