"""DuckDB reference queries for the claims jobs under the default rules. Tests compare job output against them."""

from parcelyard.functions.sql import day_text, dot_number, whole_number
from parcelyard.plans.branches.sql import MONTHLY_VOLUME_PERIODS
from parcelyard.sources.sql import master_list_query, records

_CLAIMS = records(
    "claims",
    case_text="ID DEL CASO",
    claim_text="ID DE RECLAMO",
    driver_text="ID DEL CONDUCTOR",
    status="ESTADO",
    station="ESTACION DE ORIGEN",
    opened_text="FECHA DEL CASO",
    review_text="FECHA PEDIDO DE REVISION",
    closed_text="FECHA DE CIERRE DE CASO",
    delivered_text="FECHA DE ENTREGA",
    amount_text="VALOR DE LA COMPRA",
    garbled="NÂº DE PREFACTURA",
    repaired="NRO DE PREFACTURA",
    comment="COMENTARIO DE CIERRE",
)

CLEAN_CLAIMS_SQL = f"""
    SELECT file_path, row_no, {whole_number("case_text")}::VARCHAR AS case_id,
        {whole_number("claim_text")}::VARCHAR AS claim_id, {whole_number("driver_text")} AS driver_id, status, station,
        {day_text("opened_text")} AS opened, {day_text("review_text")} AS review_asked,
        {day_text("closed_text")} AS closed, {day_text("delivered_text")} AS delivered,
        {dot_number("amount_text")} AS amount,
        coalesce({whole_number("garbled")}, {whole_number("repaired")}) AS preinvoice, comment
    FROM {_CLAIMS}
"""

STATUS_RANK_EXPR = """
    CASE WHEN status IN ('Esperando comprobante', 'Sin comprobante cargado') THEN 1
        WHEN status IN ('Pendiente de revision', 'Comprobante cargado') THEN 2
        WHEN status IN ('Revision en curso', 'Con penalidad') THEN 3
        WHEN status IN ('Anulado', 'Enviado a facturacion') THEN 4 END
"""

_ENRICHED = f"""
    SELECT c.*, nombre_transportista AS driver_name,
        (SELECT min(prov_codigo) FROM {master_list_query("service_center")} WHERE svc = station) AS branch
    FROM ({CLEAN_CLAIMS_SQL}) c
    LEFT JOIN (SELECT DISTINCT id_transportista, nombre_transportista FROM route_reports)
        ON id_transportista = driver_id
"""

ENRICHED_CLAIMS_SQL = f"SELECT file_path, row_no, driver_name, case_id, status, amount, branch FROM ({_ENRICHED})"

CLAIMS_CURRENT_STATUS_SQL = f"""
    SELECT file_path, row_no, driver_name, case_id, status, {STATUS_RANK_EXPR} AS status_rank, opened, amount, branch
    FROM ({_ENRICHED}) WHERE case_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY case_id ORDER BY status_rank DESC NULLS LAST) = 1
"""

CLAIM_RATES_BY_BRANCH_SQL = f"""
    WITH cases AS (SELECT DISTINCT ON (case_id) * FROM ({CLAIMS_CURRENT_STATUS_SQL}) ORDER BY case_id, file_path, row_no),
    claimed AS (
        SELECT branch, strftime(opened, '%Y%m') AS year_month, count(*) AS n,
            count(*) FILTER (status = 'Enviado a facturacion') AS n_billed,
            sum(amount) FILTER (status = 'Enviado a facturacion') AS lost
        FROM cases GROUP BY ALL
    ),
    handled AS (SELECT branch, year_month, sum(parcels) AS volume FROM ({MONTHLY_VOLUME_PERIODS}) GROUP BY ALL)
    SELECT branch, year_month, coalesce(n, 0) AS cases, coalesce(n_billed, 0) AS billed_cases,
        coalesce(lost, 0) AS billed, coalesce(volume, 0)::BIGINT AS parcels,
        1000 * coalesce(n, 0) / nullif(volume, 0) AS cases_per_1000
    FROM claimed FULL JOIN handled USING (branch, year_month) WHERE branch IS NOT NULL AND year_month IS NOT NULL
"""


def _business_days_until(end_col: str) -> str:
    return f"""CASE WHEN {end_col} >= opened THEN len([
        day FOR day IN generate_series(opened + 1, {end_col}, INTERVAL 1 DAY)
        IF isodow(day) < 6 AND NOT list_contains(holidays, day::DATE)
    ])::INT END"""


CLAIM_RESOLUTION_TIMES_SQL = f"""
    WITH cases AS (
        SELECT case_id, min(branch) AS branch, min(opened) AS opened, min(review_asked) AS asked, max(closed) AS closed
        FROM (
            SELECT * FROM ({_ENRICHED}) WHERE case_id IS NOT NULL
            QUALIFY rank() OVER (PARTITION BY case_id ORDER BY {STATUS_RANK_EXPR} DESC NULLS LAST) = 1
        )
        GROUP BY case_id
    ),
    timed AS (
        SELECT branch, opened, {_business_days_until("asked")} AS review, {_business_days_until("closed")} AS closing
        FROM cases, (SELECT coalesce(list(fecha), []) AS holidays FROM {master_list_query("holiday")} WHERE fecha IS NOT NULL)
    )
    SELECT branch, strftime(opened, '%Y-%m') AS month, count(*) AS cases,
        count(review) AS reviewed_cases, count(closing) AS closed_cases,
        avg(review) AS review_mean, avg(closing) AS close_mean,
        list_sort(list(review))[(9 * count(review) + 9) // 10] AS review_p90,
        list_sort(list(closing))[(9 * count(closing) + 9) // 10] AS close_p90
    FROM timed GROUP BY 1, 2
"""

_TICKETS = records(
    "tickets",
    ticket_id="ID",
    parcel_id="ID de paquete",
    problem="Problema",
    status="Estado",
    svc="Service Center",
    origin="Origen del daño",
    created_at="Fecha de creación",
    closed_at="Fecha de cierre",
)

DAMAGE_CASES_SQL = f"""
    SELECT file_path, row_no, ticket_id, parcel_id, svc, origin,
        string_split(created_at, '| ')[2] AS created, string_split(closed_at, '| ')[2] AS closed,
        (SELECT min(nombre) FROM {master_list_query("service_center")} s WHERE s.svc = t.svc) AS site
    FROM {_TICKETS} t
    WHERE problem = 'Paquete dañado' AND status = 'Cerrado'
        AND (origin = 'Service Center' OR (origin = 'Linehaul XP' AND svc = 'SBRU1'))
"""
