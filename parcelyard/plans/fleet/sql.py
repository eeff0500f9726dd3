"""DuckDB reference queries used to test the fleet jobs under the default rules and run date."""

from parcelyard.functions.sql import flag_text
from parcelyard.sources.sql import master_list_query

_BRANCH_ALIAS_LOOKUP = f"(SELECT min(a.prov_codigo) FROM {master_list_query('alias')} a WHERE a.observaciones = e.observaciones)"

FLEET_DRIVERS_SQL = f"""
    SELECT DISTINCT ON (numero) * FROM (
        SELECT numero, 'Choferes - ' || numero AS id, nombre, coalesce({_BRANCH_ALIAS_LOOKUP}, observaciones) AS branch,
            if(legajo LIKE 'P2%', 'P20', 'P10') AS driver_type, {flag_text("inhabilitado")} AS disabled,
            {flag_text("registro_activo")} AS active, fecha_alta::DATE AS since
        FROM fleet_entities e WHERE entidad = 'Choferes'
    ) ORDER BY ALL
"""

FLEET_TRUCKS_SQL = f"""
    SELECT DISTINCT ON (numero) * FROM (
        SELECT e.numero, 'Camiones - ' || e.numero AS id, patente, {flag_text("inhabilitado")} AS disabled,
            cod_chofer, nro_semi, cod_transp, coalesce({_BRANCH_ALIAS_LOOKUP}, observaciones, d.branch) AS branch,
            d.nombre AS driver, d.disabled AS driver_disabled, driver_type
        FROM fleet_entities e LEFT JOIN ({FLEET_DRIVERS_SQL}) d ON d.numero = cod_chofer WHERE entidad = 'Camiones'
    ) ORDER BY ALL
"""

DOCUMENT_STATUS_SQL = f"""
    WITH exempt AS (
        SELECT id FROM ({FLEET_TRUCKS_SQL}) WHERE branch IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM {master_list_query("satellite_branch")} WHERE prov_codigo = branch)
    ),
    documents AS (
        SELECT entidad || ' - ' || id_tabla AS id, descripcion_documentacion AS document, fecha_vto, obligatorio
        FROM fleet_documents
    ),
    required AS (
        SELECT id, document, fecha_vto,
            CASE WHEN document = 'Ruta' THEN 'FALSE' WHEN document IN ('ART/AP', 'Form 005 (DDJJ)') THEN 'TRUE'
                WHEN document = 'Certificado Satelital ' AND id IN (SELECT id FROM exempt) THEN 'FALSE'
                ELSE {flag_text("obligatorio")} END AS mandatory
        FROM documents
    )
    SELECT *, unnest(
        CASE WHEN mandatory = 'FALSE' THEN {{status: 'NO OBLIGATORIO', criticality: 'OK', severity: 1}}
            WHEN fecha_vto IS NULL THEN {{status: 'NO CARGADO', criticality: 'ALTA', severity: 3}}
            WHEN fecha_vto < DATE '2026-09-30' THEN {{status: 'VENCIDO', criticality: 'ALTA', severity: 3}}
            WHEN fecha_vto <= DATE '2026-10-10' THEN {{status: 'POR_VENCER', criticality: 'MEDIA', severity: 2}}
            ELSE {{status: 'OK', criticality: 'OK', severity: 1}} END
    ) FROM required
"""

ENTITY_COMPLIANCE_SQL = f"""
    SELECT id, count(*) AS documents, max(severity) AS max_severity, if(max(severity) = 3, 'NO OK', 'OK') AS status
    FROM ({DOCUMENT_STATUS_SQL}) WHERE id IS NOT NULL AND mandatory = 'TRUE' GROUP BY id
"""

ACTIVE_CARRIERS_AND_TRAILERS_SQL = f"""
    SELECT entidad || ' - ' || numero AS id, entidad, numero, nombre, patente,
        {flag_text("registro_activo")} AS active, if(entidad = 'Transportistas', status, NULL) AS status
    FROM fleet_entities LEFT JOIN ({ENTITY_COMPLIANCE_SQL}) c ON c.id = entidad || ' - ' || numero
    WHERE entidad IN ('Transportistas', 'Semis') AND NOT inhabilitado
"""

FLEET_READINESS_SQL = f"""
    WITH compliance AS ({ENTITY_COMPLIANCE_SQL}),
    trucks AS (
        SELECT *, coalesce('Choferes - ' || cod_chofer, 'Sin Chofer Asignado') AS driver_ref,
            coalesce('Semis - ' || nro_semi, 'Sin Semi') AS trailer_ref
        FROM ({FLEET_TRUCKS_SQL}) WHERE disabled = 'FALSE'
    )
    SELECT numero, patente, branch, driver_ref, trailer_ref,
        own.status AS truck_status, held.status AS driver_status, towed.status AS trailer_status,
        if(own.status = 'OK' AND held.status = 'OK', 'OK', 'NO OK') AS ready,
        (
            SELECT min(nombre) FROM fleet_entities c
            WHERE entidad = 'Transportistas' AND c.numero = t.cod_transp AND NOT inhabilitado
        ) AS carrier
    FROM trucks t
    LEFT JOIN compliance own ON own.id = t.id
    LEFT JOIN compliance held ON held.id = driver_ref
    LEFT JOIN compliance towed ON towed.id = trailer_ref
"""

_FORECAST_DATES_EXPR = "DATE '2026-09-30' + unnest(range(61))::INT AS day"

FLEET_READINESS_FORECAST_SQL = f"""
    WITH in_order AS (
        SELECT id, day FROM (SELECT *, {_FORECAST_DATES_EXPR} FROM ({DOCUMENT_STATUS_SQL})) WHERE mandatory = 'TRUE'
        GROUP BY ALL HAVING bool_and((fecha_vto >= day) IS TRUE)
    )
    SELECT if(branch IN (SELECT prov_codigo FROM {master_list_query("branch")}), branch, NULL) AS branch, t.day,
        count(*) AS trucks, count(own.id || held.id) AS ready_trucks
    FROM (SELECT *, {_FORECAST_DATES_EXPR} FROM ({FLEET_TRUCKS_SQL}) WHERE disabled = 'FALSE') t
    LEFT JOIN in_order own ON own.id = t.id AND own.day = t.day
    LEFT JOIN in_order held ON held.id = 'Choferes - ' || cod_chofer AND held.day = t.day
    GROUP BY 1, 2
"""

DRIVER_ASSIGNMENTS_SQL = f"""
    SELECT d.numero, nombre, d.branch, count(t.numero) AS trucks,
        coalesce(arg_min(t.id, t.numero), 'SIN CAMION ASIGNADO') AS assigned
    FROM ({FLEET_DRIVERS_SQL}) d LEFT JOIN ({FLEET_TRUCKS_SQL}) t ON cod_chofer = d.numero AND t.disabled = 'FALSE'
    WHERE d.disabled = 'FALSE' GROUP BY ALL
"""

PREFERRED_TRUCKS_SQL = """
    SELECT * FROM (
        SELECT DISTINCT cod_chofer, numero, inhabilitado IS FALSE AS enabled FROM fleet_entities
        WHERE entidad = 'Camiones'
    )
    WINDOW fleet AS (PARTITION BY cod_chofer)
    QUALIFY if(bool_or(enabled) OVER fleet, enabled, numero = min(numero) OVER fleet)
"""

ROUTES_WITH_EXPIRED_DOCUMENTS_SQL = f"""
    WITH expiries AS (
        SELECT numero AS truck, upper(patente) AS plate, document, max(fecha_vto) AS expiry
        FROM ({FLEET_TRUCKS_SQL}) JOIN ({DOCUMENT_STATUS_SQL}) USING (id)
        WHERE mandatory = 'TRUE' AND document IS NOT NULL GROUP BY ALL
    ),
    routes AS (SELECT DISTINCT id_ruta, fecha, upper(replace(patente, 'SDD-', '')) AS plate FROM route_reports)
    SELECT id_ruta, fecha, truck, count(*) AS lapsed, (fecha - min(expiry))::INT AS days_overdue
    FROM routes JOIN expiries USING (plate)
    WHERE id_ruta IS NOT NULL AND plate <> '' AND expiry < fecha GROUP BY id_ruta, fecha, truck
"""
