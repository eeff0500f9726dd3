"""DuckDB reference queries for testing the billing jobs with the default rules."""

from parcelyard.plans.freight.sql import FREIGHT_COST_BREAKDOWN_SQL, TOTAL_COST_EXPR

SHIPPER_MARGIN = f"""
    WITH costs AS MATERIALIZED ({FREIGHT_COST_BREAKDOWN_SQL}),
    items AS (
        SELECT id_shipper, fecha_caratula AS day, NULL AS id_cargo, NULL AS importe, {TOTAL_COST_EXPR} AS spent FROM costs
        UNION ALL
        SELECT id_shipper, coalesce((SELECT max(fecha_caratula) FROM costs WHERE id_pieza = c.id_pieza), fecha_factura),
            id_cargo, importe, NULL
        FROM (SELECT DISTINCT * FROM parcel_charges) c
    )
    SELECT id_shipper, strftime(day, '%Y-%m') AS month, count(*) - count(id_cargo) AS lines, count(id_cargo) AS charges,
        coalesce(sum(importe), 0) AS revenue, coalesce(sum(spent), 0) AS cost, revenue - cost AS margin
    FROM items GROUP BY 1, 2
"""

BILLING_RECONCILIATION = """
    WITH closed AS (
        SELECT id_pieza, min(id_shipper) AS shipper, max(fecha_caratula) AS closed_on FROM parcel_lines
        WHERE chk_codigo IN ('DL', 'DV') AND legajo_nro IS DISTINCT FROM 'P29999999' GROUP BY ALL
    ),
    charged AS (
        SELECT id_pieza, min(id_shipper) AS shipper, sum(importe) AS amount,
            count(*) FILTER (concepto = 'FLETE') - count(*) FILTER (concepto = 'ANULACION') AS net
        FROM (SELECT DISTINCT * FROM parcel_charges) WHERE concepto IN ('FLETE', 'ANULACION') GROUP BY ALL
    )
    SELECT id_pieza, coalesce(closed.shipper, charged.shipper) AS id_shipper, closed_on,
        coalesce(net, 0) AS times_billed, coalesce(amount, 0) AS billed,
        CASE WHEN net < 0 THEN 'OVER CREDITED' WHEN closed.id_pieza IS NULL THEN if(net > 0, 'NOT CLOSED', NULL)
            WHEN times_billed = 0 THEN 'NOT BILLED' WHEN net > 1 THEN 'BILLED TWICE' END AS finding
    FROM closed FULL JOIN charged USING (id_pieza) WHERE id_pieza IS NOT NULL AND finding IS NOT NULL
"""
