"""Explicit schemas for the raw extracts. Column names match the source systems."""

EXTRACT_SCHEMAS = {
    # One row per waybill scan. Rows with the same id_movimiento are resent duplicates.
    "scan_events": """
        id_movimiento bigint, gui_numero bigint, chk_codigo string, chk_fecha timestamp_ntz, prov_codigo string,
        aud_fecha_proc timestamp_ntz
    """,
    # One row per parcel or postal item, with its tracking fields. id_informes_test is unique.
    "shipments": """
        id_informes_test bigint, linea string, id_shipper bigint, cli_codigo string, gui_numero bigint, sucursal string,
        cp string, id_ciudad_destino bigint, fecha_ge date, fecha_pi date, dld_chk_codigo string, dld_chk_fecha date,
        vto_sla_servicio date, peso_tomado double, aud_fecha_proc date
    """,
    # One row per settlement of a carrier's trip. id_liquidacion is unique and monotonically increasing.
    "trip_headers": """
        id_liquidacion bigint, legajo_nro string, prov_codigo string, fecha_caratula date, fecha_liquidacion date,
        id_legajo bigint, tipo_vehiculo string, cal_min string, cant_piezas bigint, entregadas bigint, devueltas bigint,
        productividad string, tot_zona double, tot_liqui double, peaje double, tot_pagado double, tot_a_pagar double
    """,
    # One row per parcel carried on a trip.
    "parcel_lines": """
        id_pieza bigint, legajo_nro string, prov_codigo string, fecha_caratula date, fecha_liquidacion date,
        nro_caratula bigint, id_producto bigint, id_shipper bigint, farma string, codigo_postal string, zona bigint,
        chk_codigo string, tarifa_base double, peso_utiliza double, peso_total double, costo_paq double, p_pagado double
    """,
    # One row per pass through a measuring machine; the union of three feeds.
    "parcel_measurements": """
        codigo string, feed string, id_shipper bigint, ciu_codigo string, equipo string, aud_fecha_proc timestamp_ntz,
        peso_final_cubi double, aforado double, alto_cu double, largo_cu double, ancho_cu double
    """,
    # One row per route reported by the marketplace.
    "route_reports": """
        id_ruta bigint, fecha date, id_transportista bigint, nombre_transportista string, vehiculo string,
        patente string, km double, service_center string, despachados bigint, entregados bigint,
        entrega_exitosa double, no_visitado double, turno_despacho string, ambulancia string
    """,
    # One row per route dispatch, from a second system with incomplete coverage.
    "dispatch_reports": """
        route_id bigint, fecha date, subca string, patente string, turno_despacho string, tipo_vehiculo string,
        q_shp string, ambulancias bigint, delivery_success string, pct_visitados string
    """,
    # One row per personnel record and employment.
    "personnel": """
        id_legajo bigint, legajo_nro string, empresa string, apellido_y_nombre string, ref_estado string,
        fecha_ingreso date, sucursal string, patente string, descripcion string
    """,
    # Trucks, drivers, trailers and carriers; entidad identifies the entity type.
    "fleet_entities": """
        numero bigint, entidad string, nombre string, patente string, legajo string, cod_tipo_vehiculo string,
        cod_chofer bigint, nro_semi bigint, cod_transp bigint, inhabilitado boolean, registro_activo boolean,
        observaciones string, fecha_alta timestamp_ntz
    """,
    # One row per document of a fleet entity.
    "fleet_documents": """
        id_tabla bigint, entidad string, descripcion_documentacion string, fecha_vto date, obligatorio boolean,
        cod_tipo_vehiculo string, tipo_vehiculo string, observaciones string
    """,
    # One row per exported sheet row, as returned by `workbooks.scan_workbooks`.
    "sheet_rows": """
        file_path string, sheet string, modified_at timestamp_ntz, row_no bigint, cells array<string>
    """,
    # Small lookup lists, identified by list_name. Columns that belong to other lists are null.
    "master_lists": """
        list_name string, prov_codigo string, id_shipper bigint, id_ciudad bigint, id_servicio bigint, zona bigint,
        sla bigint, fecha date, desde date, hasta date, tot_zona double, cp string, svc string, nombre string,
        region string, lat_long string, observaciones string, direccion string, grupo string, ta string, corta string,
        larga string, moto string, auto string, chasis_8 string, chasis_10 string
    """,
    # One row per charge on a shipper's invoice. Rows with the same id_cargo are resent duplicates.
    "parcel_charges": """
        id_cargo bigint, nro_factura bigint, fecha_factura date, id_shipper bigint, id_pieza bigint, concepto string,
        importe double
    """,
}
