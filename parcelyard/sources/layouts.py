"""Layouts for each kind of exported sheet, mapping field names to source headers and parsers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column

from parcelyard.functions.parsing import (
    comma_number,
    day_text,
    dot_number,
    whole_number,
)
from parcelyard.functions.values import ColumnOrName, as_column


class Field(NamedTuple):
    """A sheet column's header and parser. Values remain strings if no parser is given."""

    header: str
    read: Callable[[ColumnOrName], Column] = as_column


# Join key from a consignment to its line-haul trip. Departure stays a string because its time is part of the key.
_LINEHAUL_KEY = {
    "estado": Field("Estado"),
    "operacion": Field("Operacion"),
    "nro_viaje": Field("Nro_Viaje"),
    "departure": Field("Fecha_Salida_Viaje"),
}

SHEET_LAYOUTS = {
    "claims": {
        "case_id": Field("ID DEL CASO", whole_number),
        "opened": Field("FECHA DEL CASO", day_text),
        "status": Field("ESTADO"),
        "review_asked": Field("FECHA PEDIDO DE REVISION", day_text),
        "closed": Field("FECHA DE CIERRE DE CASO", day_text),
        # Most exports mis-encode this header; in some it has been repaired.
        "preinvoice": Field("NÂº DE PREFACTURA", whole_number),
        "preinvoice_repaired": Field("NRO DE PREFACTURA", whole_number),
        "amount": Field("VALOR DE LA COMPRA", dot_number),
        "station": Field("ESTACION DE ORIGEN"),
        "route_id": Field("RUTA", whole_number),
        "driver_id": Field("ID DEL CONDUCTOR", whole_number),
        "delivered": Field("FECHA DE ENTREGA", day_text),
        "claim_id": Field("ID DE RECLAMO", whole_number),
        "comment": Field("COMENTARIO DE CIERRE"),
    },
    "tickets": {
        "ticket_id": Field("ID"),
        "parcel_id": Field("ID de paquete"),
        "problem": Field("Problema"),
        "status": Field("Estado"),
        "svc": Field("Service Center"),
        "origin": Field("Origen del daño"),
        "created": Field("Fecha de creación"),
        "closed": Field("Fecha de cierre"),
    },
    "unused_requests": {
        "id": Field("id"),
        "fecha": Field("Fecha", day_text),
        "patente": Field("Patente"),
        "unit_type": Field("Tipo de unidad"),
        "svc": Field("SVC/XP"),
        "reason": Field("Motivos"),
    },
    "credits": {
        "period": Field("PERIODO"),
        "units": Field("ENTITY ID (shipment, route etc)", whole_number),
        "concept": Field("CONCEPTO BILLING"),
        "vehicle": Field("VEHICULO"),
        "branch": Field("Sucursal"),
        "svc": Field("SVC"),
        "amount": Field("TOTAL A PAGAR", comma_number),
        "fecha": Field("FECHA", day_text),
    },
    "monthly": {
        "month": Field("Mes"),
        "year": Field("Año", whole_number),
        "branch": Field("Sucursal"),
        "parcels": Field("Total PQ", whole_number),
        "dispatched": Field("PQ Rodados", whole_number),
        "trips": Field("Viajes", whole_number),
        "runs": Field("Q de MM", whole_number),
        "handling_revenue": Field("Facturación Carga/Descarga", comma_number),
        "route_revenue": Field("Facturación Ruedas", comma_number),
        "run_revenue": Field("Facturación Media Milla", comma_number),
    },
    "needs": {
        "branch": Field("SUCURSALES"),
        "year": Field("AÑO", whole_number),
        "week": Field("SEMANA", whole_number),
        "small": Field("CHICOS", whole_number),
        "large": Field("GRANDES", whole_number),
        "total": Field("NECESIDAD TOTAL", whole_number),
    },
    "app_trips": {
        "fecha": Field("createdAt", day_text),
        "branch": Field("alias"),
        "driver": Field("nombre_completo"),
        "legajo": Field("legajo_nro"),
    },
    "piece_trips": {
        "fecha_caratula": Field("fecha_caratula", day_text),
        "prov_codigo": Field("prov_codigo"),
        "legajo_nro": Field("legajo_nro"),
        "cant_piezas": Field("cant_piezas", whole_number),
        "entregadas": Field("entregadas", whole_number),
    },
    "linehaul": {
        **_LINEHAUL_KEY,
        "a_pagar": Field("A_Pagar", comma_number),
        "km": Field("Km", whole_number),
    },
    "consignments": {**_LINEHAUL_KEY, "client": Field("CLIENTE")},
}
