"""Tests for the claims and damage ticket jobs, using hand-calculated expected results."""

from datetime import date

from parcelyard.plans.claims import jobs
from tests.helpers import master_list_rows, rows_of, sheet

STATION = master_list_rows("service_center", {"svc": "SBRU1", "prov_codigo": "BRU"})


def test_current_status_keeps_all_records_at_most_advanced_status(spark, extracts):
    records = [
        ("1", "Anulado"),
        ("01", "Enviado a facturacion"),
        ("1", "Esperando comprobante"),
        ("1", "anulado"),
        ("2", "anulado"),
        ("2", None),
        ("s/d", "Anulado"),
    ]
    source = extracts(sheet_rows=sheet("claims", ["ID DEL CASO", "ESTADO"], *records))
    current = rows_of(
        jobs.claims_current_status(spark, source), "row_no", "case_id", "status_rank"
    )
    assert current == [(2, "1", 4), (3, "1", 4), (6, "2", None), (7, "2", None)]


def test_preinvoice_is_read_from_either_header_variant(spark, extracts):
    # The mis-encoded header is synthetic, modeled on the real exports.
    rows = sheet(
        "claims", ["NÂº DE PREFACTURA", "NRO DE PREFACTURA"], ["1", "9"], ["s/d", "2"]
    )
    assert rows_of(
        jobs.publish_clean_claims(spark, extracts(sheet_rows=rows)), "preinvoice"
    ) == [(1,), (2,)]


def test_enrichment_emits_one_row_per_driver_name_variant_and_keeps_unmatched_claims(
    spark, extracts
):
    source = extracts(
        sheet_rows=sheet("claims", ["ID DEL CONDUCTOR"], ["7"], ["?"]),
        route_reports=[
            {"id_transportista": n, "nombre_transportista": name}
            for n, name in zip([7, 7, 7, None], "AAaB")
        ],
    )
    assert rows_of(
        jobs.publish_enriched_claims(spark, source), "row_no", "driver_name"
    ) == [(2, "A"), (2, "a"), (3, None)]


def test_line_haul_damage_counts_only_at_own_service_center(spark, extracts):
    headers = [
        "Problema",
        "Estado",
        "Fecha de cierre",
        "Origen del daño",
        "Service Center",
    ]
    locations = [
        ("Service Center", "SCEI1"),
        ("Linehaul XP", "SBRU1"),
        ("Linehaul XP", "SCEI1"),
    ]
    tickets = sheet(
        "tickets",
        headers,
        *(("Paquete dañado", "Cerrado", "08:48| 04/04/2026", *loc) for loc in locations)
    )
    cases = rows_of(
        jobs.damage_cases(spark, extracts(sheet_rows=tickets)), "row_no", "closed"
    )
    assert cases == [(2, "04/04/2026"), (3, "04/04/2026")]


def test_claim_rate_uses_distinct_cases_and_monthly_parcel_volume(spark, extracts):
    claims = [
        [
            "ID DEL CASO",
            "ESTADO",
            "VALOR DE LA COMPRA",
            "FECHA DEL CASO",
            "ESTACION DE ORIGEN",
        ],
        ["1", "Con penalidad", "1", "3/5/2026", "SBRU1"],
        *[["1", "Enviado a facturacion", "$250.50", "3/5/2026", "SBRU1"]] * 2,
        ["2", "Anulado", "900", "31/5/2026", "SBRU1"],
        ["3", "Anulado", "900", "1/6/2026", "SBRU1"],
        ["4", "Anulado", "900", "1/6/2026", "unknown"],
    ]
    monthly = [
        ["Mes", "Año", "Sucursal", "Total PQ"],
        ["Mayo", "2026", "BRU", "3000"],
        ["Mayo", "2026", "BRU", "1000"],
    ]
    source = extracts(
        sheet_rows=sheet("claims", *claims) + sheet("monthly", *monthly),
        master_lists=STATION,
    )
    assert rows_of(jobs.report_claim_rates_by_branch(spark, source)) == [
        ("BRU", "202605", 2, 1, 250.5, 4000, 0.5),
        ("BRU", "202606", 1, 0, 0.0, 0, None),
    ]


def test_resolution_times_exclude_weekends_holidays_and_superseded_statuses(
    spark, extracts
):
    headers = [
        "ID DEL CASO",
        "ESTADO",
        "FECHA DEL CASO",
        "FECHA PEDIDO DE REVISION",
        "FECHA DE CIERRE DE CASO",
    ]
    cases = [
        ["1", "Anulado", "4/9/2026", "7/9/2026", "9/9/2026"],
        ["1", "Con penalidad", "1/8/2026", "1/8/2026", "30/9/2026"],
        ["2", "Anulado", "11/9/2026", "14/9/2026", "10/9/2026"],
        ["3", "other", None, "14/9/2026", None],
    ]
    source = extracts(
        sheet_rows=sheet(
            "claims",
            [*headers, "ESTACION DE ORIGEN"],
            *([*case, "SBRU1"] for case in cases * 2)
        ),
        master_lists=STATION
        + master_list_rows("holiday", *[{"fecha": date(2026, 9, 14)}] * 2),
    )
    assert rows_of(jobs.report_claim_resolution_times(spark, source)) == [
        ("BRU", "2026-09", 2, 2, 1, 0.5, 3.0, 1, 3),
        ("BRU", None, 1, 0, 0, None, None, None, None),
    ]
