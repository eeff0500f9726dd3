"""Tests for the freight cost summary, reconciliation and billing jobs, using hand-calculated expected results."""

from datetime import date, datetime

from parcelyard.plans.billing import jobs as billing
from parcelyard.plans.freight import jobs
from tests.helpers import assert_rows, rows_of

MAY = date(2026, 5, 31)
JUNE = date(2026, 6, 1)
JULY = date(2026, 7, 15)


def make_trip(driver, day=MAY, **fields):
    return {"legajo_nro": driver, "prov_codigo": "ALV", "fecha_caratula": day, **fields}


def line(driver, barcode, cost, scan_code="DL", **fields):
    return make_trip(
        driver,
        id_pieza=barcode,
        costo_paq=cost,
        chk_codigo=scan_code,
        **{"p_pagado": 1.0, **fields}
    )


def headers(*rows):
    return [
        {"id_liquidacion": settlement_id, **row}
        for settlement_id, row in enumerate(rows)
    ]


def make_charge(charge_id, barcode, charge_type, amount, shipper_id=1):
    invoice_fields = {"id_shipper": shipper_id, "fecha_factura": JULY}
    return {
        "id_cargo": charge_id,
        "id_pieza": barcode,
        "concepto": charge_type,
        "importe": amount,
        **invoice_fields,
    }


def test_only_settled_duplicate_payments_are_recoverable(spark, extracts):
    pay_by_driver = {
        "once": 130.0,
        "twice": 230.0,
        "first": 100.0,
        "second": 80.0,
        "unclear": 999.0,
    }
    lines = [
        *[line("once", 1, 100.0)] * 2,
        *[line("twice", 2, 100.0)] * 2,
        *[line("unclear", 4, 100.0)] * 2,
        line("first", 3, 100.0),
        line("second", 3, 80.0),
        line("once", 5, 30.0),
        line("without a header", 5, 30.0),
        line("twice", 6, 30.0, "CA"),
        line("without a header", 6, 30.0),
    ]
    settlements = headers(
        *(make_trip(driver, tot_liqui=pay) for driver, pay in pay_by_driver.items())
    )
    source = extracts(trip_headers=settlements, parcel_lines=lines)
    assert rows_of(jobs.report_double_paid_parcels(spark, source)) == [
        (1, 2, 1, 100, 0, "REPEATED ROW"),
        (2, 2, 1, 200, 100, "REPEAT PAID"),
        (3, 2, 2, 180, 80, "TWO TRIPS"),
        (4, 2, 1, 100, 0, "REPEATED ROW"),
        (5, 2, 2, 30, 0, "NOT SETTLED"),
    ]


def test_trip_reconciliation_reports_first_matching_finding(spark, extracts):
    valid_totals = {"entregadas": 1, "tot_liqui": 61.0}
    settlements = [
        make_trip(name, **valid_totals)
        for name in ("OK", "NO LINES", "SETTLED TWICE", "SETTLED TWICE")
    ]
    settlements += [
        make_trip("COUNT", entregadas=2, tot_liqui=0.0),
        make_trip("AMOUNT", entregadas=1, tot_liqui=61.1),
    ]
    drivers_with_lines = ["AMOUNT", "COUNT", "NO HEADER", "OK", "SETTLED TWICE"]
    lines = [
        row
        for name in drivers_with_lines
        for row in (line(name, 1, 50.0), line(name, 2, 20.0, "CA", p_pagado=0.5))
    ]
    result_df = jobs.report_trip_reconciliation(
        spark, extracts(trip_headers=headers(*settlements), parcel_lines=lines)
    )
    assert_rows(
        rows_of(
            result_df, "legajo_nro", "lines", "delivered_lines", "line_cost", "finding"
        ),
        [
            ("NO LINES", 0, 0, 0, "NO LINES"),
            *((name, 2, 1, 60, name) for name in drivers_with_lines),
        ],
    )


def test_billed_weight_is_compared_with_latest_valid_measurement(spark, extracts):
    measurements = [
        ("1", 1, 5.0),
        ("1", 2, 40.0),
        ("1", 3, 9999.0),
        ("2", 1, 12.5),
        ("03", 1, 90.0),
        ("4", 1, 35.0),
    ]
    source = extracts(
        parcel_measurements=[
            {
                "codigo": barcode,
                "aud_fecha_proc": datetime(2026, 5, day),
                "peso_final_cubi": kg,
            }
            for barcode, day, kg in measurements
        ],
        parcel_lines=[
            {"id_pieza": n, "id_shipper": 7, "peso_utiliza": kg}
            for n, kg in enumerate([10, 10, 10, 34], 1)
        ],
    )
    assert rows_of(jobs.report_billed_weight_audit(spark, source)) == [
        (7, 4, 3, 1, 30.0, 2)
    ]


def test_cost_subtotals_roll_up_and_exclude_surcharges(spark, extracts):
    min_pay_trip = make_trip(
        "P2",
        tipo_vehiculo="MOTO",
        cal_min="SI",
        entregadas=1,
        tot_a_pagar=150.0,
        tot_pagado=130.0,
    )
    heavy_line = line("P2", 1, 100.0, tarifa_base=100.0, peso_utiliza=40.0)
    lines = [heavy_line, line("P2", 2, 30.0, "NT"), line("P2", 3, 7.0, day=None)]
    summary_df = jobs.freight_cost_summary(
        spark, extracts(trip_headers=headers(min_pay_trip), parcel_lines=lines)
    )
    may_totals = (2, 1, 130, 35, 150, 150)
    undated_totals = (1, 1, 7, 0, 7, 7)
    levels = [(1, None, None), (2, "ALV", None), (3, "ALV", "Logística")]
    assert_rows(
        rows_of(summary_df),
        [
            (0, None, None, None, 3, 2, 137, 35, 157, 78.5),
            *(
                (level, "2026-05", *group_keys, *may_totals)
                for level, *group_keys in levels
            ),
            *(
                (level, None, *group_keys, *undated_totals)
                for level, *group_keys in levels
            ),
        ],
    )


def test_grand_total_is_zero_for_empty_input(spark, empty):
    assert rows_of(jobs.freight_cost_summary(spark, empty)) == [
        (0, None, None, None, 0, 0, 0, 0, 0, None)
    ]


def test_history_gaps_start_one_day_after_refresh_window(spark, extracts):
    settlement_dates = [date(2026, 7, day) for day in (5, 6, 12, 13)] + [None]
    source = extracts(
        trip_headers=headers(
            *(
                make_trip("P2", fecha_liquidacion=day, tot_a_pagar=10.0)
                for day in settlement_dates
            )
        )
    )
    assert rows_of(jobs.report_freight_history_gaps(spark, source)) == [
        ("trip_headers", "2026-05", 1, 2, 20.0),
        ("trip_headers", "2026-05", 2, 1, 10.0),
    ]


def test_charges_are_deduplicated_and_attributed_to_month_of_latest_trip(
    spark, extracts
):
    lines = [
        line("P2", 1, 30.0, "CA", id_shipper=1),
        *[line("P2", 1, 100.0, id_shipper=1, day=JUNE)] * 2,
    ]
    lines.append(line("P29999999", 1, 1.0, id_shipper=1, day=JULY))
    charges = [
        make_charge(1, 1, "FLETE", 500.0),
        make_charge(2, 1, "BONIFICACION", -50.0),
        make_charge(3, 1, "FLETE", 9.0, None),
    ] * 2
    source = extracts(
        parcel_lines=lines,
        parcel_charges=[*charges, make_charge(4, None, "ALMACENAJE", 20.0)],
    )
    assert rows_of(billing.shipper_margin(spark, source)) == [
        (1, "2026-05", 1, 0, 0, 30, -30),
        (1, "2026-06", 2, 2, 450, 200, 250),
        (1, "2026-07", 0, 1, 20, 0, 20),
        (None, "2026-06", 0, 1, 9, 0, 9),
    ]


def test_billing_reconciliation_expects_one_freight_charge_for_closed_parcels_only(
    spark, extracts
):
    charge_types_by_barcode = {
        1: ["FLETE", "SEGURO"],
        2: ["FLETE", "ANULACION", "flete"],
        3: ["FLETE", "FLETE"],
        4: ["ANULACION"],
        5: ["FLETE"],
        6: ["FLETE", "ANULACION"],
    }
    charges = [
        make_charge(
            10 * barcode + n,
            barcode,
            charge_type,
            -10.0 if charge_type == "ANULACION" else 10.0,
        )
        for barcode, charge_types in charge_types_by_barcode.items()
        for n, charge_type in enumerate(charge_types)
    ]
    lines = [
        line("P2", barcode, 1.0, "DV" if barcode < 5 else "CA", id_shipper=2)
        for barcode in charge_types_by_barcode
    ]
    source = extracts(parcel_lines=lines * 2, parcel_charges=charges * 2)
    assert rows_of(billing.billing_reconciliation(spark, source)) == [
        (2, 2, MAY, 0, 0, "NOT BILLED"),
        (3, 2, MAY, 2, 20, "BILLED TWICE"),
        (4, 2, MAY, -1, -10, "OVER CREDITED"),
        (5, 1, None, 1, 10, "NOT CLOSED"),
    ]
