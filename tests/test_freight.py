"""Tests for the freight cost and piece rate jobs, using hand-calculated expected results."""

from datetime import date

from parcelyard.plans.freight import jobs
from parcelyard.rules import DEFAULT_RULES
from tests.helpers import assert_rows, master_list_rows, rows_of, sheet

TRIP = {"legajo_nro": "P1", "prov_codigo": "ALV", "fecha_caratula": date(2025, 11, 1)}


def make_single_line_trips(extracts, *headers):
    """Write extracts with one trip per header (ten pieces by default) and one delivered line keyed by its index."""
    trips = [
        {**TRIP, "legajo_nro": f"P{n}", "id_liquidacion": n, "entregadas": 10, **h}
        for n, h in enumerate(headers)
    ]
    lines = [
        {
            **{key: trip[key] for key in TRIP},
            "id_pieza": n,
            "chk_codigo": "DL",
            "p_pagado": 1.0,
        }
        for n, trip in enumerate(trips)
    ]
    return extracts(trip_headers=trips, parcel_lines=lines)


def test_multiple_settlements_and_surcharge_versions_do_not_duplicate_lines(
    spark, extracts
):
    surcharge = {
        "prov_codigo": "ALV",
        "zona": 2,
        "tot_zona": 1.0,
        "desde": date(2025, 1, 1),
    }
    source = extracts(
        trip_headers=[
            {**TRIP, "id_liquidacion": 1, "tot_zona": 5.0},
            {**TRIP, "id_liquidacion": 2, "tot_zona": 90.0},
        ],
        parcel_lines=[
            {**TRIP, "zona": 2, "chk_codigo": code} for code in ("CA", "DL", "DV")
        ],
        master_lists=master_list_rows(
            "zone_surcharge", surcharge, {**surcharge, "hasta": TRIP["fecha_caratula"]}
        ),
    )
    costs_df = jobs.freight_cost_breakdown(spark, source)
    assert rows_of(costs_df, "chk_codigo", "zone_share") == [
        ("CA", 0),
        ("DL", 30),
        ("DV", 30),
    ]


def test_trips_with_colliding_concatenated_ids_are_not_joined(spark, extracts):
    source = extracts(
        trip_headers=[{**TRIP, "id_liquidacion": 1, "entregadas": 3}],
        parcel_lines=[{**TRIP, "legajo_nro": "P1A", "prov_codigo": "LV"}],
    )
    assert rows_of(
        jobs.report_freight_lines(spark, source), "trip_id", "id_liquidacion", "piezas"
    ) == [("P1ALV20251101", None, 0)]


def test_minimum_and_day_rate_shares_depend_on_vehicle_type(spark, extracts):
    pay = {
        "cal_min": "SI",
        "tot_a_pagar": 1000.0,
        "tot_pagado": 800.0,
        "tot_liqui": 500.0,
        "peaje": 100.0,
    }
    vehicle_types = ["NO APLICA", "CAMIONETA GRANDE", "CHASIS", "CHASIS 6/8 PALLETS"]
    headers = [{**pay, "tipo_vehiculo": vehicle_type} for vehicle_type in vehicle_types]
    source = make_single_line_trips(extracts, *headers, {**headers[0], "entregadas": 0})
    shares = rows_of(
        jobs.report_freight_minimum_day_rate(spark, source),
        "id_pieza",
        "minimum_share",
        "day_rate_share",
    )
    assert shares == [
        (0, 20, None),
        (1, 0, 20),
        (2, 0, 40),
        (3, 20, 40),
        (4, None, None),
    ]


def test_productivity_threshold_is_relaxed_from_effective_date_except_in_strict_branches(
    spark, extracts
):
    bonus_trip = {"tot_a_pagar": 1100.0, "productividad": "92"}
    penalty_trip = {"tot_a_pagar": 900.0}
    source = make_single_line_trips(
        extracts,
        bonus_trip,
        {**bonus_trip, "fecha_caratula": date(2025, 10, 31)},
        {**bonus_trip, "prov_codigo": "bru"},
        {**penalty_trip, "productividad": "0.80"},
        {**penalty_trip, "productividad": "0.79"},
        {**penalty_trip, "productividad": "s/d"},
        {**penalty_trip, "productividad": "s/d", "cal_min": "SI"},
    )
    shares = rows_of(
        jobs.report_freight_productivity_share(spark, source),
        "id_pieza",
        "productivity_share",
    )
    assert_rows(shares, enumerate([10, 0, 0, 0, -10, None, 0]))


def test_surcharges_for_heavy_pharmacy_parcel_with_absent_recipient(spark, extracts):
    line = {
        **TRIP,
        "chk_codigo": "CA",
        "tarifa_base": 100.0,
        "p_pagado": 1.0,
        "peso_utiliza": 35.0,
        "farma": "SI",
    }
    lines = [
        {**line, "id_producto": 148, "costo_paq": cost} for cost in (30.0, -30.0, None)
    ]
    surcharges_df = jobs.report_freight_surcharges(
        spark, extracts(parcel_lines=lines)
    ).drop("id_pieza", "chk_codigo")
    assert_rows(
        rows_of(surcharges_df),
        [(0, 10.5, 3, 30, 7.5), (0, 0, 0, 0, 0), (0, None, None, None, None)],
    )


def test_thresholds_and_id_lists_are_configurable(spark, extracts):
    source = extracts(parcel_lines=[{"id_shipper": 5, "peso_utiliza": 30.0}])
    rules = DEFAULT_RULES.override({"freight": {"heavy_kg": 30, "bulky_shippers": [5]}})
    assert rows_of(jobs.freight_classify(spark, source)) == [
        (None, 5, "PQ Chico", "Logística")
    ]
    assert rows_of(jobs.freight_classify(spark, source, rules=rules)) == [
        (None, 5, "PQ Grande", "Bigger")
    ]


def test_piece_rate_pay_applies_minimum_and_is_null_without_rate(spark, extracts):
    trips = [
        ("20/07/2026", "60"),
        ("20/07/2026", "64"),
        ("1/1/2027", "70"),
        ("19/07/2026", "80"),
        ("20/07/2026", "?"),
    ]
    source = extracts(
        parcel_lines=[
            {
                "legajo_nro": "P2",
                "fecha_caratula": date(2026, 7, 20),
                "tarifa_base": rate,
            }
            for rate in (90.0, 100.0)
        ],
        sheet_rows=sheet(
            "piece_trips", ["fecha_caratula", "entregadas"], *trips, ("15/07/2026", "1")
        ),
    )
    pay = rows_of(jobs.piece_rate_settlement(spark, source), "entregadas", "total_pay")
    assert pay == [(60, 3264), (64, 3264), (70, 3570), (80, None), (None, None)]


def test_bronze_load_is_idempotent(spark, sample, warehouse):
    first_run_rows = rows_of(jobs.load_freight_bronze(spark, sample, warehouse.folder))
    assert_rows(
        rows_of(jobs.load_freight_bronze(spark, sample, warehouse.folder)),
        first_run_rows,
    )
    assert len(warehouse.table_names()) == 4
