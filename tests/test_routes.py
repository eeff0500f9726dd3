"""Tests for route settlement against hand-calculated expected values."""

from datetime import date

import pytest

from parcelyard.plans.routes import jobs, landing
from parcelyard.sources.tables import MissingTableError
from tests.helpers import master_list_rows, rows_of, sheet

JULY = date(2026, 7, 1)
ROUTE = {"fecha": JULY, "patente": "SDD-AAA", "despachados": 50, "km": 10.0}
DISPATCH = {"fecha": JULY, "patente": "AAA", "subca": "SBRU1", "q_shp": "50"}
RATE = {"ta": "BRU", "desde": date(2026, 2, 1), "corta": "$ 1.000,00"}


@pytest.fixture
def marketplace(extracts):
    """Return a factory that writes extracts from per-row overrides of the defaults, using each route's index as its ID."""

    def write_extracts(routes, rates=({},), dispatches=({},), **extra_tables):
        service_centers = [
            {"svc": f"S{branch}1", "prov_codigo": branch} for branch in ("BRU", "CEI")
        ]
        return extracts(
            route_reports=[
                {**ROUTE, "id_ruta": i, **route} for i, route in enumerate(routes)
            ],
            dispatch_reports=[{**DISPATCH, **dispatch} for dispatch in dispatches],
            master_lists=master_list_rows("service_center", *service_centers)
            + master_list_rows("rate_card", *({**RATE, **r} for r in rates)),
            **extra_tables,
        )

    return write_extracts


def collect_by_route(df, column):
    return [value for _, value in rows_of(df, "id_ruta", column)]


def test_zone_upper_bounds_are_inclusive(spark, marketplace):
    source = marketplace([{"km": km} for km in (50.0, 50.1, 250.0, 251.0, None)])
    assert collect_by_route(jobs.publish_enriched_routes(spark, source), "zone") == [
        1,
        2,
        5,
        6,
        None,
    ]


def test_route_without_dispatch_falls_back_to_home_branch(spark, marketplace):
    other_branch_dispatches = [
        {"subca": "SCEI1", "fecha": date(2026, 6, day)} for day in (1, 2)
    ]
    source = marketplace(
        [{}, {"fecha": date(2026, 7, 2)}, {"patente": "aaa"}],
        dispatches=[{}, {}, {}, *other_branch_dispatches],
    )
    assert collect_by_route(jobs.publish_enriched_routes(spark, source), "branch") == [
        "BRU",
        "CEI",
        None,
    ]


def test_settlement_amount_depends_on_unvisited_percentage(spark, marketplace):
    regular_routes = [{"no_visitado": pct} for pct in (10.0, 10.1, None)]
    ambulance_routes = [
        {"no_visitado": pct, "ambulancia": "AMBULANCIA"}
        for pct in (10.0, 20.0, 21.0, None)
    ]
    source = marketplace(
        [
            *regular_routes,
            *ambulance_routes,
            {**ambulance_routes[0], "fecha": date(2026, 6, 30)},
        ]
    )
    assert collect_by_route(jobs.route_settlement(spark, source), "amount") == [
        1000,
        0,
        1000,
        1000,
        500,
        0,
        None,
        0,
    ]


def test_employee_is_paid_share_of_latest_vehicle_rate(spark, marketplace):
    driver = {
        "id_legajo": 1,
        "legajo_nro": "P1",
        "patente": "aaa",
        "empresa": "EMPLEADO",
        "descripcion": "MOTO  ",
    }
    source = marketplace(
        [{}], rates=[{"moto": "50"}, {"moto": "100", "desde": JULY}], personnel=[driver]
    )
    assert collect_by_route(jobs.route_settlement(spark, source), "amount") == [53]


def test_zone_is_capped_by_rates_effective_on_route_date(spark, marketplace):
    rates = [{"zona": 2}, {"zona": 4, "hasta": date(2026, 6, 30)}]
    source = marketplace(
        [{"km": 300.0}, {"km": 300.0, "fecha": date(2026, 6, 30)}], rates
    )
    assert collect_by_route(jobs.route_rate_match(spark, source), "applied_zone") == [
        2,
        4,
    ]


def test_routes_without_rate_are_reported_with_reason(spark, marketplace):
    routes = [
        {"patente": None},
        {"patente": "BBB"},
        {"fecha": date(2026, 1, 31)},
        {"turno_despacho": "PM2"},
        {},
    ]
    source = marketplace(
        routes,
        [{"ta": "BRU (AM)", "corta": None}],
        [{}, {"patente": "BBB", "subca": "SCEI1"}],
    )
    reasons = collect_by_route(jobs.routes_without_rate(spark, source), "reason")
    assert reasons == ["NO BRANCH", "NO CARD", "NO PERIOD", "NO ZONE OR SHIFT"]


def test_unused_vehicle_is_paid_once_per_day_at_nearest_zone_rate(spark, marketplace):
    requests = [
        ("1", "2/7/2026", "AAA"),
        ("1", "3/7/2026", "AAA"),
        ("2", "2/7/2026", "AAA"),
        ("3", "31/6/2026", "AAA"),
    ]
    rates = [{}, {"zona": 1, "corta": "500"}, {"zona": 2, "corta": "100"}]
    source = marketplace(
        [{}],
        rates,
        sheet_rows=sheet("unused_requests", ["id", "Fecha", "Patente"], *requests),
    )
    assert rows_of(jobs.unused_vehicle_pay(spark, source), "fecha", "amount") == [
        (date(2026, 7, 2), 200)
    ]


def test_bronze_load_preserves_sheet_headers_and_requires_dispatch_table(
    spark, sample, warehouse
):
    with pytest.raises(MissingTableError):
        jobs.route_bronze_load(spark, sample, warehouse.folder)
    landing.create_dispatch_table(warehouse)
    jobs.route_bronze_load(spark, sample, warehouse.folder)
    assert "ENTITY ID _shipment_ route etc_" in warehouse.read("bronze.credits").columns
    assert len(warehouse.table_names()) == 5


def test_reconciliation_covers_route_ids_from_both_systems(spark, marketplace):
    old_date_override = {"fecha": date(2025, 9, 1)}
    dispatch_by_finding = {
        "OK": old_date_override,
        "UNREADABLE": {"q_shp": "Fiorino"},
        "DAY": {"fecha": date(2026, 7, 2)},
        "PLATE": {"patente": "BBB"},
        "PARCELS": {"q_shp": "49"},
    }
    dispatches = [
        {"route_id": i, **row}
        for i, row in enumerate([*dispatch_by_finding.values(), {"fecha": None}])
    ]
    source = marketplace(
        [old_date_override, *[{}] * 6],
        dispatches=[*dispatches, {"route_id": 7, **old_date_override}],
    )
    findings = collect_by_route(
        jobs.report_route_dispatch_reconciliation(spark, source), "finding"
    )
    assert findings == [*dispatch_by_finding, "UNREADABLE", "NO DISPATCH", "NO REPORT"]


@pytest.fixture
def fortnight(marketplace):
    """Write extracts for a driver with a paid and an unpaid route, a trip settled twice, and an unused-vehicle request."""
    trip = {
        "legajo_nro": "P2",
        "prov_codigo": "BRU",
        "fecha_caratula": date(2026, 7, 15),
    }
    credits = [
        [
            "PERIODO",
            "CONCEPTO BILLING",
            "Sucursal",
            "ENTITY ID (shipment, route etc)",
            "TOTAL A PAGAR",
        ],
        ["202607Q1", "unused_vehicles (+)", "BRU", "3", "$ 1.100,50"],
        ["202607Q2", "unused_vehicles (+)", "BRU", "x", "-100,50"],
        ["2026", "unused_vehicles (+)", None, "1", "7"],
        ["202607Q1", "Unused_vehicles (+)", "BRU", "9", "9"],
    ]
    return marketplace(
        [{}, {"no_visitado": 50.0}],
        personnel=[
            {
                "id_legajo": 1,
                "legajo_nro": "P2",
                "ref_estado": "AC",
                "patente": "AAA",
                "empresa": "FLETES",
            }
        ],
        trip_headers=[
            {**trip, "id_liquidacion": i, "tot_a_pagar": amount}
            for i, amount in enumerate([55.0, 70.0])
        ],
        sheet_rows=[
            *sheet(
                "unused_requests", ["id", "Fecha", "Patente"], ["1", "16/7/2026", "AAA"]
            ),
            *sheet("credits", *credits),
        ],
    )


def test_credits_are_filtered_by_exact_billing_concept(spark, fortnight):
    assert rows_of(
        jobs.unused_vehicle_credits(spark, fortnight),
        "row_no",
        "year",
        "month",
        "units",
        "amount",
    ) == [
        (2, "2026", "07", 3, 1100.5),
        (3, "2026", "07", None, -100.5),
        (4, "2026", "", 1, 7.0),
    ]


def test_unused_vehicle_pay_is_reconciled_against_credits(spark, fortnight):
    assert rows_of(jobs.report_unused_vehicle_balance(spark, fortnight)) == [
        ("2026", None, 0, 0, 1, 7, None),
        ("202607", "BRU", 1, 400, 3, 1000, 2.5),
    ]


def test_carrier_payouts_aggregate_by_half_month_and_deduplicate_resettled_trips(
    spark, fortnight
):
    assert rows_of(jobs.report_carrier_payouts(spark, fortnight)) == [
        ("P2", "2026-07 Q1", 1, 70, 2, 1000, 0, 0, 1070),
        ("P2", "2026-07 Q2", 0, 0, 0, 0, 1, 400, 400),
    ]
