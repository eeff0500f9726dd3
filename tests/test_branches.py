"""Tests for branch metrics, lookup dimensions and master list gaps, using hand-computed expected values."""

from datetime import date

from parcelyard.plans.branches import jobs
from parcelyard.plans.intake import jobs as intake
from tests.helpers import master_list_rows, rows_of, sheet


def test_period_requires_exact_month_name_and_plausible_year(spark, extracts):
    rows = sheet(
        "monthly",
        ["Mes", "Año"],
        ["Septiembre", " 2026"],
        ["septiembre", "2026"],
        ["Enero", "26"],
    )
    periods_df = jobs.monthly_volume_periods(spark, extracts(sheet_rows=rows))
    assert rows_of(periods_df, "row_no", "month_no", "month_start", "year_month") == [
        (2, "09", date(2026, 9, 1), "202609"),
        (3, None, None, None),
        (4, "01", None, None),
    ]


def test_unit_revenue_is_null_for_zero_or_null_divisor_and_total_skips_nulls(
    spark, extracts
):
    revenue_headers = [
        "Facturación Carga/Descarga",
        "Facturación Ruedas",
        "Facturación Media Milla",
    ]
    rows = sheet(
        "monthly",
        ["Mes", "Total PQ", "PQ Rodados", "Viajes", "Q de MM", *revenue_headers],
        ["Mayo", "200", "150", "4", "2", "$ 1.000,00", "600", "90,50"],
        ["any", "0", "150", None, "2", "10", "20", "#REF!"],
        [None, "1", "1", "1", "1", "1", "1", "1"],
    )
    assert [
        row[5:]
        for row in rows_of(jobs.branch_unit_economics(spark, extracts(sheet_rows=rows)))
    ] == [
        (37.5, 5.0, 150.0, 45.25, 1690.5),
        (None, None, None, None, 30.0),
    ]


def test_vehicle_needs_preserve_source_total_and_do_not_truncate_week(spark, extracts):
    headers = ["AÑO", "SEMANA", "CHICOS", "GRANDES", "NECESIDAD TOTAL"]
    rows = sheet(
        "needs", headers, ["2026", "5", "1", "2", "9"], ["2026", "123"], ["2026", "x"]
    )
    needs_df = jobs.vehicle_needs(spark, extracts(sheet_rows=rows))
    assert rows_of(needs_df, "year_week", "total") == [
        ("202605", 9),
        ("2026123", None),
        (None, None),
    ]


def test_coverage_counts_drivers_present_on_business_days(spark, extracts):
    needs = [
        *[["BRU", "2026", "2", "1"]] * 2,
        ["CEI", "2026", "2", None],
        ["BRU", "2026", "99", "1"],
    ]
    trips = [
        [f"{day}/1/2026", "BRU", driver]
        for driver, day in [("P1", 12), ("P1", 12), ("P2", 12), ("P1", 13), ("P1", 17)]
    ]
    source_dir = extracts(
        sheet_rows=sheet(
            "needs", ["SUCURSALES", "AÑO", "SEMANA", "NECESIDAD TOTAL"], *needs
        )
        + sheet("app_trips", ["createdAt", "alias", "legajo_nro"], *trips),
        master_lists=master_list_rows("holiday", {"fecha": date(2026, 1, 13)}),
    )
    assert rows_of(jobs.vehicle_needs_coverage(spark, source_dir)) == [
        ("BRU", "202602", 2, 4, 2, 0.25),
        ("CEI", "202602", 0, 4, 0, None),
    ]


def test_coordinates_are_split_on_comma_space_delimiter(spark, extracts):
    coordinates = {"A": "-33.5, -66.25, 9", "B": "-33.5,-66.25", "C": "-33.5"}
    rows = master_list_rows(
        "branch",
        *(
            {"prov_codigo": branch, "lat_long": text}
            for branch, text in coordinates.items()
        ),
    )
    assert rows_of(
        jobs.branch_locations(spark, extracts(master_lists=rows)),
        "branch",
        "latitude",
        "longitude",
    ) == [
        ("A", -33.5, -66.25),
        ("B", None, None),
        ("C", -33.5, None),
    ]


def test_lookup_dimensions_drop_duplicates_and_null_codes(spark, extracts):
    master_rows = [
        *master_list_rows(
            "holiday", {"fecha": date(2024, 12, 25)}, {"fecha": date(2025, 1, 1)}
        ),
        *master_list_rows(
            "city",
            {"id_ciudad": 5, "prov_codigo": "BRU"},
            {"id_ciudad": 5},
            {"prov_codigo": "CEI"},
        ),
        *master_list_rows("service_center", {"svc": "SBRU1", "prov_codigo": "BRU"}),
        *master_list_rows("service", {"id_servicio": 4, "nombre": "Salud"}),
        *master_list_rows(
            "sla_target",
            {"id_servicio": 4, "cp": "1000", "sla": 2},
            {"id_servicio": 4, "sla": 3},
        ),
    ]
    source_dir = extracts(
        master_lists=master_rows * 2,
        fleet_documents=[{"cod_tipo_vehiculo": "M", "tipo_vehiculo": "MOTO"}] * 2,
    )
    assert rows_of(intake.publish_lookup_dimensions(spark, source_dir)) == [
        ("city", "5", "BRU"),
        ("city", "5", None),
        ("holiday", "2025-01-01", None),
        ("service", "4", "Salud"),
        ("service_center", "SBRU1", "BRU"),
        ("sla_target", "4 - 1000", "2"),
        ("vehicle_type", "M", "MOTO"),
    ]


def test_reports_missing_values_per_master_list(spark, extracts):
    source_dir = extracts(
        shipments=[
            {"sucursal": "BRU", "id_shipper": 1},
            {"sucursal": "bru", "id_shipper": 1},
            {},
        ],
        scan_events=[{"prov_codigo": "1"}],
        master_lists=master_list_rows("branch", {"prov_codigo": "BRU"}, {})
        + master_list_rows("shipper", {"id_shipper": 1}),
    )
    assert rows_of(intake.master_list_gaps(spark, source_dir)) == [
        ("branch", "1", "scan_events", 1),
        ("branch", "bru", "shipments", 1),
        ("shipper_service", "1", "shipments", 2),
    ]
