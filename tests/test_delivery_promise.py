"""Tests for the lead time, backlog and calendar jobs, using hand-calculated expected results."""

from datetime import date, datetime

from parcelyard.plans.calendars import jobs as calendars
from parcelyard.plans.sla import jobs
from tests.helpers import master_list_rows, rows_of

HEALTH_LINE = [
    *master_list_rows("shipper_service", {"id_shipper": 1, "id_servicio": 4}),
    *master_list_rows("sla_target", {"id_servicio": 4, "cp": "1000", "sla": 2}),
]


def september_date(day):
    return date(2026, 9, day)


def make_parcel(parcel_id, created_day, **fields):
    ids = {
        "id_informes_test": parcel_id,
        "gui_numero": parcel_id,
        "cli_codigo": str(parcel_id),
        "id_shipper": 1,
    }
    return {
        **ids,
        "linea": "PAQUETERIA",
        "sucursal": "BRU",
        "cp": "1000",
        "fecha_ge": september_date(created_day),
        **fields,
    }


def make_scan(parcel_id, scan_code, day):
    return {
        "gui_numero": parcel_id,
        "chk_codigo": scan_code,
        "chk_fecha": datetime(2026, 9, day, 23, 59),
    }


def test_sla_compliance_for_delivery_and_first_visit(spark, extracts):
    shipments = [
        make_parcel(1, 10, dld_chk_fecha=september_date(9)),
        make_parcel(2, 10, dld_chk_fecha=september_date(12)),
        make_parcel(3, 10, dld_chk_fecha=september_date(11), dld_chk_codigo="NT"),
        make_parcel(4, 10, dld_chk_fecha=date(1900, 1, 1), cp="2000"),
        make_parcel(5, 10, cli_codigo="1"),
    ]
    scans = [
        make_scan(1, "DL", 9),
        make_scan(3, "EI", 13),
        make_scan(3, "DL", 14),
        make_scan(4, "DL", 12),
        make_scan(2, "dl", 11),
    ]
    result_df = jobs.sla_compliance(
        spark,
        extracts(shipments=shipments, scan_events=scans, master_lists=HEALTH_LINE),
    )
    assert rows_of(
        result_df,
        "shipment_key",
        "delivery_days",
        "visit_days",
        "delivery_result",
        "visit_result",
    ) == [
        ("1-1", 0, None, "CUMPLE SLA ENTREGA", "NO CUMPLE SLA 1° VISITA"),
        ("1-2", None, 2, "NO CUMPLE SLA ENTREGA", "CUMPLE SLA 1° VISITA"),
        ("1-3", 3, 3, "NO CUMPLE SLA ENTREGA", "NO CUMPLE SLA 1° VISITA"),
        ("1-4", 2, 2, "CP sin SLA", "CP sin SLA"),
    ]


def test_business_days_exclude_weekends_and_holidays(spark, extracts):
    intervals = {
        "over a weekend": (4, 7),
        "to a holiday": (11, 14),
        "backwards": (7, 4),
        "past the calendar": (18, 21),
    }
    shipments = [
        make_parcel(n, 1, fecha_pi=september_date(start))
        for n, (start, _) in enumerate(intervals.values())
    ]
    source = extracts(
        shipments=[*shipments, make_parcel(4, 20)],
        scan_events=[
            make_scan(n, "AS", end) for n, (_, end) in enumerate(intervals.values())
        ],
        master_lists=HEALTH_LINE
        + master_list_rows("holiday", {"fecha": september_date(14)}) * 2,
    )
    business_days = rows_of(
        jobs.report_sla_business_days(spark, source),
        "id_informes_test",
        "pickup_to_branch",
    )
    assert business_days == [(0, 1), (1, 0), (2, None), (3, None), (4, None)]


def test_backlog_counts_open_and_overdue_parcels_per_day(spark, extracts):
    shipments = [
        make_parcel(1, 26, vto_sla_servicio=september_date(27)),
        make_parcel(2, 27, vto_sla_servicio=september_date(20)),
        make_parcel(3, 1, fecha_ge=date(2020, 1, 1), gui_numero=None),
    ]
    source = extracts(
        shipments=shipments,
        scan_events=[make_scan(1, "DV", 30), make_scan(2, "DL", 25)],
    )
    backlog = rows_of(
        jobs.open_parcel_backlog(spark, source),
        "day",
        "open_parcels",
        "overdue_parcels",
    )
    assert [counts for _, *counts in backlog] == [
        *[[1, 0]] * 96,
        [2, 0],
        [2, 0],
        [2, 1],
        [2, 1],
        [1, 0],
    ]


def test_operational_week_uses_year_of_its_monday(spark, empty):
    week_by_date = dict(
        rows_of(
            calendars.publish_operational_calendar(spark, empty), "fecha", "year_week"
        )
    )
    assert len(week_by_date) == 3652
    assert [
        week_by_date[date(2026, 1, 1)],
        week_by_date[date(2026, 1, 5)],
        week_by_date[date(2035, 12, 31)],
    ] == ["202552", "202601", "203553"]


def test_reporting_calendar_period_labels(spark, extracts):
    calendar_df = calendars.publish_reporting_calendar(
        spark, extracts(shipments=[make_parcel(1, 30)], master_lists=HEALTH_LINE)
    )
    labels = ("2026 - 40", "Tri3 - 2026", "Sem 2 - 2026", "Bi 5 - 2026", "Cu 3 - 2026")
    assert rows_of(calendar_df) == [
        (september_date(30), 1, 1, 2026, 9, "septiembre", 40, *labels)
    ]


def test_scorecard_counts_in_transit_parcels_against_on_time_rate(spark, extracts):
    source = extracts(
        shipments=[
            *(make_parcel(n, 7) for n in range(4)),
            make_parcel(4, 13, cp="2000"),
            make_parcel(5, 14, cp="2000"),
        ],
        scan_events=[
            make_scan(0, "DL", 8),
            make_scan(1, "DL", 9),
            make_scan(2, "DL", 12),
            make_scan(4, "DL", 23),
        ],
        master_lists=HEALTH_LINE,
    )
    assert rows_of(jobs.report_sla_scorecard(spark, source)) == [
        ("Sin Agrupar", september_date(7), 5, 4, 2, 0.5, 2, 10),
        ("Sin Agrupar", september_date(14), 1, 0, 0, None, None, None),
    ]


def test_shippers_are_published_with_label_address_and_group(spark, extracts):
    named_shipper = {"id_shipper": 1, "nombre": "Sur", "direccion": "\tPje. Gavilán 4 "}
    source = extracts(
        master_lists=[
            *master_list_rows(
                "shipper",
                named_shipper,
                {"id_shipper": 2},
                *({"id_shipper": 3, "nombre": name} for name in "ZA")
            ),
            *master_list_rows("member", *({"id_shipper": n} for n in (1, 1, 2))),
            *master_list_rows("paper", *({"id_shipper": n} for n in (1, 1, 9))),
            *master_list_rows(
                "shipper_group",
                *({"id_shipper": 3, "grupo": name} for name in ("Salud", "Farma", None))
            ),
        ]
    )
    assert rows_of(jobs.publish_shipper_directory(spark, source)) == [
        (1, "1 - Sur", "PJE GILÁN 4", "SI"),
        (2, "2", None, "NO"),
    ]
    assert rows_of(jobs.publish_shipper_groups(spark, source)) == [
        (1, "Sur", "Sin Agrupar", "SI"),
        (2, None, "Sin Agrupar", "NO"),
        (3, "A", "Farma", "NO"),
    ]
