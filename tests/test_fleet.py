"""Tests for the fleet compliance jobs, using hand-calculated expected results."""

from datetime import date, timedelta

from parcelyard.plans.fleet import jobs, sql
from tests.helpers import (
    assert_matches_sql,
    master_list_rows,
    rows_of,
    stopping_before_publishing,
)

TODAY = date(2027, 3, 1)


def entity(entity_type, entity_id, **fields):
    return {
        "entidad": entity_type,
        "numero": entity_id,
        "inhabilitado": False,
        **fields,
    }


def document(entity_type, entity_id, days_to_expiry, name="Seguro"):
    expiry = None if days_to_expiry is None else TODAY + timedelta(days=days_to_expiry)
    return {
        "entidad": entity_type,
        "id_tabla": entity_id,
        "descripcion_documentacion": name,
        "fecha_vto": expiry,
        "obligatorio": True,
    }


def test_document_status_depends_on_days_to_expiry(spark, extracts):
    source = extracts(
        fleet_documents=[
            document("Semis", n, days) for n, days in enumerate([None, -1, 0, 10, 11])
        ]
    )
    statuses = rows_of(
        jobs.publish_document_status(spark, source, run_date=TODAY), "id", "status"
    )
    assert [status for _, status in statuses] == [
        "NO CARGADO",
        "VENCIDO",
        "POR_VENCER",
        "POR_VENCER",
        "OK",
    ]


def test_satellite_certificate_is_optional_only_for_known_non_satellite_branches(
    spark, extracts
):
    source = extracts(
        fleet_entities=[
            entity("Camiones", n, observaciones=note)
            for n, note in enumerate(["base Bruma", "CEI", None])
        ],
        fleet_documents=[
            document("Camiones", n, -1, "Certificado Satelital ") for n in range(3)
        ],
        master_lists=master_list_rows("satellite_branch", {"prov_codigo": "BRU"}, {})
        + master_list_rows(
            "alias", {"observaciones": "base Bruma", "prov_codigo": "BRU"}
        )
        * 2,
    )
    assert [
        flag
        for _, flag in rows_of(
            jobs.publish_document_status(spark, source), "id", "mandatory"
        )
    ] == ["TRUE", "FALSE", "TRUE"]


def test_truck_readiness_requires_driver_documents_but_ignores_expired_trailer_documents(
    spark, extracts
):
    source = extracts(
        fleet_entities=[
            entity("Camiones", 1, cod_chofer=1, nro_semi=1),
            entity("Camiones", 2, cod_chofer=2),
        ],
        fleet_documents=[
            document("Camiones", 1, 5),
            document("Camiones", 2, 99),
            document("Choferes", 1, 99),
            document("Semis", 1, -1),
        ],
    )
    readiness = rows_of(
        jobs.fleet_readiness(spark, source, run_date=TODAY),
        "numero",
        "trailer_status",
        "ready",
    )
    assert readiness == [(1, "NO OK", "OK"), (2, None, "NO OK")]


def test_driver_assignment_picks_lowest_truck_id_in_numeric_order(spark, extracts):
    trucks = [
        entity("Camiones", truck_id, cod_chofer=1, inhabilitado=truck_id == 2)
        for truck_id in (2, 9, 10)
    ]
    source = extracts(
        fleet_entities=[*trucks, entity("Choferes", 1), entity("Choferes", 2)]
    )
    assignments = rows_of(
        jobs.publish_driver_assignments(spark, source), "numero", "trucks", "assigned"
    )
    assert assignments == [(1, 2, "Camiones - 9"), (2, 0, "SIN CAMION ASIGNADO")]


def test_route_report_counts_expired_documents_without_renewal(spark, extracts):
    expiries = [("Seguro", -30), ("Seguro", 2), ("VTV", 0), ("Cédula", None)]
    source = extracts(
        fleet_entities=[entity("Camiones", 1, patente="aaa")],
        fleet_documents=[
            document("Camiones", 1, days, name) for name, days in expiries
        ],
        route_reports=[
            {"id_ruta": n, "fecha": TODAY + timedelta(days=n), "patente": "SDD-AAA"}
            for n in range(4)
        ],
    )
    routes = rows_of(
        jobs.report_routes_with_expired_documents(spark, source),
        "id_ruta",
        "lapsed",
        "days_overdue",
    )
    assert routes == [(1, 1, 1), (2, 1, 2), (3, 2, 3)]


def test_readiness_forecast_starts_at_current_ready_count(spark, messy):
    daily_totals = rows_of(
        jobs.report_fleet_readiness_forecast(spark, messy)
        .groupBy("day")
        .sum("ready_trucks")
    )
    ready_counts = [count for _, count in daily_totals]
    assert (
        ready_counts[0]
        == jobs.fleet_readiness(spark, messy).where("ready = 'OK'").count()
        > 0
    )
    assert ready_counts == sorted(ready_counts, reverse=True)


def test_silver_failure_blocks_gold_and_rerun_recovers(spark, sample, warehouse):
    with stopping_before_publishing("silver/fleet_trucks"):
        jobs.fleet_readiness(spark, sample, warehouse.folder)
    assert not [name for name in warehouse.table_names() if name.startswith("gold")]

    assert_matches_sql(
        jobs.fleet_readiness(spark, sample, warehouse.folder),
        sample,
        sql.FLEET_READINESS_SQL,
    )
    assert_matches_sql(
        warehouse.read("gold.fleet_drivers"), sample, sql.DRIVER_ASSIGNMENTS_SQL
    )
    assert_matches_sql(
        warehouse.read("gold.fleet_documents"), sample, sql.DOCUMENT_STATUS_SQL
    )
    assert len(warehouse.table_names()) == 15


def test_lists_only_enabled_carriers_and_trailers_with_status_for_carriers_only(
    spark, extracts
):
    carriers = [entity("Transportistas", n, registro_activo=n == 1) for n in (1, 2, 3)]
    trailers = [
        entity("Semis", 1),
        entity("Semis", 2, inhabilitado=True),
        entity("Semis", 3, inhabilitado=None),
    ]
    documents = [
        {
            "entidad": entity_type,
            "id_tabla": n,
            "obligatorio": True,
            "descripcion_documentacion": "Seguro",
            "fecha_vto": expiry,
        }
        for entity_type in ("Transportistas", "Semis")
        for n, expiry in [(1, date(2020, 1, 1)), (2, date(2030, 1, 1))]
    ]
    source = extracts(
        fleet_entities=[*carriers, *trailers, entity("Camiones", 1)],
        fleet_documents=documents,
    )
    assert rows_of(
        jobs.publish_active_carriers_and_trailers(spark, source),
        "id",
        "active",
        "status",
    ) == [
        ("Semis - 1", None, None),
        ("Transportistas - 1", "TRUE", "NO OK"),
        ("Transportistas - 2", "FALSE", "OK"),
        ("Transportistas - 3", "FALSE", None),
    ]
