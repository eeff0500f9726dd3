"""Tests for the scan log export and estimates, plus hand-computed cases for the network tables."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from parcelyard.plans.network import jobs, scans, sql
from parcelyard.sources.extracts import ExtractReader
from tests.helpers import master_list_rows, rows_of, run_sql, settings, sheet


@pytest.mark.parametrize("most_files", [scans.MAX_EXPORT_FILES, 3])
def test_exported_positions_are_sequential_in_filename_order(
    spark, messy, warehouse, monkeypatch, most_files
):
    monkeypatch.setattr(scans, "MAX_EXPORT_FILES", most_files)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        exported_df = jobs.export_sorted_scans(spark, messy, warehouse.folder)
    files = sorted(Path(warehouse.folder).rglob("*.parquet"))
    positions = [
        position
        for path in files
        for position in pq.ParquetFile(path).read()["position"].to_pylist()
    ]
    assert 1 < len(files) <= most_files and positions == list(
        range(exported_df.count())
    )


def test_waybill_estimates_are_within_five_percent(spark, messy):
    estimated = rows_of(jobs.estimate_waybills_per_branch_week(spark, messy))
    exact = rows_of(run_sql(messy, sql.EXACT_WEEKLY_WAYBILLS_SQL))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(estimated_row[3] - exact_row[3]) <= max(2, 0.05 * exact_row[3])
        for estimated_row, exact_row in zip(estimated, exact)
    )


def test_delivery_time_quantiles_are_observed_values_within_rank_tolerance(
    spark, messy
):
    estimated = rows_of(jobs.estimate_delivery_time_quantiles(spark, messy))
    exact = rows_of(run_sql(messy, sql.SORTED_DELIVERY_TIMES_SQL))
    assert [row[:3] for row in estimated] == [
        (branch, month, len(times)) for branch, month, times in exact
    ]
    for (_, _, count, *values), (_, _, times) in zip(estimated, exact):
        for value, quantile in zip(values, scans.QUANTILES.values()):
            min_rank = bisect_left(times, value) + 1
            max_rank = bisect_right(times, value)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_slicing_hot_waybill_does_not_change_branch_links(spark, messy):
    scans_df = ExtractReader(spark, messy).table("scan_events")
    assert rows_of(
        scans.build_branch_links(scans_df, 3, hot_waybill_scans=500)
    ) == rows_of(scans.build_branch_links(scans_df, 3))


def test_parcel_dimensions_keep_latest_valid_measurement_per_branch(spark, extracts):
    start = datetime(2025, 9, 30)
    measurements = [
        ("BRU", "bench", 7003, start, 1.0),
        ("BRU", "sorter", 7003, datetime(2026, 1, 1), 2.0),
        ("CEI", "sorter", 1, start, 3.0),
        ("CEI", "sorter_bi", None, datetime(2026, 1, 1), -1.0),
        ("DUN", "bench", 1, datetime(2025, 9, 29, 23, 59), 5.0),
    ]
    columns = ["ciu_codigo", "feed", "id_shipper", "aud_fecha_proc", "peso_final_cubi"]
    rows = [
        {"codigo": "1", "equipo": " M1 ", **dict(zip(columns, values))}
        for values in measurements
    ]
    latest_df = jobs.parcel_dimensions(spark, extracts(parcel_measurements=rows * 2))
    assert rows_of(latest_df, "sucursal", "equipo", "total_peso") == [
        ("BRU", "M1", 1.0),
        ("CEI", "M1", -1.0),
    ]


def test_linehaul_trip_requires_own_consignment_with_exact_departure_match(
    spark, extracts
):
    join_keys = ["Estado", "Operacion", "Nro_Viaje", "Fecha_Salida_Viaje"]
    trips = [
        ["F", "A", str(n), f"{day}/9/2025 08:00:00"]
        for n, day in enumerate([30, 29, 30, 30])
    ]
    consignments = [
        [*trip, "Troncales Propios"]
        for trip in (trips[0], trips[0], trips[1], [*trips[2][:3], "30/9/2025"])
    ]
    rows = sheet(
        "linehaul",
        [*join_keys, "A_Pagar", "Km"],
        *([*trip, "$ 1.500,25", "far"] for trip in trips),
    )
    rows += sheet(
        "consignments", [*join_keys, "CLIENTE"], *consignments, [*trips[3], "Otro"]
    )
    linehaul_df = jobs.linehaul_trips(spark, extracts(sheet_rows=rows))
    assert rows_of(linehaul_df, "nro_viaje", "departure", "a_pagar", "km") == [
        ("0", date(2025, 9, 30), 1500.25, None)
    ]


def test_volume_table_includes_parcels_and_postal_items(spark, extracts):
    parcel = {"linea": "PAQUETERIA", "fecha_ge": date(2026, 1, 1), "sucursal": "BRU"}
    postal = {
        "linea": "POSTAL",
        "aud_fecha_proc": date(2025, 12, 1),
        "id_ciudad_destino": 5,
    }
    items = [{**parcel, "peso_tomado": 0.0}, parcel, postal]
    items += [
        {**parcel, "fecha_ge": date(1900, 1, 1)},
        {**postal, "aud_fecha_proc": date(2025, 11, 30)},
    ]
    source = extracts(
        shipments=[{"id_informes_test": n, **item} for n, item in enumerate(items)],
        master_lists=master_list_rows(
            "city",
            *({"id_ciudad": 5, "prov_codigo": branch} for branch in ("DUN", "CEI")),
        ),
    )
    assert rows_of(
        jobs.publish_volume_by_due_date(spark, source),
        "id_informes_test",
        "line",
        "branch",
        "weight",
    ) == [
        (0, "Paquetería", "BRU", 1.0),
        (1, "Paquetería", "BRU", None),
        (2, "Postal", "CEI", 1.0),
    ]


def test_only_first_outcome_per_waybill_counts_as_first_attempt(spark, extracts):
    events = [
        (1, "ER", 6),
        (1, "DL", 7),
        (1, "DL", 7),
        (2, "CA", 8),
        (2, "DL", 14),
        (3, "NT", 13),
        (4, "EI", 9),
    ]
    rows = [
        {
            "id_movimiento": n,
            "gui_numero": waybill,
            "chk_codigo": code,
            "chk_fecha": datetime(2026, 9, day),
        }
        for n, (waybill, code, day) in enumerate(events)
    ]
    assert rows_of(
        jobs.report_first_attempt_success(spark, extracts(scan_events=rows))
    ) == [(None, date(2026, 9, 7), 4, 2, 1, 1, 0.5)]
