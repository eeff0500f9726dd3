from datetime import date
from math import ceil

import pytest
from pyspark.sql.functions import col, date_add, lit, when

from parcelyard.plans.freight.jobs import (
    load_freight_bronze,
    run_freight_pipeline,
    settlement_day_histories,
    trip_day_histories,
)
from parcelyard.sources import history
from parcelyard.sources.history import MONTH, EmptyWindowError, NewColumnsError
from tests.helpers import create_df, rows_of, stopping_before_publishing

AUGUST = date(2026, 8, 31)
SEPTEMBER = date(2026, 9, 30)
BEFORE_WINDOW = date(2026, 8, 25)
WINDOW_START = date(2026, 8, 26)
NEXT_MONTH = date(2026, 10, 2)
FIRST_LOAD = [(BEFORE_WINDOW, 1), (WINDOW_START, 1), (NEXT_MONTH, 1), (None, 1)]


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("silver.history", MONTH)
    assert history.bootstrap_history(
        table, create_df(spark, "day date, n int", FIRST_LOAD), "day", AUGUST
    )
    return table


def test_bootstrap_skips_existing_table(spark, table):
    assert not history.bootstrap_history(
        table, create_df(spark, "day date, n int", []), "day", SEPTEMBER
    )
    assert rows_of(table.read(), "day", "n") == FIRST_LOAD


def test_bootstrap_writes_one_file_per_small_partition(spark, warehouse):
    day_col = date_add(lit(date(2026, 1, 1)), (col("id") % 90).cast("int"))
    source_df = spark.range(0, 900, numPartitions=8).select(day_col.alias("day"))
    table = warehouse.table("silver.h", MONTH)
    history.bootstrap_history(table, source_df, "day", AUGUST)
    assert rows_of(history.get_file_stats(table), "files") == [(1,)] * 3


def test_refresh_overwrites_only_the_window_and_is_idempotent(spark, table):
    source_df = create_df(
        spark,
        "day date, n int",
        [(BEFORE_WINDOW, 2), (WINDOW_START, 2), (WINDOW_START, 2), (None, 2)],
    )
    for _ in range(2):
        history.refresh_window(table, source_df, "day", SEPTEMBER, 35)
        assert rows_of(table.read(), "day", "n", "loaded_on") == [
            (BEFORE_WINDOW, 1, AUGUST),
            (WINDOW_START, 2, SEPTEMBER),
            (WINDOW_START, 2, SEPTEMBER),
            (None, 1, AUGUST),
        ]
    assert rows_of(history.get_file_stats(table), MONTH, "files") == [
        ("2026-08", 1),
        (None, 1),
    ]


def test_empty_window_raises_and_leaves_table_unchanged(spark, warehouse, table):
    with pytest.raises(EmptyWindowError):
        history.refresh_window(
            table,
            create_df(spark, "day date, n int", [(BEFORE_WINDOW, 2)]),
            "day",
            SEPTEMBER,
            35,
        )
    assert rows_of(warehouse.read("silver.history"), "day", "n") == FIRST_LOAD


def test_refresh_evolves_schema_only_when_allowed(spark, table):
    evolved_df = create_df(
        spark, "note string, day date, n int", [("new", SEPTEMBER, 2)]
    )
    with pytest.raises(NewColumnsError, match="note"):
        history.refresh_window(
            table, evolved_df, "day", SEPTEMBER, 35, accept_new_columns=False
        )
    history.refresh_window(table, evolved_df, "day", SEPTEMBER, 35)
    assert rows_of(table.read(), "day", "note") == [
        (BEFORE_WINDOW, None),
        (SEPTEMBER, "new"),
        (None, None),
    ]


def test_interrupted_refresh_does_not_lose_or_duplicate_rows(spark, warehouse, table):
    source_df = create_df(spark, "day date, n int", [(SEPTEMBER, 2)])
    with stopping_before_publishing("history"):
        history.refresh_window(table, source_df, "day", SEPTEMBER, 35)
    assert rows_of(warehouse.read("silver.history"), "day", "n") == FIRST_LOAD

    history.refresh_window(
        warehouse.table("silver.history"), source_df, "day", SEPTEMBER, 35
    )
    assert rows_of(warehouse.read("silver.history"), "day", "n") == [
        (BEFORE_WINDOW, 1),
        (SEPTEMBER, 2),
        (None, 1),
    ]


def test_compaction_preserves_data_and_minimizes_file_count_with_identical_rows(
    spark, warehouse
):
    table = warehouse.table("silver.history", MONTH)
    month_col = when(col("id") % 10 > 1, "2026-01").when(col("id") % 10 == 1, "2026-02")
    for _ in range(4):
        table.append(
            spark.range(0, 130, numPartitions=3).select(
                month_col.alias(MONTH), lit("same").alias("value")
            )
        )
    original_rows = rows_of(table.read())

    with stopping_before_publishing("history"):
        history.compact(table, max_rows_per_file=100)
    assert rows_of(warehouse.read("silver.history")) == original_rows

    history.compact(table, max_rows_per_file=100)
    assert rows_of(table.read()) == original_rows
    for _, file_count, row_count, max_file_rows in history.get_file_stats(
        table
    ).collect():
        assert file_count == ceil(row_count / 100) and max_file_rows <= 100

    compacted_files = sorted(table.read().inputFiles())
    history.compact(table, max_rows_per_file=100)
    assert sorted(table.read().inputFiles()) == compacted_files


@pytest.mark.parametrize(
    "job, old_day",
    [(trip_day_histories, BEFORE_WINDOW), (settlement_day_histories, WINDOW_START)],
)
def test_freight_histories_apply_corrections_only_within_refresh_window(
    spark, extracts, warehouse, job, old_day
):
    def make_source(amount, with_headers=True):
        date_rows = [
            {"fecha_caratula": day, "fecha_liquidacion": day}
            for day in (old_day, AUGUST)
        ]
        headers = [{**row, "tot_a_pagar": amount} for row in date_rows if with_headers]
        return extracts(
            trip_headers=headers,
            parcel_lines=[{**row, "costo_paq": amount} for row in date_rows],
        )

    job(spark, make_source(1.0), warehouse.folder, run_date=AUGUST)
    assert rows_of(
        job(spark, make_source(2.0), warehouse.folder, run_date=SEPTEMBER)
    ) == [
        (name, *totals)
        for name in ("parcel_lines", "trip_headers")
        for totals in [(old_day, AUGUST, 1, 1.0), (AUGUST, SEPTEMBER, 1, 2.0)]
    ]
    with pytest.raises(EmptyWindowError, match="trip_headers"):
        job(
            spark,
            make_source(3.0, with_headers=False),
            warehouse.folder,
            run_date=SEPTEMBER,
        )


def settled(trip_date, settlement_id, cost):
    """Return a trip header and its single delivered parcel line."""
    trip = {"legajo_nro": "P1", "prov_codigo": "BRU", "fecha_caratula": trip_date}
    line = {
        **trip,
        "id_pieza": trip_date.day,
        "chk_codigo": "DL",
        "costo_paq": cost,
        "p_pagado": 1.0,
    }
    return {**trip, "id_liquidacion": settlement_id}, line


def test_histories_can_be_refreshed_from_bronze_tables(spark, extracts, warehouse):
    header, line = settled(AUGUST, 1, 5.0)
    load_freight_bronze(
        spark, extracts(trip_headers=[header], parcel_lines=[line]), warehouse.folder
    )
    assert rows_of(trip_day_histories(spark, warehouse.folder, warehouse.folder)) == [
        ("parcel_lines", AUGUST, SEPTEMBER, 1, 5.0),
        ("trip_headers", AUGUST, SEPTEMBER, 1, None),
    ]


def test_gold_costs_match_histories_and_are_unchanged_by_failed_runs(
    spark, extracts, warehouse
):
    def run_pipeline(run_date, headers, lines):
        source = extracts(trip_headers=headers, parcel_lines=lines)
        run_freight_pipeline(spark, source, warehouse.folder, run_date=run_date)

    def read_gold_costs():
        return rows_of(
            warehouse.read("gold.freight_cost_breakdown"),
            "id_liquidacion",
            "loaded_on",
            "real_cost",
        )

    run_pipeline(
        AUGUST, *zip(settled(BEFORE_WINDOW, 1, 10.0), settled(WINDOW_START, 2, 10.0))
    )
    headers, lines = zip(
        settled(BEFORE_WINDOW, 3, 20.0), settled(WINDOW_START, 4, 20.0)
    )
    with pytest.raises(EmptyWindowError, match="parcel_lines"):
        run_pipeline(SEPTEMBER, headers, lines[:1])
    assert rows_of(
        warehouse.read("silver.trip_headers_by_fecha_caratula"), "id_liquidacion"
    ) == [(1,), (2,)]
    with stopping_before_publishing("parcel_lines_by_fecha_caratula"):
        run_pipeline(SEPTEMBER, headers, lines)
    assert read_gold_costs() == [(1, AUGUST, 10.0), (2, AUGUST, 10.0)]

    run_pipeline(SEPTEMBER, headers, lines)
    assert read_gold_costs() == [(1, AUGUST, 10.0), (4, SEPTEMBER, 20.0)]
    assert rows_of(warehouse.read("gold.freight_trips"), "id_liquidacion") == [
        (1,),
        (4,),
    ]
