import json
from datetime import date, datetime

import pytest

from parcelyard.cli import available_jobs, main
from parcelyard.rules import DEFAULT_RULES
from parcelyard.sources.tables import MissingTableError
from parcelyard.streaming.live_tables import DIMENSIONS
from tests.helpers import create_df, rows_of, write_extract


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(available_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_publishes_report_with_rule_overrides(
    extracts, warehouse, tmp_path, capsys
):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps({"freight": {"heavy_kg": 1}}))
    path_args = [
        "--source",
        extracts(parcel_lines=[{"peso_utiliza": 2.0}]),
        "--warehouse",
        warehouse.folder,
    ]
    main(["run", "freight_classify", *path_args])
    main(["run", "freight_classify", *path_args, "--rules", str(rules_path)])
    assert rows_of(warehouse.read("gold.freight_classify"), "parcel_type") == [
        ("PQ Grande",)
    ]

    capsys.readouterr()
    main(["unused", "--warehouse", warehouse.folder])
    old_data_path, old_version_path = capsys.readouterr().out.splitlines()
    assert old_version_path.endswith("0001.json")
    assert rows_of(warehouse.spark.read.parquet(old_data_path), "parcel_type") == [
        ("PQ Chico",)
    ]


def test_run_date_is_passed_to_load_job(extracts, warehouse):
    source = extracts(
        scan_events=[
            {"gui_numero": 1, "chk_codigo": "RC", "chk_fecha": datetime(2020, 1, 1)}
        ]
    )
    main(
        [
            "run",
            "shipment_milestones",
            "--source",
            source,
            "--warehouse",
            warehouse.folder,
            "--run-date",
            "2020-02-01",
        ]
    )
    assert warehouse.table_names() == ["silver.shipment_milestones"]
    assert warehouse.read("silver.shipment_milestones").count() == 1


def test_route_load_requires_initialized_warehouse(empty, warehouse):
    command = [
        "run",
        "route_bronze_load",
        "--source",
        warehouse.folder,
        empty,
        "--warehouse",
        warehouse.folder,
    ]
    with pytest.raises(MissingTableError, match="dispatches"):
        main(command)
    main(["init", "--warehouse", warehouse.folder])
    main(command)
    assert len(warehouse.table_names()) == 5


def test_follow_without_interval_processes_available_files_and_exits(
    warehouse, tmp_path
):
    measurement = {
        "codigo": "1",
        "feed": "bench",
        "aud_fecha_proc": datetime(2026, 1, 1),
    }
    write_extract(
        tmp_path / "landing" / "a.parquet", "parcel_measurements", [measurement]
    )
    main(
        [
            "follow",
            "dimensions",
            "--landing",
            str(tmp_path / "landing"),
            "--warehouse",
            warehouse.folder,
        ]
    )
    assert rows_of(DIMENSIONS.read(warehouse), "codigo") == [("1",)]


@pytest.mark.parametrize("partition_by", ["month", None])
def test_compact_merges_small_files(spark, warehouse, partition_by):
    for number in range(2):
        warehouse.table("silver.t", partition_by).append(
            create_df(spark, "month string, n int", [("2026-01", number)])
        )
    main(["compact", "silver.t", "--warehouse", warehouse.folder])
    assert len(warehouse.read("silver.t").inputFiles()) == 1


def test_rule_overrides_are_coerced_and_validated():
    rules = DEFAULT_RULES.override(
        {"routes": {"reports_after": "2027-01-01", "zone_limits_km": [10]}}
    )
    assert (rules.routes.reports_after, rules.routes.zone_limits_km) == (
        date(2027, 1, 1),
        (10,),
    )
    assert rules.freight == DEFAULT_RULES.freight
    with pytest.raises(ValueError, match="no parameter heavy"):
        DEFAULT_RULES.override({"freight": {"heavy": 1}})
    with pytest.raises(ValueError, match="expected a list"):
        DEFAULT_RULES.override({"freight": {"test_accounts": "P1"}})
