from datetime import date

import pytest

from parcelyard.plans import nightly
from parcelyard.plans.routes.sql import ROUTE_SETTLEMENT_SQL, UNUSED_VEHICLE_PAY_SQL
from parcelyard.plans.workforce.attendance_sql import ATTENDANCE_SCORE_SQL
from tests.helpers import assert_matches_sql, rows_of, stopping_before_publishing


def test_retry_runs_only_incomplete_jobs(spark, sample, warehouse):
    with stopping_before_publishing(
        "gold/route_settlement", "failed jobs: route_settlement;"
    ):
        nightly.nightly_refresh(spark, sample, warehouse.folder)
    assert not {"gold.route_settlement", "gold.unused_vehicle_pay"} & set(
        warehouse.table_names()
    )
    files_before_retry = warehouse.read("gold.attendance_score").inputFiles()

    attempts = dict(
        rows_of(
            nightly.nightly_refresh(spark, sample, warehouse.folder), "job", "attempt"
        )
    )

    assert len(attempts) == 9
    assert [job for job, attempt in attempts.items() if attempt == 2] == [
        "route_settlement",
        "unused_vehicle_pay",
    ]
    assert warehouse.read("gold.attendance_score").inputFiles() == files_before_retry
    assert_matches_sql(
        warehouse.read("gold.attendance_score"), sample, ATTENDANCE_SCORE_SQL
    )
    assert_matches_sql(
        warehouse.read("gold.route_settlement"), sample, ROUTE_SETTLEMENT_SQL
    )
    assert_matches_sql(
        warehouse.read("gold.unused_vehicle_pay"), sample, UNUSED_VEHICLE_PAY_SQL
    )


def test_empty_extracts_produce_empty_tables(spark, empty):
    assert set(
        rows_of(nightly.nightly_refresh(spark, empty), "attempt", "row_count")
    ) == {(1, 0)}


def test_completed_jobs_rerun_only_for_new_run_date(spark, warehouse):
    steps = {
        "job": nightly.Step(
            lambda: warehouse.table("gold.t").append(spark.range(1)), "gold.t", {}
        )
    }
    runs = [
        rows_of(nightly.run_steps(steps, warehouse, date(2026, 9, day)))
        for day in (1, 1, 2)
    ]
    assert runs == [[("job", 1, 1)], [("job", 1, 1)], [("job", 1, 2)]]


def test_cyclic_job_dependencies_raise(warehouse):
    steps = {
        name: nightly.Step(print, "gold.t", {"rows": dependency})
        for name, dependency in ["ab", "ba"]
    }
    with pytest.raises(ValueError, match="cycle"):
        nightly.run_steps(steps, warehouse, date(2026, 9, 1))
