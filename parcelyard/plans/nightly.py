"""The nightly run: every domain's gold tables in one go, resumable after a failure."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import date
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from parcelyard.operators.columns import union_by_name
from parcelyard.plans.claims.jobs import claims_current_status
from parcelyard.plans.fleet.jobs import fleet_readiness
from parcelyard.plans.freight.jobs import freight_cost_breakdown, piece_rate_settlement
from parcelyard.plans.routes.jobs import route_settlement, unused_vehicle_pay
from parcelyard.plans.sla.jobs import sla_compliance
from parcelyard.plans.workforce.jobs import attendance_score, driver_master
from parcelyard.rules import DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from parcelyard.session import run_concurrently
from parcelyard.sources.files import Folder
from parcelyard.sources.tables import Warehouse

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    """A job, the table it ends in, and the jobs it waits for, each under the argument that takes its table."""

    run: Callable[..., DataFrame]
    table: str
    inputs: Mapping[str, str]


class IncompleteRunError(RuntimeError):
    """Some jobs failed. All that could run without them have finished."""

    def __init__(self, failures: Mapping[str, Exception]):
        super().__init__(f"failed jobs: {', '.join(failures)}; run again to resume")
        self.failures = dict(failures)


def build_nightly_steps(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_date: date,
    rules: Rules,
) -> dict[str, Step]:
    """The jobs of the nightly run, by name."""

    def step(
        job: Callable[..., DataFrame],
        table: str,
        inputs: Mapping[str, str] | None = None,
        **settings,
    ):
        return job.__name__, Step(
            partial(job, spark, source_dir, warehouse_dir, **settings),
            table,
            inputs or {},
        )

    dated = {"run_date": run_date, "rules": rules}
    return dict(
        [
            step(freight_cost_breakdown, "gold.freight_cost_breakdown", rules=rules),
            step(piece_rate_settlement, "gold.piece_rate_settlement", rules=rules),
            step(driver_master, "bronze.driver_master", rules=rules),
            step(
                route_settlement,
                "gold.route_settlement",
                {"drivers": "driver_master"},
                rules=rules,
            ),
            step(
                unused_vehicle_pay,
                "gold.unused_vehicle_pay",
                {"settlement": "route_settlement"},
                rules=rules,
            ),
            step(
                attendance_score,
                "gold.attendance_score",
                {"drivers": "driver_master"},
                **dated,
            ),
            step(fleet_readiness, "gold.fleet_trucks", **dated),
            step(claims_current_status, "gold.claims_current_status"),
            step(sla_compliance, "gold.sla_compliance", **dated),
        ]
    )


def run_steps(
    steps: Mapping[str, Step], warehouse: Warehouse, run_date: date
) -> DataFrame:
    """Run the steps that have not yet succeeded for the run date, each as soon as those it waits for have.

    Returns each `job` with the `attempt` in which it succeeded and the `row_count` of its table. Steps that wait for
    each other are refused.
    """
    TopologicalSorter(
        {name: step.inputs.values() for name, step in steps.items()}
    ).prepare()
    record = Folder(warehouse.spark, f"{warehouse.folder}/_runs/{run_date}")
    attempt = len(record.names("attempt-*.json")) + 1
    record.create_json(f"attempt-{attempt}.json", list(steps))
    succeeded = dict(
        record.read_json(name) for name in record.names("succeeded-*.json")
    )
    ended: dict[str, Future] = {name: Future() for name in steps}
    failures: dict[str, Exception] = {}

    def run(name: str, step: Step) -> None:
        try:
            if name not in succeeded and all(
                ended[job].result() for job in step.inputs.values()
            ):
                step.run(
                    **{
                        argument: warehouse.read(steps[job].table)
                        for argument, job in step.inputs.items()
                    }
                )
                record.create_json(f"succeeded-{name}.json", [name, attempt])
                succeeded[name] = attempt
                _log.info("%s succeeded in attempt %d", name, attempt)
        except Exception as error:
            _log.warning("%s failed in attempt %d: %s", name, attempt, error)
            failures[name] = error
        finally:
            ended[name].set_result(name in succeeded)

    run_concurrently(
        warehouse.spark, [partial(run, name, step) for name, step in steps.items()]
    )
    if failures:
        raise IncompleteRunError(failures) from next(iter(failures.values()))
    return union_by_name(
        warehouse.read(step.table).agg(
            lit(name).alias("job"),
            lit(succeeded[name]).alias("attempt"),
            count("*").alias("row_count"),
        )
        for name, step in steps.items()
    )


def nightly_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Refresh the gold tables of all domains. Called again for a run date, it runs only what is still missing."""
    warehouse = Warehouse(spark, warehouse_dir)
    return run_steps(
        build_nightly_steps(spark, source_dir, warehouse.folder, run_date, rules),
        warehouse,
        run_date,
    )
