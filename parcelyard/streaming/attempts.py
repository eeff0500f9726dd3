"""Live table of delivery attempts, pairing each out-for-delivery scan with its outcome regardless of arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    lit,
    struct,
    to_date,
    when,
)

from parcelyard.functions.dates import seconds_between
from parcelyard.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from parcelyard.operators.periods import explode_date_range
from parcelyard.operators.selection import first_per_key
from parcelyard.operators.sequences import find_hot_keys, with_next_value
from parcelyard.plans.scan_codes import OUT_FOR_DELIVERY, OUTCOME_CODES
from parcelyard.rules import Rules
from parcelyard.sources.tables import Table, Warehouse
from parcelyard.streaming.upserts import (
    BLOCK,
    KeyedTable,
    computed_once,
    serial_block,
    append_batch,
)

# Partition column of the scan log.
DAY = "day"


def _get_earliest_outcomes(attempts: DataFrame) -> DataFrame:
    return first_per_key(
        attempts, ["id_movimiento"], [asc_nulls_last("closed_at"), "closed_by"]
    )


ATTEMPTS = KeyedTable("gold.live_delivery_attempts", BLOCK, _get_earliest_outcomes)


def update_attempts(
    warehouse: Warehouse, batch: DataFrame, batch_id: int, rules: Rules
) -> None:
    """Pair the batch's scans with each other and with logged scans, and upsert the pairs that involve a new scan.

    A late-arriving scan can only give an attempt an earlier outcome, so the table keeps the earliest. The scan log is
    partitioned by day and sorted by waybill, and only partitions within the horizon of a new scan are read.
    """
    horizon = timedelta(hours=rules.streams.attempt_hours)
    scan_log = warehouse.table("silver.attempt_scans", DAY)
    new_scans = (
        batch.dropna(subset=["gui_numero", "chk_fecha"])
        .where(col("chk_codigo").isin(OUT_FOR_DELIVERY, *OUTCOME_CODES))
        .drop("aud_fecha_proc")
        .withColumn(DAY, to_date("chk_fecha").cast("string"))
    )
    with ExitStack() as stack:
        new_scans = stack.enter_context(computed_once(new_scans))
        scans = new_scans.withColumn("is_new", lit(True))
        if scan_log.exists():
            logged_scans = stack.enter_context(
                computed_once(
                    _filter_scans_within_horizon(scan_log, new_scans, horizon)
                )
            )
            scans = scans.unionByName(logged_scans.withColumn("is_new", lit(False)))

        pairs = pair_attempts(
            scans,
            horizon,
            find_hot_keys(scans, "gui_numero", rules.streams.hot_waybill_scans),
        )
        changes = pairs.select("*", serial_block("id_movimiento", rules.streams))
        ATTEMPTS.upsert(warehouse, changes, batch_id, rules.streams)
        append_batch(scan_log, new_scans, batch_id, rules.streams, order=["gui_numero"])


def pair_attempts(
    scans: DataFrame, horizon: timedelta, hot_waybills: Sequence[int]
) -> DataFrame:
    """Pair each out-for-delivery scan with its waybill's next outcome within the horizon, where either `is_new`."""
    scan_code = col("chk_codigo")
    events = scans.drop(DAY).withColumn("leaves", scan_code == OUT_FOR_DELIVERY)
    outcome = when(
        scan_code.isin(*OUTCOME_CODES),
        struct("chk_fecha", "id_movimiento", "chk_codigo", "is_new"),
    )
    # An outcome with the same timestamp sorts before the attempt, so it cannot close that attempt.
    events_with_next = with_next_value(
        events,
        "gui_numero",
        ["chk_fecha", "leaves", "id_movimiento"],
        outcome,
        hot_waybills,
    )
    closing_scan = when(
        col("next.chk_fecha") - col("chk_fecha") <= horizon, col("next")
    )
    return events_with_next.where(
        col("leaves") & (col("is_new") | closing_scan["is_new"])
    ).select(
        "id_movimiento",
        "gui_numero",
        "prov_codigo",
        col("chk_fecha").alias("left_at"),
        closing_scan["chk_codigo"].alias("outcome"),
        seconds_between("chk_fecha", closing_scan["chk_fecha"]).alias("seconds"),
        closing_scan["chk_fecha"].alias("closed_at"),
        closing_scan["id_movimiento"].alias("closed_by"),
    )


def _filter_scans_within_horizon(
    scan_log: Table, new_scans: DataFrame, horizon: timedelta
) -> DataFrame:
    """Return the logged scans within the pairing horizon of a new scan for the same waybill."""
    earliest = col("chk_fecha") - horizon
    latest = col("chk_fecha") + horizon
    candidate_days = new_scans.withColumn(
        DAY, explode_date_range(to_date(earliest), to_date(latest))
    )
    day = col(DAY).cast("string")
    scan_counts_by_day = dict(
        candidate_days.groupBy(DAY).count().select(day, "count").collect()
    )
    partitions = sorted(scan_log.partitions() & scan_counts_by_day.keys())
    time_bounds = (
        candidate_days.where(day.isin(partitions))
        .groupBy("gui_numero", day.alias(DAY))
        .agg(F.min(earliest).alias("earliest"), F.max(latest).alias("latest"))
    )
    # A day's scan count is an upper bound on its waybill count and can be computed without shuffling the scans.
    if sum(map(scan_counts_by_day.get, partitions)) <= MAX_BROADCAST_ROWS:
        time_bounds = broadcast(time_bounds)
    within_horizon = col("chk_fecha").between(col("earliest"), col("latest"))
    return lookup_join(
        scan_log.read(partitions),
        time_bounds,
        ["gui_numero", DAY],
        "left_semi",
        where=within_horizon,
    )
