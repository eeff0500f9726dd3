"""Streaming aggregates that must count each scan exactly once: waybill milestones and hourly scan counts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from parcelyard.functions.dates import hour_start, month_label
from parcelyard.operators.joins import broadcast_if_few
from parcelyard.plans.scan_codes import DELIVERY_CODES
from parcelyard.plans.sla.shipments import (
    REPEATABLE_MILESTONES,
    get_scan_date_for_codes,
)
from parcelyard.rules import Rules, StreamRules
from parcelyard.sources.history import MAX_ROWS_PER_FILE, MONTH
from parcelyard.sources.tables import Warehouse
from parcelyard.streaming.upserts import BLOCK, KeyedTable, serial_block, append_batch

QUARANTINE_TABLE = "bronze.quarantined_scans"

# The ledger stores arrival time as an interval since the epoch. Spark pushes interval predicates down to Parquet,
# which skips files and pages using their statistics; a timestamp_ntz predicate would require a full scan.
_ARRIVAL_COLUMN = "arrived_since_1970"


@contextmanager
def unseen_scans(
    warehouse: Warehouse,
    ledger: str,
    batch: DataFrame,
    batch_id: int,
    rules: StreamRules,
) -> Iterator[DataFrame]:
    """Yield scans deduplicated within and across batches, and record them in the ledger if the `with` block succeeds.

    A redelivered scan is an exact duplicate, including its arrival time. The ledger therefore partitions scan IDs by
    each batch's arrival date range, and only IDs within this batch's time range are read: almost none, unless files
    arrive out of order. Batches from the same day are compacted incrementally, so folder count scales with days.
    """
    ledger_table = warehouse.table(ledger, partition_by="days")
    arrival_time = col("aud_fecha_proc")
    min_arrival, max_arrival, row_count = batch.agg(
        F.min(arrival_time), F.max(arrival_time), count("*")
    ).first()
    if min_arrival is None:
        yield batch
        return

    if ledger_table.exists() and _ARRIVAL_COLUMN not in ledger_table.read([]).columns:
        # One-time migration for ledgers that still store timestamps.
        ledger_table.replace(_to_ledger_entries(ledger_table.read()))

    scans = batch.distinct()
    first_day = str(min_arrival.date())
    last_day = str(max_arrival.date())
    overlapping_partitions = [
        days
        for days in ledger_table.partitions()
        if days[:10] <= last_day and first_day <= days[-10:]
    ]
    if overlapping_partitions:
        in_range = col(_ARRIVAL_COLUMN).between(
            _interval_since_epoch(lit(str(min_arrival))),
            _interval_since_epoch(lit(str(max_arrival))),
        )
        processed_ids = (
            ledger_table.read(overlapping_partitions)
            .where(in_range)
            .select("id_movimiento")
        )
        scans = scans.join(
            broadcast_if_few(processed_ids, skip_if_none=True),
            "id_movimiento",
            "left_anti",
        )
    yield scans
    entries = _to_ledger_entries(
        batch.withColumn("days", lit(f"{first_day}_{last_day}"))
    )
    append_batch(
        ledger_table,
        entries,
        batch_id,
        rules,
        order=[_ARRIVAL_COLUMN],
        files=ceil(row_count / MAX_ROWS_PER_FILE),
    )


def _to_ledger_entries(scans: DataFrame) -> DataFrame:
    return scans.select(
        "id_movimiento",
        _interval_since_epoch(col("aud_fecha_proc")).alias(_ARRIVAL_COLUMN),
        "days",
    )


def _interval_since_epoch(timestamp: Column) -> Column:
    return timestamp.cast("timestamp_ntz") - lit("1970-01-01").cast("timestamp_ntz")


def _combine_milestones(rows: DataFrame) -> DataFrame:
    combined = rows.groupBy("gui_numero", BLOCK).agg(
        *(F.max(name).alias(name) for name in REPEATABLE_MILESTONES),
        F.min("fecha_dl").alias("fecha_dl"),
        F.max(struct("last_time", "last_scan", "last_code")).alias("last"),
        F.sum("scans").alias("scans"),
    )
    return combined.select("*", "last.*").drop("last")


MILESTONES = KeyedTable("gold.live_milestones", BLOCK, _combine_milestones)


def update_milestones(
    warehouse: Warehouse, batch: DataFrame, batch_id: int, rules: Rules
) -> None:
    """Upsert each waybill's milestones, latest scan and scan count from a batch."""
    with unseen_scans(
        warehouse, "silver.scans_in_milestones", batch, batch_id, rules.streams
    ) as scans:
        changes = scans.dropna(subset=["gui_numero", "chk_fecha"]).select(
            "gui_numero",
            *(
                get_scan_date_for_codes(code).alias(name)
                for name, code in REPEATABLE_MILESTONES.items()
            ),
            get_scan_date_for_codes(*DELIVERY_CODES).alias("fecha_dl"),
            col("chk_fecha").alias("last_time"),
            col("id_movimiento").alias("last_scan"),
            col("chk_codigo").alias("last_code"),
            lit(1).alias("scans"),
            serial_block("gui_numero", rules.streams),
        )
        MILESTONES.upsert(warehouse, changes, batch_id, rules.streams)


def _combine_counts(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("prov_codigo", "hour_start", "chk_codigo", MONTH)
    return grouped.agg(
        F.sum("scans").alias("scans"), F.sum("late_scans").alias("late_scans")
    )


HOURLY_COUNTS = KeyedTable("gold.live_hourly_scans", MONTH, _combine_counts)


def update_hourly_counts(
    warehouse: Warehouse, batch: DataFrame, batch_id: int, rules: Rules
) -> None:
    """Update counts per branch, hour and code, quarantining scans that lack a timestamp or exceed the lateness limit."""
    delay = col("aud_fecha_proc") - col("chk_fecha")
    is_rejected = delay.isNull() | (
        delay > timedelta(days=rules.streams.rejected_after_days)
    )
    with unseen_scans(
        warehouse, "silver.scans_in_hourly_counts", batch, batch_id, rules.streams
    ) as scans:
        append_batch(
            warehouse.table(QUARANTINE_TABLE),
            scans.where(is_rejected),
            batch_id,
            rules.streams,
        )
        changes = scans.where(~is_rejected).select(
            "prov_codigo",
            hour_start("chk_fecha").alias("hour_start"),
            "chk_codigo",
            month_label("chk_fecha").alias(MONTH),
            lit(1).alias("scans"),
            (delay > timedelta(hours=rules.streams.late_after_hours))
            .cast("int")
            .alias("late_scans"),
        )
        HOURLY_COUNTS.upsert(warehouse, changes, batch_id, rules.streams)
