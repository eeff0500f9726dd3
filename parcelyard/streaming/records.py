"""Streaming upserts for the claim case, parcel dimension and carrier earnings tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, max_by, struct

from parcelyard.functions.dates import half_month_label
from parcelyard.functions.parsing import whole_number
from parcelyard.functions.values import or_zero
from parcelyard.operators.joins import broadcast_if_few, lookup_join
from parcelyard.operators.selection import first_per_key
from parcelyard.plans.claims.cases import status_rank
from parcelyard.plans.freight.trips import TRIP_KEY, exclude_test_accounts
from parcelyard.plans.network.measurements import (
    MEASUREMENT_KEY,
    latest_measurements,
    filter_valid_measurements,
)
from parcelyard.rules import Rules
from parcelyard.sources.sheets import RECORD_KEY, parse_sheet_records
from parcelyard.sources.tables import Warehouse
from parcelyard.streaming.upserts import BLOCK, KeyedTable, serial_block, append_batch

_PAY_PERIOD = ["legajo_nro", "period"]


def _combine_cases(rows: DataFrame) -> DataFrame:
    # Nulls sort first in a struct, so a record with an unknown status never overwrites one with a ranked status.
    current_record = F.max(struct("status_rank", *RECORD_KEY, "status", "amount"))
    cases = rows.groupBy("case_id", BLOCK).agg(
        current_record.alias("current"), F.sum("records").alias("records")
    )
    return cases.select("case_id", "current.*", "records", BLOCK)


CLAIM_CASES = KeyedTable("gold.live_claim_cases", BLOCK, _combine_cases)


def update_claim_cases(
    warehouse: Warehouse, batch: DataFrame, batch_id: int, rules: Rules
) -> None:
    """Upsert each case's highest-ranked status record and record count from a batch of complete export files."""
    _validate_no_split_files(warehouse, batch, batch_id, rules)
    records = parse_sheet_records(
        batch, "claims", ["case_id", "status", "amount"]
    ).dropna(subset=["case_id"])
    changes = records.select(
        col("case_id").cast("string"),
        status_rank().alias("status_rank"),
        *RECORD_KEY,
        "status",
        "amount",
        lit(1).alias("records"),
        serial_block("case_id", rules.streams),
    )
    CLAIM_CASES.upsert(warehouse, changes, batch_id, rules.streams)


def _validate_no_split_files(
    warehouse: Warehouse, batch: DataFrame, batch_id: int, rules: Rules
) -> None:
    """Raise if a file's header and any of its records arrive in different batches, as those records would be lost."""
    file_log = warehouse.table("silver.claim_files")
    has_header = col("headed")
    batch_files = (
        batch.where(col("sheet") == "claims")
        .groupBy("file_path")
        .agg((F.min("row_no") == 1).alias("headed"))
    )
    if file_log.exists():
        previous_files = file_log.read().withColumnRenamed("headed", "was_headed")
        if split_file := lookup_join(
            previous_files,
            batch_files,
            "file_path",
            "left_semi",
            where=has_header != col("was_headed"),
        ).first():
            raise ValueError(
                f"{split_file.file_path} arrived in parts; deliver each exported file whole"
            )
    append_batch(file_log, batch_files, batch_id, rules.streams)


DIMENSIONS = KeyedTable("gold.live_parcel_dimensions", BLOCK, latest_measurements)


def update_dimensions(
    warehouse: Warehouse, batch: DataFrame, batch_id: int, rules: Rules
) -> None:
    """Upsert the latest measurement per parcel and branch, regardless of arrival order."""
    changes = filter_valid_measurements(batch, rules.network).select(
        *MEASUREMENT_KEY,
        "aud_fecha_proc",
        "id_shipper",
        "peso_final_cubi",
        "alto_cu",
        "largo_cu",
        "ancho_cu",
        serial_block(whole_number("codigo"), rules.streams),
    )
    DIMENSIONS.upsert(warehouse, changes, batch_id, rules.streams)


def _combine_settlements(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*TRIP_KEY, "period").agg(
        *(
            max_by(name, "id_liquidacion").alias(name)
            for name in ("id_liquidacion", "entregadas", "tot_a_pagar")
        ),
        F.sum("settlements").alias("settlements"),
    )


CURRENT_TRIPS = KeyedTable("silver.live_trips", "period", _combine_settlements)
EARNINGS = KeyedTable(
    "gold.live_carrier_earnings",
    "period",
    lambda rows: first_per_key(rows, _PAY_PERIOD, [desc("batch_id")]),
)


def update_earnings(
    warehouse: Warehouse, batch: DataFrame, batch_id: int, rules: Rules
) -> None:
    """Upsert each trip's latest settlement, then recompute earnings for the affected driver pay periods."""
    changes = exclude_test_accounts(
        batch.dropna(subset=TRIP_KEY), rules.freight
    ).select(
        *TRIP_KEY,
        "id_liquidacion",
        "entregadas",
        "tot_a_pagar",
        lit(1).alias("settlements"),
        half_month_label("fecha_caratula").alias("period"),
    )
    CURRENT_TRIPS.upsert(warehouse, changes, batch_id, rules.streams)
    affected_keys = changes.select(*_PAY_PERIOD).distinct()
    periods = {period for (period,) in changes.select("period").distinct().collect()}
    stored_trips = warehouse.table(CURRENT_TRIPS.name).read(periods)
    trips = CURRENT_TRIPS.combine(
        lookup_join(
            stored_trips, broadcast_if_few(affected_keys), _PAY_PERIOD, "left_semi"
        )
    )
    earnings = _aggregate_earnings(trips).withColumn(
        "batch_id", lit(batch_id).cast("bigint")
    )
    EARNINGS.upsert(warehouse, earnings, batch_id, rules.streams)


def _aggregate_earnings(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*_PAY_PERIOD).agg(
        count("*").alias("trips"),
        count_if(col("settlements") > 1).alias("resettled"),
        F.sum(or_zero("entregadas")).alias("delivered"),
        F.sum(or_zero("tot_a_pagar")).alias("earnings"),
    )
