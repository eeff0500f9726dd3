"""Live table definitions and the streaming queries that update them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from parcelyard.rules import DEFAULT_RULES, Rules
from parcelyard.sources.schemas import EXTRACT_SCHEMAS
from parcelyard.sources.tables import Warehouse
from parcelyard.streaming import attempts, records, scans


@dataclass(frozen=True)
class LiveTable:
    """A streaming table, defined by its source extract, micro-batch handler, read function and output columns."""

    name: str
    extract: str
    apply_batch: Callable[[Warehouse, DataFrame, int, Rules], None]
    current_rows: Callable[[Warehouse], DataFrame]
    columns: tuple[str, ...]

    def follow(
        self,
        landing_dir: str,
        warehouse: Warehouse,
        *,
        every: str | None = None,
        max_files_per_batch: int | None = None,
        rules: Rules = DEFAULT_RULES,
    ) -> StreamingQuery:
        """Start or resume the streaming query over the Parquet files arriving in `landing_dir`.

        If `every` sets a trigger interval, such as `"5 minutes"`, the query keeps running. Otherwise it processes the
        available files and stops. The checkpoint is stored in the warehouse and must stay in sync with the tables:
        never reset one without the other.
        """
        reader = warehouse.spark.readStream.schema(
            EXTRACT_SCHEMAS[self.extract]
        ).option("recursiveFileLookup", True)
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.apply_batch(
                Warehouse(batch.sparkSession, warehouse.folder), batch, batch_id, rules
            )

        writer = reader.parquet(str(landing_dir)).writeStream.foreachBatch(
            process_batch
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.start(
            checkpointLocation=f"{warehouse.folder}/_streams/{self.name}"
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.current_rows(warehouse).select(*self.columns)


MILESTONES = LiveTable(
    "milestones",
    "scan_events",
    scans.update_milestones,
    scans.MILESTONES.read,
    (
        "gui_numero",
        "fecha_rc",
        "fecha_as",
        "fecha_dv",
        "fecha_dl",
        "last_code",
        "last_time",
        "scans",
    ),
)
HOURLY_COUNTS = LiveTable(
    "hourly_counts",
    "scan_events",
    scans.update_hourly_counts,
    scans.HOURLY_COUNTS.read,
    ("prov_codigo", "hour_start", "chk_codigo", "scans", "late_scans"),
)
ATTEMPTS = LiveTable(
    "attempts",
    "scan_events",
    attempts.update_attempts,
    attempts.ATTEMPTS.read,
    ("id_movimiento", "gui_numero", "prov_codigo", "left_at", "outcome", "seconds"),
)
CLAIM_CASES = LiveTable(
    "claim_cases",
    "sheet_rows",
    records.update_claim_cases,
    records.CLAIM_CASES.read,
    ("case_id", "status", "status_rank", "amount", "records"),
)
DIMENSIONS = LiveTable(
    "dimensions",
    "parcel_measurements",
    records.update_dimensions,
    records.DIMENSIONS.read,
    (
        "codigo",
        "ciu_codigo",
        "aud_fecha_proc",
        "id_shipper",
        "peso_final_cubi",
        "alto_cu",
        "largo_cu",
        "ancho_cu",
    ),
)
EARNINGS = LiveTable(
    "earnings",
    "trip_headers",
    records.update_earnings,
    records.EARNINGS.read,
    ("legajo_nro", "period", "trips", "resettled", "delivered", "earnings"),
)

LIVE_TABLES = {
    table.name: table
    for table in (
        MILESTONES,
        HOURLY_COUNTS,
        ATTEMPTS,
        CLAIM_CASES,
        DIMENSIONS,
        EARNINGS,
    )
}
