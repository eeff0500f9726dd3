"""Merge-on-read tables whose upsert cost scales with batch size rather than table size.

Scans arrive weeks late, so a small batch can affect much of a table, and rewriting that data on every batch would be too
slow. Instead, each batch is appended and merged with existing rows at read time. As loads accumulate in a partition,
size-tiered compaction merges the small ones together, and includes a large load only once they approach its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, length, lit, pmod

from parcelyard.functions.values import ColumnOrName, as_column
from parcelyard.rules import StreamRules
from parcelyard.sources.files import Folder
from parcelyard.sources.tables import Table, Warehouse

BLOCK = "block"

_BLOCK_BITS = 12


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key.

    `combine` reduces rows in the table's schema to one per key, and must be associative and commutative.
    A key must always map to the same partition.
    """

    name: str
    partition_by: str
    combine: Callable[[DataFrame], DataFrame]

    def upsert(
        self,
        warehouse: Warehouse,
        changes: DataFrame,
        batch_id: int,
        rules: StreamRules,
    ) -> None:
        """Upsert a batch of changes exactly once."""
        append_batch(
            warehouse.table(self.name, self.partition_by),
            changes,
            batch_id,
            rules,
            combine=self.combine,
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current row for each key."""
        table = warehouse.table(self.name)
        uncompacted = {
            partition for partition, loads in table.loads().items() if len(loads) > 1
        }
        return table.read(table.partitions() - uncompacted).unionByName(
            self.combine(table.read(uncompacted))
        )


def append_batch(
    table: Table,
    rows: DataFrame,
    batch_id: int,
    rules: StreamRules,
    *,
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    order: Sequence[str] = (),
    files: int | None = None,
) -> None:
    """Append a batch exactly once and compact eligible loads in the same commit. Files are sorted by `order`.

    A batch that targets a single partition needs no shuffle. If `files` gives the target file count, the batch is
    written in input order and only sorted during compaction.
    """
    compaction_candidates = (
        loads
        for loads in table.loads().values()
        if len(loads) >= rules.merge_every_batches
    )
    loads_to_compact = [
        load
        for loads in compaction_candidates
        for load in _select_loads_to_compact(table, loads)
    ]
    if loads_to_compact:
        rows = rows.unionByName(table.read_loads(loads_to_compact))
    rows = combine(rows)
    if files and not loads_to_compact:
        rows = rows.coalesce(files)
    else:
        partition_cols = [table.partition_by] if table.partition_by else []
        rows = rows.hint("rebalance", *partition_cols)
        rows = rows.sortWithinPartitions(*partition_cols, *order) if order else rows
    table.replace_loads(rows, set(loads_to_compact), batch_id=batch_id)


def _select_loads_to_compact(table: Table, loads: list[str]) -> list[str]:
    """Return the loads starting from the first that is at most twice the combined size of all later loads.

    This limits write amplification to O(log n) rewrites per row.
    """
    sizes = [Folder(table.spark, f"{table.path}/{load}").size() for load in loads]
    return next(
        (
            loads[start:]
            for start, size in enumerate(sizes[:-1])
            if size <= 2 * sum(sizes[start + 1 :])
        ),
        [],
    )


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to executor disk for reuse within a batch, and unpersist it on exit.

    Scratch tables last for the lifetime of the application, so they would accumulate in a long-running stream.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def serial_block(serial: ColumnOrName, rules: StreamRules) -> Column:
    """Return a range partition column for sequential keys, so old keys stay in partitions that new batches skip.

    After the first 4,096 blocks, block width doubles as the keys double, which bounds the partition count for outliers.
    """
    block_index = floor(as_column(serial) / rules.serials_per_block)
    width = F.pow(
        2, greatest(length(F.bin(F.abs(block_index))) - _BLOCK_BITS, lit(0))
    ).cast("bigint")
    return (block_index - pmod(block_index, width)).cast("string").alias(BLOCK)
