"""History tables: source copies with a load date, partitioned by month and refreshed only over a trailing window."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    lit,
    pmod,
)

from parcelyard.functions.dates import month_label
from parcelyard.operators.columns import union_by_name
from parcelyard.sources.tables import Table

# The partition column of every history table.
MONTH = "month"

MAX_ROWS_PER_FILE = 1_000_000


class EmptyWindowError(RuntimeError):
    """The source has no rows in the refresh window, which suggests a failed extract rather than a lack of activity."""


class NewColumnsError(ValueError):
    """The source has columns that are missing from the history table's schema."""


def bootstrap_history(
    history: Table, source: DataFrame, date_column: str, run_date: date
) -> bool:
    """Run an initial full load if the history table does not exist, and return whether it ran."""
    if history.exists():
        return False
    history.replace(
        _compact_small_files(_add_load_metadata(source, date_column, run_date))
    )
    return True


def refresh_window(
    history: Table,
    source: DataFrame,
    date_column: str,
    run_date: date,
    window_days: int,
    *,
    accept_new_columns: bool = True,
) -> None:
    """Reload the rows dated `window_days` before the run date or later from the source.

    Dates in the window that are no longer in the source are deleted; older and undated rows are unchanged. Only month
    partitions that overlap the window are read and rewritten as compacted files, and the commit is atomic.
    """
    if history.partition_by != MONTH:
        raise ValueError(f"{history.path} is not divided by {MONTH}")
    start = run_date - timedelta(days=window_days)
    incoming = _add_load_metadata(
        source.where(col(date_column) >= start), date_column, run_date
    )
    first_month = f"{start:%Y-%m}"
    before_window = history.read([first_month]).where(col(date_column) < start)

    new_columns = [
        name for name in incoming.columns if name not in before_window.columns
    ]
    if new_columns and not accept_new_columns:
        raise NewColumnsError(f"{history.path} has no column {', '.join(new_columns)}")
    if incoming.isEmpty():
        raise EmptyWindowError(
            f"the source of {history.path} has no {date_column} from {start} on"
        )

    affected_months = {
        month
        for month in history.partitions()
        if month is not None and month >= first_month
    }
    history.replace_partitions(
        _compact_small_files(union_by_name([before_window, incoming])), affected_months
    )


def _compact_small_files(df: DataFrame) -> DataFrame:
    """Rebalance by month to avoid small files: a small month goes to one task, and a large one to several."""
    return df.hint("rebalance", MONTH)


def _add_load_metadata(df: DataFrame, date_column: str, run_date: date) -> DataFrame:
    return df.withColumns({"loaded_on": lit(run_date), MONTH: month_label(date_column)})


def get_file_stats(table: Table) -> DataFrame:
    """Return each partition's data file count (`files`), `row_count` and maximum rows per file (`largest`)."""
    row_index = col("_row")
    by_partition = table.read_with_origin().groupBy(_partition_column(table))
    return by_partition.agg(
        count_if(row_index == 0).alias("files"),
        count("*").alias("row_count"),
        F.max(row_index + 1).alias("largest"),
    )


def compact(table: Table, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> None:
    """Rewrite partitions that have an oversized file or at least twice as many files as needed.

    Each partition gets one task per output file, so a large partition is not bottlenecked on a single task.
    """
    target_files = {}
    for partition, file_count, row_count, largest_file_rows in get_file_stats(
        table
    ).collect():
        min_files = ceil(row_count / max_rows_per_file)
        if file_count >= 2 * min_files or largest_file_rows > max_rows_per_file:
            target_files[partition] = min_files
    if not target_files:
        return

    position = array_position(
        lit([value or "" for value in target_files]),
        coalesce(_partition_column(table), lit("")),
    )
    task_count = element_at(lit(list(target_files.values())), position.cast("int"))
    task_offset = element_at(
        lit([0, *accumulate(target_files.values())]), position.cast("int")
    )
    # Distributing by source file and row index avoids skew even for identical rows, and is deterministic on retry.
    task_id = task_offset + pmod(F.hash("_file") + col("_row"), task_count)
    repartitioned = table.read_with_origin(target_files).repartitionById(
        sum(target_files.values()), task_id.cast("int")
    )
    table.replace_partitions(
        repartitioned.drop("_file", "_row"),
        target_files,
        max_rows_per_file=max_rows_per_file,
    )


def _partition_column(table: Table) -> Column:
    return col(table.partition_by) if table.partition_by else lit(None).cast("string")
