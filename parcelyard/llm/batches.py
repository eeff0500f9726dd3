"""Helpers for running vectorized code on executors over size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def with_batch_columns(
    df: DataFrame, source: Column, func: Callable[[pa.Array], Sequence], schema_ddl: str
) -> DataFrame:
    """Add the columns in `schema_ddl` using an Arrow UDF.

    `func` takes a batch of `source` values and returns one array per new column. Only `source` is sent to Python.
    """
    _limit_batch_size(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_batch(values: pa.Array) -> pa.Array:
        return _to_record_batch(func(values), schema).to_struct_array()

    # Mark the UDF as nondeterministic, or Spark would re-evaluate it for each filter on its output.
    batch_udf = arrow_udf(process_batch, schema_ddl).asNondeterministic()
    temp_col = f"_{uuid4().hex}"
    fields = {name: col(temp_col)[name] for name in schema.names}
    return df.withColumn(temp_col, batch_udf(source)).withColumns(fields).drop(temp_col)


def with_rowwise_columns(
    df: DataFrame, source: Column, func: Callable[..., tuple], schema_ddl: str
) -> DataFrame:
    """Add columns like `with_batch_columns`, but with a `func` that maps a single value to a tuple."""
    return with_batch_columns(
        df, source, lambda values: list(zip(*map(func, values.to_pylist()))), schema_ddl
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Sequence]], schema_ddl: str
) -> DataFrame:
    """Apply `func` to each Arrow batch. It yields zero or more results, each one array per column of `schema_ddl`."""
    _limit_batch_size(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for arrays in func(batch):
                yield _to_record_batch(arrays, schema)

    return df.mapInArrow(process_partition, schema_ddl)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the `len(values) + 1` offsets into them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at the given element offsets into a binary array. Inverse of `flatten_bytes`."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous groups to cumulative offsets starting at 0."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def group_member_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within the group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def _limit_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless the user set one, as vectorized code needs many times that size in memory."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def _to_record_batch(arrays: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = arrays or [[]] * len(schema)
    return pa.record_batch(
        [
            pa.array(values, field.type)
            for values, field in zip(arrays, schema, strict=True)
        ],
        schema,
    )
