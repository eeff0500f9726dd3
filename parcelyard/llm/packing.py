"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Packing is global, but only a length histogram is collected to the driver (see `packing_plan`). Each chunk's position
is then derived from its index among the chunks of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from parcelyard.llm.batches import (
    unflatten_bytes,
    map_batches,
    group_member_indices,
    sanitize_text,
)
from parcelyard.llm.bpe import Vocabulary
from parcelyard.llm.packing_plan import Placement, plan_sequence_packing
from parcelyard.sources.scratch import materialize


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and return its chunks as `doc_id`, `piece`, `start`, `length` and `ids`.

    A document longer than `capacity` tokens is split into full chunks, except that the first may be shorter. A null or
    empty text produces a single one-token chunk. Duplicate rows and rows with null ids are processed normally. Empty
    input returns no rows, and other columns are ignored.
    """

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        token_ids, offsets = vocabulary.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        doc_lengths = np.diff(offsets)
        doc_indices, chunk_indices = group_member_indices(
            (doc_lengths - 1) // capacity + 1
        )
        end = (doc_lengths[doc_indices] - 1) % capacity + 1 + chunk_indices * capacity
        start = np.maximum(end - capacity, 0)
        yield batch["doc_id"].take(
            doc_indices
        ), chunk_indices, start, end - start, unflatten_bytes(
            token_ids, np.append(0, offsets[doc_indices] + end)
        )

    texts = docs.select(
        col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    return map_batches(
        texts,
        chunk_batch,
        f"doc_id {texts.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary",
    )


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add or replace each chunk's `sequence_id` and its `offset` in that sequence. Both are zero-based with no gaps.

    Chunks need a `doc_id`, a `piece` index and a `length` from 1 to `capacity`; other lengths raise `ValueError`. Extra
    columns are passed through, so drop `ids` first if only the layout is needed. Chunks of equal length are ordered by
    their keys, which makes the result independent of partitioning. Duplicate chunks each get their own position.
    """
    spark = chunks.sparkSession
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    length = col("length").cast("bigint")
    histogram = dict(
        chunks.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )

    keyed = chunks.select(
        length.alias("length"), "doc_id", "piece", struct("*").alias("row")
    )
    plan = _broadcast_rows(
        spark, plan_sequence_packing(histogram, capacity), Placement._fields
    )
    relative_index = col("number") - col("first_piece")
    assigned = (
        _number_within_length(keyed, histogram)
        .join(plan, "length")
        .where((relative_index >= 0) & (relative_index < col("pieces")))
    )
    return assigned.select(
        "row.*",
        (
            col("first_sequence")
            + call_function("div", relative_index, col("per_sequence"))
        ).alias("sequence_id"),
        (
            col("first_offset") + relative_index % col("per_sequence") * col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, token `ids`, and its chunks' `doc_ids` and `lengths` in order."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def _number_within_length(chunks: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add `number`, a zero-based row number within each length.

    The n chunks of a given length are hashed into buckets of about n ** (1/3) rows. This keeps window partitions small
    even when chunks include their token ids, and the window across a length's buckets processes only their counts.
    """
    buckets_per_length = [
        (length, ceil(count ** (2 / 3))) for length, count in histogram.items()
    ]
    bucketed = chunks.join(
        _broadcast_rows(chunks.sparkSession, buckets_per_length, ["length", "slices"]),
        "length",
    )
    bucketed = bucketed.withColumn("slice", pmod(xxhash64("doc_id", "piece"), "slices"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "slice")
        .count()
        .select("length", "slice", preceding_count.alias("earlier"))
    )
    index_in_bucket = (
        row_number().over(
            Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
        )
        - 1
    )
    joined = bucketed.withColumn("within", index_in_bucket).join(
        bucket_offsets, ["length", "slice"]
    )
    return joined.withColumn("number", col("earlier") + col("within"))


def _broadcast_rows(
    spark: SparkSession, rows: Sequence[Sequence[int]], column_names: Sequence[str]
) -> DataFrame:
    """Create a broadcast DataFrame from integer rows. Its size is bounded by the sequence capacity."""
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return broadcast(
        spark.createDataFrame(pa.table(list(columns), names=list(column_names)))
    )
