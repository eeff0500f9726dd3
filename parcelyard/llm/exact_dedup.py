"""Exact deduplication by comparing chunk manifests: the ordered hashes of a text's content-defined chunks.

Full texts are never shuffled. Manifests are about 1% of the size of the texts. A hash that occurs only once cannot
have a collision, so only chunks with repeated hashes are shuffled for byte-for-byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    size,
)

from parcelyard.llm.batches import with_rowwise_columns, map_batches
from parcelyard.llm.sieve import MAX_BLOOM_FILTER_BYTES, split_by_bloom_filter
from parcelyard.operators.joins import lookup_join
from parcelyard.sources.scratch import materialize

_WINDOW_BYTES = 8
# 2**64 divided by the golden ratio, the usual multiplier of Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = 2048,
    id_bytes: int = 16,
    sieve_bytes: int = MAX_BLOOM_FILTER_BYTES,
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the largest id with the same text), `group_size`, `kept` and `text_sha256` per row.

    Texts of any length are compared byte for byte, and null is treated as empty. Chunks average about `chunk_bytes`.
    Chunk hashes start at `id_bytes` bytes and double in size until there are no collisions. A Bloom filter of at most
    `sieve_bytes` selects the chunks to compare; a smaller filter increases the shuffle but does not affect the result.

    Duplicate rows are each counted and get the same result. Non-null ids take precedence, so `keep_id` is null only if
    all ids in the group are null. Empty input returns no rows, and other columns are ignored.
    """
    content = coalesce(col(text_col).cast("binary"), lit(b""))
    texts = docs.select(col(id_col).alias("doc_id"), content.alias("content"))
    manifests = _build_chunk_manifests(texts, chunk_bytes, id_bytes)
    while not _find_hash_collisions(
        _extract_chunks(texts, chunk_bytes, id_bytes), manifests, sieve_bytes
    ).isEmpty():
        id_bytes *= 2
        manifests = _build_chunk_manifests(texts, chunk_bytes, id_bytes)

    groups = manifests.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return lookup_join(manifests, groups, "recipe").select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def split_chunks(data: bytes, chunk_bytes: int) -> Iterator[bytes]:
    """Split into content-defined chunks using a sliding-window hash, so an edit changes only nearby chunks."""
    min_size = max(chunk_bytes // 4, _WINDOW_BYTES)
    max_size = 16 * min_size
    windows = np.ndarray(
        max(len(data) - _WINDOW_BYTES + 1, 0), "<u8", data, strides=(1,)
    )
    boundaries = np.append(
        np.flatnonzero(windows * _HASH_MULTIPLIER < 2**64 // (3 * min_size))
        + _WINDOW_BYTES,
        len(data),
    )
    start = 0
    while start < len(data):
        end = min(
            boundaries[boundaries.searchsorted(min(start + min_size, len(data)))],
            start + max_size,
        )
        yield data[start:end]
        start = end


def _hash_chunk(chunk: bytes, id_bytes: int) -> bytes:
    return blake2b(chunk, digest_size=id_bytes).digest()


def _build_chunk_manifests(
    texts: DataFrame, chunk_bytes: int, id_bytes: int
) -> DataFrame:
    def compute_hashes(data: bytes) -> tuple[list[bytes], bytes]:
        return [
            _hash_chunk(chunk, id_bytes) for chunk in split_chunks(data, chunk_bytes)
        ], sha256(data).digest()

    hashed = with_rowwise_columns(
        texts, col("content"), compute_hashes, "recipe array<binary>, sha256 binary"
    )
    return materialize(hashed.drop("content"))


def _extract_chunks(texts: DataFrame, chunk_bytes: int, id_bytes: int) -> DataFrame:
    def hash_distinct_chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
        chunks = list(
            {
                chunk
                for data in batch["content"].to_pylist()
                for chunk in split_chunks(data, chunk_bytes)
            }
        )
        yield [_hash_chunk(chunk, id_bytes) for chunk in chunks], chunks

    return map_batches(
        texts.select("content"), hash_distinct_chunks, "identifier binary, chunk binary"
    )


def _find_hash_collisions(
    chunks: DataFrame, manifests: DataFrame, sieve_bytes: int
) -> DataFrame:
    """Compare the chunks of repeated hashes by content, and return the hashes shared by multiple distinct chunks."""
    hash_counts = (
        manifests.select(explode("recipe").alias("identifier"))
        .groupBy("identifier")
        .count()
    )
    candidates, _ = split_by_bloom_filter(
        chunks,
        materialize(hash_counts.where(col("count") > 1).select("identifier")),
        sieve_bytes,
    )
    distinct_counts = candidates.groupBy("identifier").agg(
        size(collect_set("chunk")).alias("contents")
    )
    return materialize(distinct_counts.where(col("contents") > 1))
