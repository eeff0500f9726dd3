"""Near-duplicate text detection by Hamming distance between SimHash fingerprints (Charikar, 2002).

Fingerprints that differ in at most k bits match in at least 8 - k byte positions. An inverted index on positional bytes
generates candidate pairs, and pairs with at least that many matching bytes are then verified.

A single-byte posting list would hold 1/256 of the corpus, so each index key combines enough positional bytes to keep
the lists short. No pair is missed, because the first bytes that a pair shares always form one of the keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    lpad,
    posexplode,
    size,
    xxhash64,
)
from xxhash import xxh64_intdigest

from parcelyard.llm.batches import with_rowwise_columns, map_batches
from parcelyard.llm.linking import connect_in_tiles, union_components, with_component_id
from parcelyard.sources.scratch import materialize

SEED = 42

_FINGERPRINT_BYTES = 8
_MEAN_POSTING_LIST_ROWS = 64
_SHINGLES_PER_BATCH = 65_536


def simhash_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    part_rows: int = 1024,
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint`, `component_id` (minimum id in its connected component) and `kept`.

    Fingerprints share an edge if at most `max_distance` bits differ. Identical fingerprints are indexed once, posting
    lists longer than `part_rows` are compared in tiles, and each task emits only a spanning forest of its edges. In the
    longest lists, pairs that are already connected are skipped (see `linking.connect_in_tiles`).

    Texts are never truncated. Null, empty and blank texts have fingerprint zero and are matched like any other.
    Duplicate rows get identical results. Non-null ids take precedence, so `component_id` is null only if every id in
    the component is null. Empty input produces empty output, and other columns are ignored.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must be below {_FINGERPRINT_BYTES}, or linked fingerprints need not share a byte"
        )
    content = coalesce(col(text_col).cast("binary"), lit(b""))
    texts_df = docs.select(col(id_col).alias("id"), content.alias("content"))
    hashed_df = with_rowwise_columns(
        texts_df,
        col("content"),
        lambda data: (fingerprint(data, shingle_words),),
        "node bigint",
    )
    nodes_df = materialize(hashed_df.drop("content"))

    postings_df = _build_postings(
        nodes_df.select("node").distinct(),
        build_key_masks(nodes_df.count(), max_distance),
    )
    edges_df = connect_in_tiles(
        postings_df,
        ["positions", "bytes"],
        part_rows,
        partial(_find_edges, max_distance=max_distance),
    )
    fingerprint_hex = lpad(lower(F.hex("node")), 2 * _FINGERPRINT_BYTES, "0")
    return with_component_id(nodes_df, edges_df).select(
        col("id").alias("doc_id"),
        fingerprint_hex.alias("fingerprint"),
        "component_id",
        "kept",
    )


def fingerprint(data: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash as a signed integer: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with too few words forms a single shingle.
    """
    words = data.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    votes = np.zeros(8 * _FINGERPRINT_BYTES, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        votes += 2 * np.unpackbits(chunk.view(np.uint8)).reshape(len(chunk), -1).sum(
            axis=0, dtype=np.int32
        ) - len(chunk)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "little", signed=True)


def build_key_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks that select the byte positions of each index key, sized for `num_fingerprints`."""
    key_bytes = 1
    while (
        key_bytes < _FINGERPRINT_BYTES - max_distance
        and num_fingerprints > _MEAN_POSTING_LIST_ROWS * 256**key_bytes
    ):
        key_bytes += 1
    subsets = combinations(range(max_distance + key_bytes), key_bytes)
    masks = (
        bytes(0xFF * (position in positions) for position in range(_FINGERPRINT_BYTES))
        for positions in subsets
    )
    return [int.from_bytes(mask, "little", signed=True) for mask in masks]


def _build_postings(nodes: DataFrame, masks: list[int]) -> DataFrame:
    keys = array(*(col("node").bitwiseAND(lit(mask).cast("bigint")) for mask in masks))
    # Repartition explicitly, or Spark would size these tasks by the fingerprints rather than the exploded postings.
    partitioned_df = nodes.repartition(
        int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        xxhash64("node"),
    )
    return partitioned_df.select("node", posexplode(keys).alias("positions", "bytes"))


def _find_edges(tiles: GroupedData, max_distance: int) -> DataFrame:
    posting_lists_df = (
        tiles.agg(collect_list("node").alias("nodes"))
        .where(size("nodes") > 1)
        .select("nodes")
    )
    return map_batches(
        posting_lists_df,
        partial(_find_spanning_edges, max_distance=max_distance),
        "node bigint, root bigint",
    )


def _find_spanning_edges(batch: pa.RecordBatch, max_distance: int) -> Iterator[tuple]:
    """Compare all pairs in each posting list, one offset at a time, and yield a spanning forest of the matches."""
    sizes = batch["nodes"].value_lengths().to_numpy()
    entries = batch["nodes"].flatten().to_numpy()
    list_ends = np.repeat(np.cumsum(sizes), sizes)
    nodes, node_indices = np.unique(entries, return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.arange(len(entries))
    for offset in count(1):
        left = left[left + offset < list_ends[left]]
        if not len(left):
            break
        diff_bits = (entries[left] ^ entries[left + offset]).view(np.uint64)
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= _FINGERPRINT_BYTES - max_distance)
        matched = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        union_components(roots, node_indices[matched], node_indices[matched + offset])
    is_non_root = roots != np.arange(len(nodes))
    yield nodes[is_non_root], nodes[roots[is_non_root]]
