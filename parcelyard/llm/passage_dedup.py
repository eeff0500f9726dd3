"""Passage deduplication by hashing normalised units: paragraphs, lines, sentences within lines, or words.

Only digests and offsets are grouped. A text is shuffled only to join it to its spans: those to remove or report, and
those that need a word-level comparison.
"""

from __future__ import annotations

import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from parcelyard.llm.batches import with_rowwise_columns, map_batches, sanitize_text
from parcelyard.llm.sieve import MAX_BLOOM_FILTER_BYTES, split_by_bloom_filter
from parcelyard.llm.word_runs import stretches, hash_word_ngrams
from parcelyard.operators.joins import lookup_join
from parcelyard.sources.scratch import materialize

# Each pattern matches the single whitespace character that ends a unit. A capital letter also starts a sentence,
# because passages are often pasted into a line with no preceding full stop.
UNIT_DELIMITERS = {
    "paragraph": r"\n(?=[^\S\n]*\n)",
    "line": r"\n",
    "sentence": r"\s(?:(?=\p{Lu})|(?<=[.!?…]\s)|(?<=\n))",
}

# 96 bits in total: across a trillion passages, the probability of any collision is below 1 in 100,000.
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_SPANS_TYPE = "array<struct<start: int, end: int>>"

_HOT_DIGEST_MIN_ROWS = 1_000
_MAX_HOT_DIGESTS = 200_000
_SAMPLING_INTERVAL = 100
# An input batch can produce one passage per word, so output is chunked to limit the Python objects held in memory.
_PASSAGES_PER_BATCH = 10_000


def remove_repeated_passages(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    bloom_filter_bytes: int = MAX_BLOOM_FILTER_BYTES,
    report_lines: bool = False,
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, the `removed` spans of the original and `removed_chars` for each row.

    Units are compared after NFKC normalisation, case folding and whitespace collapsing. A unit shorter than
    `min_words` words is hashed with enough neighbours to reach that length, so consecutive units are removed only if
    they total at least that many words and previously occurred together. The first occurrence is kept, ordered by id
    (nulls last) and then by offset, so duplicates within a text are also removed. Spans are end-exclusive code point
    offsets. A Bloom filter of at most `bloom_filter_bytes` selects the texts to shuffle; its size does not affect
    results.

    `unit` is a key of `UNIT_DELIMITERS`, or "word" for whitespace-delimited tokens. In word mode, every duplicate
    passage of at least `min_words` words is removed, regardless of line or sentence boundaries.

    `report_lines` adds `repeated_lines`: the original span of every complete line seen earlier, regardless of length.
    Reporting a line does not remove it, since headings and greetings recur in texts that are not duplicates.

    Null, empty and blank texts are returned unchanged, and long texts are never truncated. Rows with the same id and
    text count as one document and get the same result. Empty input gives empty output, and other columns are ignored.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = docs.select(
        col(id_col).alias("doc_id"),
        F.hash(text_col).alias("text_hash"),
        col(text_col).alias("text"),
    )
    if unit == "word":
        duplicates = _find_duplicate_ngrams(texts, min_words, bloom_filter_bytes)
    else:
        duplicates = _find_duplicate_units(texts, unit, min_words)
    spans = (
        _collect_spans_and_lines(duplicates, _find_duplicate_units(texts, "line", 1))
        if report_lines
        else _collect_spans(duplicates)
    )
    return _remove_document_spans(texts, materialize(spans), bloom_filter_bytes)


def _find_duplicate_units(texts: DataFrame, unit: str, min_words: int) -> DataFrame:
    delimiter = regex.compile(UNIT_DELIMITERS[unit])
    return _select_duplicates(
        _flag_passages_to_keep(
            _extract_passages(
                texts,
                lambda text: _find_minimal_passages(
                    list(_split_units(text, delimiter)), min_words
                ),
            )
        )
    )


def _find_duplicate_ngrams(
    texts: DataFrame, min_words: int, bloom_filter_bytes: int
) -> DataFrame:
    """Return spans covering exactly the duplicate n-grams of `min_words` words, without shuffling a digest per word.

    Equal n-grams fall in segments with the same anchor. A fully duplicated segment is resolved by its single digest.
    Remaining segments that still share an anchor, such as those at passage boundaries, are compared n-gram by n-gram.
    """
    segments = _extract_passages(
        texts, partial(stretches, length=min_words), "anchor bigint", "runs int"
    )
    candidates, _ = split_by_bloom_filter(
        segments,
        materialize(_find_shared_anchors(segments, min_words)),
        bloom_filter_bytes,
    )
    flagged = materialize(_flag_passages_to_keep(candidates))
    distinct = flagged.where("stays")
    unresolved = materialize(
        _collect_spans(
            lookup_join(
                distinct, _find_shared_anchors(distinct, min_words), "anchor", "inner"
            )
        )
    )
    to_compare, _ = split_by_bloom_filter(
        texts, unresolved.select(*_DOCUMENT_KEY), bloom_filter_bytes
    )
    to_compare = lookup_join(
        to_compare, unresolved, _DOCUMENT_KEY, "inner", match_nulls=True
    )
    return _select_duplicates(flagged).union(
        _select_duplicates(
            _flag_passages_to_keep(
                _extract_passages(to_compare, partial(_ngrams_in_spans, min_words))
            )
        )
    )


def _find_shared_anchors(segments: DataFrame, min_words: int) -> DataFrame:
    """Return anchors that occur in multiple segments, or in one long enough to contain an internal duplicate."""
    is_shared = (count("*") > 1) | (F.max("runs") > min_words)
    return (
        segments.groupBy("anchor")
        .agg(is_shared.alias("shared"))
        .where("shared")
        .select("anchor")
    )


def _collect_spans(passages: DataFrame) -> DataFrame:
    return passages.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_set(array("start", "end"))).alias("spans")
    )


def _collect_spans_and_lines(passages: DataFrame, lines: DataFrame) -> DataFrame:
    """Like `_collect_spans`, but collect `repeated_lines` as well as `spans` for each document."""
    combined = passages.select(
        *_DOCUMENT_KEY, array("start", "end").alias("spans")
    ).unionByName(
        lines.select(*_DOCUMENT_KEY, struct("start", "end").alias("repeated_lines")),
        allowMissingColumns=True,
    )
    aggregations = (
        sort_array(collect_set(name)).alias(name)
        for name in ("spans", "repeated_lines")
    )
    return combined.groupBy(*_DOCUMENT_KEY).agg(*aggregations)


def _remove_document_spans(
    texts: DataFrame, spans: DataFrame, bloom_filter_bytes: int
) -> DataFrame:
    """Remove each document's `spans` from its text, passing through any other span columns."""
    report_names = spans.drop(*_DOCUMENT_KEY, "spans").columns
    empty_spans = array().cast(_SPANS_TYPE)
    candidates, unchanged = split_by_bloom_filter(
        texts, spans.select(*_DOCUMENT_KEY), bloom_filter_bytes
    )
    deduped = with_rowwise_columns(
        lookup_join(candidates, spans, _DOCUMENT_KEY, match_nulls=True),
        struct(when(size("spans") > 0, sanitize_text("text")).alias("text"), "spans"),
        lambda row: _remove_text_spans(**row),
        f"left_over string, removed {_SPANS_TYPE}, removed_chars bigint",
    )
    report_cols = (coalesce(name, empty_spans).alias(name) for name in report_names)
    deduped = deduped.select(
        "doc_id",
        coalesce("left_over", "text").alias("text"),
        "removed",
        "removed_chars",
        *report_cols,
    )
    return deduped.union(
        unchanged.select(
            "doc_id", "text", empty_spans, lit(0), *(empty_spans for _ in report_names)
        )
    )


def _select_duplicates(flagged: DataFrame) -> DataFrame:
    return flagged.where(~col("stays")).select(*_DOCUMENT_KEY, "start", "end")


def _flag_passages_to_keep(passages: DataFrame) -> DataFrame:
    """Add a `stays` flag, which is false for passages that duplicate an earlier one without overlapping it.

    A single shuffle partitions passages by digest. To limit skew, sampling finds an early document for each hot digest.
    Occurrences in later documents are known duplicates and are salted, leaving only about 100 rows on the unsalted key.
    """
    doc_sort_key = struct(isnull("doc_id"), *_DOCUMENT_KEY)
    joined = passages.join(
        broadcast(_sample_hot_digests(passages, doc_sort_key)), _DIGEST_COLUMNS, "left"
    )
    salted = joined.withColumn(
        "salt", when(doc_sort_key > col("early"), F.hash(*_DOCUMENT_KEY))
    )
    window = Window.partitionBy(*_DIGEST_COLUMNS, "salt").orderBy(
        asc_nulls_last("doc_id"), "text_hash", "start"
    )
    first_id, first_hash, first_end = (
        F.first(name).over(window) for name in (*_DOCUMENT_KEY, "end")
    )
    overlaps_first = (
        col("doc_id").eqNullSafe(first_id)
        & (col("text_hash") == first_hash)
        & (col("start") < first_end)
    )
    return salted.select(
        *passages.columns, (isnull("salt") & overlaps_first).alias("stays")
    )


def _sample_hot_digests(passages: DataFrame, doc_sort_key: Column) -> DataFrame:
    """Return up to `_MAX_HOT_DIGESTS` digests frequent enough to cause skew, with their earliest sampled document."""
    sample = passages.where(F.hash(*_DOCUMENT_KEY, "start") % _SAMPLING_INTERVAL == 0)
    min_count = max(
        _HOT_DIGEST_MIN_ROWS / _SAMPLING_INTERVAL, sample.count() / _MAX_HOT_DIGESTS
    )
    digests = sample.groupBy(*_DIGEST_COLUMNS).agg(
        count("*").alias("sampled"), F.min(doc_sort_key).alias("early")
    )
    return digests.where(col("sampled") >= min_count).drop("sampled")


def _extract_passages(
    texts: DataFrame, find: Callable[..., Iterable[tuple]], *extra_fields: str
) -> DataFrame:
    """Apply `find` to each text and its trailing columns, and materialize the start, end, digest and `extra_fields`."""
    schema = f"doc_id {texts.dtypes[0][1]}, text_hash int, start int, end int, digest_high bigint, digest_low int"
    sanitized = texts.withColumn("text", sanitize_text("text"))
    return materialize(
        map_batches(
            sanitized, partial(_find_in_batch, find), ", ".join([schema, *extra_fields])
        )
    )


def _find_in_batch(
    find: Callable[..., Iterable[tuple]], batch: pa.RecordBatch
) -> Iterator[tuple]:
    rows = (
        [value.as_py() for value in row]
        for row in zip(*batch.drop_columns(_DOCUMENT_KEY).columns)
    )
    passages = (
        (index, *passage) for index, args in enumerate(rows) for passage in find(*args)
    )
    while chunk := list(islice(passages, _PASSAGES_PER_BATCH)):
        indices, starts, ends, digests, *extra_cols = zip(*chunk)
        high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
        yield *batch.select(_DOCUMENT_KEY).take(
            list(indices)
        ).columns, starts, ends, high, low.astype(np.int32), *extra_cols


def _ngrams_in_spans(
    min_words: int, text: str, spans: list[list[int]]
) -> Iterator[tuple[int, int, bytes]]:
    for span_start, span_end in _merge_spans(spans):
        for start, end, digest in hash_word_ngrams(
            text[span_start:span_end], min_words
        ):
            yield span_start + start, span_start + end, digest


def _split_units(
    text: str, delimiter: regex.Pattern
) -> Iterator[tuple[int, int, int, bytes]]:
    """Yield (start, end, word count, normalised text) for each non-blank unit. Spans include trailing whitespace."""
    pending, offset = None, 0
    for raw_unit in delimiter.split(text):
        if words := unicodedata.normalize("NFKC", raw_unit).casefold().split():
            unit_start = offset + len(raw_unit) - len(raw_unit.lstrip())
            if pending:
                yield pending[0], unit_start, *pending[1:]
            pending = unit_start, len(words), " ".join(words).encode()
        offset += len(raw_unit) + 1
    if pending:
        yield pending[0], len(text), *pending[1:]


def _find_minimal_passages(
    units: list[tuple[int, int, int, bytes]], min_words: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (start, end, digest) for the shortest passages of at least `min_words` that start or end at each unit."""
    if not units:
        return
    starts, ends, word_counts, normalized = zip(*units)
    word_offsets = list(accumulate(word_counts, initial=0))
    unit_ranges = {
        (first, bisect_left(word_offsets, offset + min_words))
        for first, offset in enumerate(word_offsets)
    }
    unit_ranges.update(
        (bisect_right(word_offsets, offset - min_words) - 1, stop)
        for stop, offset in enumerate(word_offsets)
    )
    for first, stop in sorted(unit_ranges):
        if first >= 0 and stop <= len(units):
            yield starts[first], ends[stop - 1], xxh3_128_digest(
                b" ".join(normalized[first:stop])
            )


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            start = merged[-1][0]
            end = max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


def _remove_text_spans(
    text: str | None, spans: list[list[int]] | None
) -> tuple[str | None, list[tuple[int, int]], int]:
    if not spans:
        return None, [], 0
    removed = _merge_spans(spans)
    boundaries = [0, *(offset for span in removed for offset in span), len(text)]
    remaining_text = "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return remaining_text, removed, len(text) - len(remaining_text)
