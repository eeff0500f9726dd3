from hashlib import sha256

import pytest

from parcelyard.llm.exact_dedup import exact_duplicates, split_chunks
from parcelyard.llm.linking import filter_kept_documents
from tests.helpers import in_order, rows_of
from tests.llm.corpora import documents, generate_text

LONG_TEXT = generate_text(1, 200_000)


@pytest.mark.parametrize(
    "data", [b"", b"short", b"\0" * 5_000, b"ab" * 5_000, LONG_TEXT.encode()], ids=len
)
def test_chunks_respect_size_limits_and_reconstruct_input(data):
    chunks = list(split_chunks(data, 256))
    assert b"".join(chunks) == data
    assert all(64 <= len(chunk) <= 1024 for chunk in chunks[:-1])


def test_insertion_changes_only_nearby_chunks():
    before, after = (
        set(split_chunks(text.encode(), 256))
        for text in (LONG_TEXT, "new start " + LONG_TEXT)
    )
    assert len(before) > 1_000 and len(after - before) <= 3


def test_groups_only_identical_texts_and_keeps_max_id(spark):
    expected = [
        (1, LONG_TEXT, 7, 2),
        (7, LONG_TEXT, 7, 2),
        (2, LONG_TEXT + " ", 2, 1),
        (3, None, 4, 2),
        (4, "", 4, 2),
        (5, "Same", 5, 1),
        (6, "same", 6, 3),
        (6, "same", 6, 3),
        (None, "same", 6, 3),
        (None, "no id", None, 1),
    ]
    docs = documents(spark, [row[:2] for row in expected], "recipe", "content", "kept")
    assert rows_of(exact_duplicates(docs)) == in_order(
        (
            doc_id,
            keep_id,
            group_size,
            doc_id == keep_id,
            sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text, keep_id, group_size in expected
    )


@pytest.mark.parametrize("sieve_bytes", [10**6, 0])
def test_hash_collisions_are_detected_and_resolved_with_wider_ids(spark, sieve_bytes):
    docs = documents(
        spark, [(doc_id, f"text {doc_id // 2}") for doc_id in range(1_200)]
    )
    result = exact_duplicates(docs, id_bytes=1, sieve_bytes=sieve_bytes)
    assert rows_of(result, "doc_id", "keep_id", "group_size") == [
        (doc_id, doc_id | 1, 2) for doc_id in range(1_200)
    ]


@pytest.mark.parametrize("max_broadcast_rows", [100, 0], ids=["broadcast", "sifted"])
def test_filter_kept_documents_preserves_columns_and_removes_duplicate_rows(
    spark, max_broadcast_rows
):
    docs = documents(
        spark,
        [(1, "a"), (2, "a"), (3, "b"), (3, "b"), (None, "c"), (None, "d")],
        "kept",
        "rows",
    )
    assert rows_of(
        filter_kept_documents(
            docs, exact_duplicates(docs), max_broadcast_rows=max_broadcast_rows
        )
    ) == [
        (doc_id, text, "own", "own")
        for doc_id, text in [(2, "a"), (3, "b"), (None, "c"), (None, "d")]
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows_of(exact_duplicates(documents(spark, []))) == []
