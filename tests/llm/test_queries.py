"""Tests that run the operators on the sample corpus with production settings."""

from hashlib import sha256
from math import ceil
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from parcelyard.llm import queries, sql
from tests.helpers import read_extract, rows_of
from tests.llm.corpora import documents


def digest(data):
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def token_ids(sample, library_ids):
    return {
        doc["doc_id"]: np.array(library_ids(doc["text"]), "<u4")
        for doc in read_extract(sample, "documents")
    }


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_dedup, sql.EXACT_DEDUP),
        (queries.embedding_near_dedup, sql.EMBEDDING_NEAR_DEDUP),
    ],
    ids=["texts", "embeddings"],
)
def test_deduplication_matches_reference_sql(spark, sample, query, statement):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.read_parquet(f"{sample}/{table_name}.parquet").create_view(
                table_name
            )
        expected = pa.table(connection.sql(statement))
    actual = query(spark, sample).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert rows_of(actual) == rows_of(expected) != []


def test_language_id_accuracy_on_held_out_documents(spark, sample):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_extract(sample, "documents")}
    actual = rows_of(queries.language_id(spark, sample))
    assert [row[:2] for row in actual] == [
        (doc_id, crc32(str(doc_id).encode()) % 5 == 0) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [
                language == labels[doc_id]
                for doc_id, held_out, language, _ in actual
                if held_out
            ]
        )
        >= 0.99
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_dir):
    labels = {
        label["doc_id"]: label["toxic"]
        for label in read_extract(data_dir / "sf0.1", "labels")
    }
    predictions = rows_of(
        queries.toxicity(spark, data_dir / "sf0.1").where("held_out"),
        "doc_id",
        "predicted",
    )
    y_true, y_pred = np.array(
        [(labels[doc_id], pred) for doc_id, pred in predictions if doc_id in labels],
        bool,
    ).T
    assert y_true[y_pred].mean() >= 0.95 and y_pred[y_true].mean() >= 0.9


def test_bpe_round_trip_matches_reference_token_ids_and_original_text(
    spark, sample, token_ids
):
    texts = {doc["doc_id"]: doc["text"] for doc in read_extract(sample, "documents")}
    assert rows_of(queries.bpe_round_trip(spark, sample)) == sorted(
        (doc_id, len(ids), digest(ids.tobytes()), digest(texts[doc_id]))
        for doc_id, ids in token_ids.items()
    )


def test_packed_sequence_count_is_within_one_percent_of_lower_bound(
    spark, sample, token_ids
):
    pieces = queries.best_fit_packing(spark, sample).collect()
    for piece in pieces:
        ids = np.append(token_ids[piece.doc_id], 0).astype("<u4")
        assert piece.ids_crc32 == crc32(ids[piece.start : piece.start + piece.length])
    total_tokens = sum(len(ids) + 1 for ids in token_ids.values())
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) <= 1.01 * ceil(
        total_tokens / 2048
    )


def test_scan_reports_count_plain_matches_and_list_all_spans(spark, tmp_path):
    # The credentials and addresses are synthetic.
    text = f"é token={'a' * 24} token%3Dabcdef 192.0.2.1 a@example.org (212) 555-0142"
    documents(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    secret_spans = "assign:2:32,hex:8:32"
    pii_spans = "email:58:71,ip:48:57"
    assert rows_of(queries.secret_scan(spark, tmp_path)) == [
        (1, 1, 0, 1, digest(secret_spans), f"{secret_spans},assign:33:47", True),
        (2, 0, 0, 0, digest(""), "", True),
    ]
    assert rows_of(queries.pii_scan(spark, tmp_path)) == [
        (1, 1, 1, 0, 0, digest(pii_spans), f"{pii_spans},phone:72:86"),
        (2, 0, 0, 0, 0, digest(""), ""),
    ]
