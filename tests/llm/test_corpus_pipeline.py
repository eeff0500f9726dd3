import numpy as np

import corpus_pipeline
from parcelyard.sources.scratch import materialize
from tests.helpers import create_df, in_order, rows_of
from tests.llm.corpora import documents, generate_text


def write_corpus(spark, folder, docs):
    docs.write.parquet(str(folder / "documents.parquet"))
    create_df(spark, "doc_id bigint, toxic int", []).write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_each_stage_transforms_documents_and_preserves_schema(
    spark, tmp_path, library_ids
):
    # The toxic text and email address are synthetic test data.
    long_text = generate_text(1, 30_000)
    rows = [
        (1, "you idiot"),
        (2, long_text),
        (3, long_text),
        (4, f"{long_text} more"),
        (5, None),
        (6, "to ana@example.org now"),
    ]
    rows += [(7, "twice"), (7, "twice"), (None, "no id")]
    docs = documents(
        spark, rows, "score", "kept", "redacted", "document", "length"
    ).selectExpr("*", "99 AS n_chars")
    folder = write_corpus(spark, tmp_path, docs)
    input_dtypes = docs.dtypes

    expected_ids_by_stage = [
        [2, 3, 4, 5, 6, 7, 7],
        [3, 4, 5, 6, 7],
        [3, 5, 6, 7],
        [3, 5, 6, 7],
    ]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        assert rows_of(docs, "doc_id", "score", "redacted") == [
            (doc_id, "own", "own") for doc_id in [*ids, None]
        ]
    expected_docs = [
        (3, long_text, 99),
        (5, None, 99),
        (6, "to [EMAIL] now", 14),
        (7, "twice", 99),
        (None, "no id", 99),
    ]
    assert rows_of(docs, "doc_id", "text", "n_chars") == expected_docs

    tokens_by_doc = {}
    for doc_id, _, ids in rows_of(
        corpus_pipeline.run(spark, folder), "doc_id", "piece", "ids"
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    assert in_order(tokens_by_doc.items()) == [
        (doc_id, [*library_ids(text), 0]) for doc_id, text, _ in expected_docs
    ]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        rows_of(
            corpus_pipeline.run(
                spark, write_corpus(spark, tmp_path, documents(spark, []))
            )
        )
        == []
    )
