"""Queries that run each operator with production settings on a full corpus: `documents`, `labels` and `embeddings`.

Each returns a report with one row per document, vector or chunk, with large values replaced by digests.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from parcelyard.llm import bpe
from parcelyard.llm.embedding_dedup import find_embedding_duplicates
from parcelyard.llm.exact_dedup import exact_duplicates
from parcelyard.llm.language_id import fit_language_model, identify_language
from parcelyard.llm.packing import tokenize_and_chunk, pack
from parcelyard.llm.passage_dedup import remove_repeated_passages
from parcelyard.llm.pii import fit_pii_model, redact_pii
from parcelyard.llm.pii_candidates import KINDS
from parcelyard.llm.pii_examples import generate_synthetic_examples
from parcelyard.llm.secret_scan import SECRET_RULES, scan_secrets
from parcelyard.llm.simhash_dedup import simhash_duplicates
from parcelyard.llm.toxicity import Lexicon, score_toxicity
from parcelyard.llm.toxicity_training import fit_lexicon

MIN_COSINE = 0.98
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
TOXICITY_THRESHOLD = 0.5
PASSAGE_WORDS = 50
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
FOLDS = 5


def embedding_near_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each vector's near-duplicate links and connected component among vectors with the same label."""
    return find_embedding_duplicates(
        read_table(spark, corpus, "embeddings"),
        label_col="label",
        min_cosine=MIN_COSINE,
    )


def language_id(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out documents."""
    docs = read_table(spark, corpus, "documents").withColumn("held_out", is_held_out())
    model = fit_language_model(docs.where(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def exact_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's exact-duplicate group and which member to keep."""
    return exact_duplicates(read_table(spark, corpus, "documents"))


def simhash_near_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component of near-duplicates."""
    docs = read_table(spark, corpus, "documents")
    return simhash_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_HAMMING_DISTANCE
    )


def toxicity(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained without the held-out labels."""
    return score_toxicity(
        read_table(spark, corpus, "documents"), fit_corpus_lexicon(spark, corpus)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def best_fit_packing(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the position of every document chunk in the packed training sequences."""
    return pack(
        build_training_chunks(read_table(spark, corpus, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def substring_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove long duplicate passages from each document. Passages may start and end at any word.

    Complete lines seen earlier are reported in `repeated_lines`, regardless of length.
    """
    return remove_repeated_passages(
        read_table(spark, corpus, "documents"), "word", PASSAGE_WORDS, report_lines=True
    )


def secret_scan(spark: SparkSession, corpus: str) -> DataFrame:
    """Report secrets per document: counts and a digest of plaintext findings, plus the spans of all findings."""
    scanned = scan_secrets(read_table(spark, corpus, "documents"))
    report_cols = _span_report_columns(
        "secrets", SECRET_RULES, lambda secret: size(secret.layers) == 0
    )
    return scanned.select("doc_id", *report_cols, "fully_decoded")


def pii_scan(spark: SparkSession, corpus: str) -> DataFrame:
    """Report PII per document: counts and a digest of strict findings, plus the spans of all findings."""
    scanned = redact_pii(
        read_table(spark, corpus, "documents"),
        fit_pii_model(generate_synthetic_examples(spark)),
    )
    return scanned.select(
        "doc_id", *_span_report_columns("pii", KINDS, lambda finding: finding.strict)
    )


def bpe_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = load_vocabulary()
    decoded = bpe.decode(
        bpe.encode(read_table(spark, corpus, "documents"), vocabulary), vocabulary
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of rows excluded from training. Rows with a null id are also held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(True))


def fit_corpus_lexicon(spark: SparkSession, corpus: str) -> Lexicon:
    """Fit a toxicity lexicon on the corpus labels, excluding the held-out split."""
    labels = read_table(spark, corpus, "labels").where(~is_held_out())
    return fit_lexicon(read_table(spark, corpus, "documents"), labels)


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return bpe.Vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit in a sequence, adding a checksum of each chunk's token ids."""
    chunks = tokenize_and_chunk(
        docs, load_vocabulary(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def _span_report_columns(
    spans_col: str, kinds: Iterable[str], is_base: Callable[[Column], Column]
) -> list[Column]:
    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans,
            lambda span: format_string("%s:%d:%d", span.kind, span.start, span.end),
        )
        return array_join(formatted, ",")

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter(spans_col, is_base)
    return [
        *map(count_kind, kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col(spans_col)).alias("spans"),
    ]
