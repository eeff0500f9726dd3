"""Build packed training sequences from raw documents: filter toxicity, deduplicate, redact PII and pack.

Each stage takes the session, the previous stage's output and the corpus directory. All stages but the last preserve
the input schema. Null text is treated as empty and remains null, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from parcelyard.llm import queries
from parcelyard.llm.exact_dedup import exact_duplicates
from parcelyard.llm.linking import filter_kept_documents
from parcelyard.llm.packing import pack
from parcelyard.llm.pii import fit_pii_model, redact_pii
from parcelyard.llm.pii_examples import generate_synthetic_examples
from parcelyard.llm.simhash_dedup import simhash_duplicates
from parcelyard.llm.toxicity import score_toxicity
from parcelyard.session import build_session
from parcelyard.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon fitted on the corpus labels. Empty texts are kept."""
    scored_df = score_toxicity(
        _nest_document(docs), queries.fit_corpus_lexicon(spark, sf_dir)
    )
    return scored_df.where(col("score") < queries.TOXICITY_THRESHOLD).select(
        "document.*"
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, including empty ones, keeping the largest id. Duplicate rows are kept once."""
    return filter_kept_documents(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each SimHash cluster. Duplicate rows are kept once."""
    clusters = simhash_duplicates(
        docs,
        shingle_words=queries.SHINGLE_WORDS,
        max_distance=queries.MAX_HAMMING_DISTANCE,
    )
    return filter_kept_documents(docs, clusters)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders, keeping every row. `n_chars`, if present, is recomputed for redacted texts."""
    scanned_df = redact_pii(
        _nest_document(docs), fit_pii_model(generate_synthetic_examples(spark))
    )
    redacted_doc = col("document").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        redacted_doc = redacted_doc.withField(
            "n_chars", length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    document = when(size("pii") > 0, redacted_doc).otherwise(col("document"))
    return scanned_df.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token `ids` and sequence position. Empty text yields one end token."""
    packed_df = pack(queries.build_training_chunks(docs), queries.SEQUENCE_TOKENS)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result as Parquet in the shared scratch directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _nest_document(docs: DataFrame) -> DataFrame:
    """Select `text` and the full row as a `document` struct, so operators cannot overwrite the input columns."""
    return docs.select("text", struct("*").alias("document"))


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("corpus", help="folder of the documents and labels")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
