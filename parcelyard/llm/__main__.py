"""Run one operator on a corpus directory and write its report as Parquet."""

from argparse import ArgumentParser

from parcelyard.llm import queries
from parcelyard.session import build_session

REPORTS = {
    report.__name__: report
    for report in (
        queries.exact_dedup,
        queries.simhash_near_dedup,
        queries.embedding_near_dedup,
        queries.substring_dedup,
        queries.language_id,
        queries.toxicity,
        queries.secret_scan,
        queries.pii_scan,
        queries.bpe_round_trip,
        queries.best_fit_packing,
    )
}

if __name__ == "__main__":
    parser = ArgumentParser(prog="python -m parcelyard.llm", description=__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("corpus", help="folder of the documents, labels and embeddings")
    parser.add_argument("output", help="new folder for the report")
    arguments = parser.parse_args()
    REPORTS[arguments.report](build_session(), arguments.corpus).write.parquet(
        arguments.output
    )
