import pytest
from pyspark.sql.functions import col

from parcelyard.llm.sieve import split_by_bloom_filter
from tests.helpers import create_df, in_order, rows_of
from tests.llm.corpora import documents


@pytest.mark.parametrize(
    "max_bytes, least, most",
    [(10**6, 0, 0.02), (8_192, 0.1, 0.5), (4_096, 1, 1), (0, 1, 1)],
    ids=["roomy", "tight", "too small", "none"],
)
def test_no_false_negatives_and_false_positive_rate_falls_with_filter_size(
    spark, max_bytes, least, most
):
    df = spark.range(100_000)
    is_key = col("id") % 5 == 0
    candidate_ids, unmatched_ids = (
        set(split_df.toArrow()["id"].to_pylist())
        for split_df in split_by_bloom_filter(df, df.where(is_key), max_bytes)
    )
    assert (
        candidate_ids >= set(range(0, 100_000, 5))
        and unmatched_ids == set(range(100_000)) - candidate_ids
    )
    assert least <= (len(candidate_ids) - 20_000) / 80_000 <= most


def test_matches_nulls_and_narrower_key_types_and_preserves_columns_and_duplicates(
    spark,
):
    docs_df = documents(
        spark,
        [(1, "a"), (1, "a"), (None, "b"), (2, None), (3, "c"), (3, "c")],
        "page",
        "words",
    )
    keys_df = create_df(
        spark, "doc_id int, text string", [(1, "a"), (1, "a"), (None, "b"), (2, None)]
    )
    candidate_rows, unmatched_rows = map(
        rows_of, split_by_bloom_filter(docs_df, keys_df)
    )
    assert candidate_rows == in_order(
        (*row, "own", "own") for row in [(1, "a"), (1, "a"), (None, "b"), (2, None)]
    )
    assert unmatched_rows == [(3, "c", "own", "own")] * 2


def test_empty_key_set_matches_no_rows(spark):
    assert list(
        map(rows_of, split_by_bloom_filter(spark.range(2), spark.range(0)))
    ) == [[], [(0,), (1,)]]
