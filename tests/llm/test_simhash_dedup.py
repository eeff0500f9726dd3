import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from parcelyard.llm.simhash_dedup import build_key_masks, simhash_duplicates
from tests.helpers import rows_of
from tests.llm.corpora import documents, brute_force_components, generate_text


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_near_duplicate_chain(seed, num_copies):
    """Yield texts that each differ from the previous one by a word, so distant copies match only transitively."""
    rng = Random(seed)
    words = generate_text(seed, 400).split()
    for i in range(num_copies):
        words[rng.randrange(len(words))] = f"edit{i}"
        yield " ".join(words)


@pytest.mark.parametrize("part_rows", [1024, 3])
def test_components_match_brute_force(spark, part_rows):
    edge_cases = [
        None,
        "",
        " \t\n",
        "one",
        "ONE\x0b",
        "Two  Words",
        "two words",
        "É",
        "é",
        "a\xa0b",
        "a b a b a b a b a",
    ]
    texts = dict(
        enumerate(
            [
                *edge_cases,
                *(
                    text
                    for seed in range(6)
                    for text in generate_near_duplicate_chain(seed, 40)
                ),
            ]
        )
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    roots = brute_force_components(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= 4
    )
    assert 10 < len(set(roots.values())) < 100

    actual_df = simhash_duplicates(
        documents(spark, texts.items(), "node", "id", "kept"), part_rows=part_rows
    )
    assert rows_of(actual_df) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in texts
    ]


def test_hot_bucket_split_into_many_parts_matches_brute_force(spark):
    texts = {
        doc_id: f"{generate_text(0, 300)} {generate_text(doc_id, 2 + doc_id % 30)}"
        for doc_id in range(1, 200)
    }
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    roots = brute_force_components(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= 4
    )
    assert (
        max(Counter(value & 0xFF for value in set(fingerprints.values())).values()) > 40
    )
    assert 3 < len(set(roots.values())) < 150

    actual_df = simhash_duplicates(documents(spark, texts.items()), part_rows=2)
    assert rows_of(actual_df, "doc_id", "component_id") == sorted(roots.items())


@pytest.mark.parametrize(
    "fingerprints, keys", [(10, 5), (10**6, 15), (10**9, 35), (10**13, 70)]
)
def test_key_masks_tolerate_any_four_changed_bytes_at_any_corpus_size(
    fingerprints, keys
):
    masks = build_key_masks(fingerprints, 4)
    assert len(masks) == keys
    for changed_bytes in combinations(range(8), 4):
        assert any(
            mask & sum(0xFF << 8 * position for position in changed_bytes) == 0
            for mask in masks
        )


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    long_text = generate_text(1, 70_000)
    actual_df = simhash_duplicates(
        documents(
            spark, [(2, long_text), (2, long_text), (None, long_text), (None, "alone")]
        )
    )
    shared_hash, unique_hash = (
        f"{reference_fingerprint(text):016x}" for text in (long_text, "alone")
    )
    assert sorted(rows_of(actual_df), key=str) == sorted(
        [
            (2, shared_hash, 2, True),
            (2, shared_hash, 2, True),
            (None, shared_hash, 2, False),
            (None, unique_hash, None, True),
        ],
        key=str,
    )


def test_handles_empty_input_and_rejects_out_of_range_max_distance(spark):
    assert rows_of(simhash_duplicates(documents(spark, []))) == []
    with pytest.raises(ValueError, match="max_distance"):
        simhash_duplicates(documents(spark, []), max_distance=8)
