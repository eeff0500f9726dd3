import json
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from parcelyard.llm import bpe
from parcelyard.llm.bpe_merges import Merges
from tests.helpers import in_order, rows_of
from tests.llm.corpora import documents, generate_text

FRAGMENTS = [
    *"ast' \n\t\r1é中😀\xa0 \x1c\x85\0.=<",
    "<|endoftext|>",
    "'ll",
    "'re",
    "ing",
    "the",
    "====",
    "0000",
]


def encode_texts(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_encode_matches_reference_on_edge_case_fragments(vocabulary, library_ids):
    rng = Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(10_000)
    ]
    assert encode_texts(vocabulary, texts) == list(map(library_ids, texts))


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(strategies.lists(strategies.text()))
def test_encode_matches_reference_on_arbitrary_unicode(vocabulary, library_ids, texts):
    assert encode_texts(vocabulary, texts) == list(map(library_ids, texts))


def test_falls_back_to_merges_only_when_candidate_tokenization_fails(
    vocabulary, library_ids, monkeypatch
):
    input_lengths, original_apply = [], Merges.apply
    monkeypatch.setattr(
        Merges,
        "apply",
        lambda *args: input_lengths.append(len(args[1])) or original_apply(*args),
    )
    text = "The tokenizer thstinnt"
    assert encode_texts(vocabulary, [text]) == [library_ids(text)]
    assert input_lengths == [len(" thstinnt")]


def test_encode_never_emits_unreachable_tokens(tokenizer_file, tmp_path):
    config = json.loads(tokenizer_file.read_text(encoding="utf-8"))
    merges = [
        ["b", "c"],
        ["a", "b"],
        ["ab", "c"],
        ["a", "a"],
        ["aa", "a"],
        ["c", "aa"],
        ["aa", "aa"],
    ]
    tokens = [token for token in config["model"]["vocab"] if len(token) == 1] + [
        "".join(pair) for pair in merges
    ]
    config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    (path := tmp_path / "small.json").write_text(
        json.dumps(config | {"added_tokens": []})
    )

    texts = [
        "".join(letters) for size in range(8) for letters in product("abc", repeat=size)
    ]
    expected = [
        encoding.ids for encoding in Tokenizer.from_file(str(path)).encode_batch(texts)
    ]
    assert encode_texts(bpe.Vocabulary(path), texts) == expected


def test_vocabulary_supports_specials_as_text_and_rejects_non_byte_level_tokenizers(
    tokenizer_file,
):
    assert (
        50256
        not in encode_texts(
            bpe.Vocabulary(tokenizer_file, specials_as_text=True), ["a<|endoftext|>"]
        )[0]
    )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(tokenizer_file.with_name("word_bpe_49k.json"))


def test_encode_decode_round_trips_edge_case_rows(spark, vocabulary, library_ids):
    long_texts = [
        "a" * 50_001,
        generate_text(2, 9_000).replace(" ", ""),
        " " * 999 + "x",
        generate_text(1, 100_000),
    ]
    rows = [
        *enumerate([None, "", "a<|endoftext|>b", *long_texts]),
        (9, "twice"),
        (9, "twice"),
        (None, "no id"),
    ]
    result = bpe.decode(
        bpe.encode(documents(spark, rows, "ids", "decoded"), vocabulary), vocabulary
    )
    assert rows_of(result, "doc_id", "ids", "n_tokens", "decoded") == in_order(
        (doc_id, packed(ids := library_ids(text)), len(ids), text or "")
        for doc_id, text in rows
    )
    assert (
        rows_of(bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary))
        == []
    )


def test_decode_matches_reference_on_arbitrary_ids(spark, vocabulary, tokenizer_file):
    rng = Random(2)
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    sequences = [
        rng.choices([*range(90, 256), 464, 50256, 60_000], k=rng.randrange(6))
        for _ in range(500)
    ]
    df = spark.createDataFrame(
        [(-1, None), *enumerate(map(packed, sequences))], "n int, ids binary"
    )
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert rows_of(bpe.decode(df, vocabulary), "n", "decoded") == [
        (-1, ""),
        *enumerate(expected),
    ]
