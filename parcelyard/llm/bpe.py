"""Byte-level BPE encoding and decoding that matches the output of the tokenizers library.

Encoding is speculative: greedy longest-match proposes tokens for each distinct word in a batch. A proposal is correct
if and only if all adjacent tokens are compatible, which is checked for the whole batch at once. Only words that fail
the check fall back to pairwise merging.

Token ids are stored in binary columns as little-endian uint32 values, the format that training jobs memory-map.
"""

from __future__ import annotations

import json
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from parcelyard.llm.batches import (
    with_batch_columns,
    sizes_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    sanitize_text,
)
from parcelyard.llm.bpe_merges import Merges
from parcelyard.llm.bpe_words import find_word_offsets
from parcelyard.llm.words import index_in

TOKEN_ID = np.dtype("<u4")


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text into `ids` and `n_tokens` columns, without adding special tokens or truncating.

    Null and empty texts produce no ids. Rows are encoded independently, so duplicate rows and null keys are preserved
    and empty input produces empty output. Existing columns with the same names are overwritten.
    """

    def encode_batch(texts: pa.Array) -> tuple:
        ids, offsets = vocabulary.encode(texts)
        return unflatten_bytes(ids, offsets), np.diff(offsets)

    return with_batch_columns(
        docs, sanitize_text(text_col), encode_batch, "ids binary, n_tokens bigint"
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Decode token ids, including special tokens, into a new or overwritten `decoded` column.

    Null and empty ids decode to the empty string. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    return with_batch_columns(
        df,
        coalesce(ids_col, lit(b"")),
        lambda ids: [vocabulary.decode(ids)],
        "decoded string",
    )


class Vocabulary:
    """A byte-level BPE tokenizer, loaded from its JSON file on the driver and serialized to the executors.

    Special token strings in the input are encoded as special tokens unless `specials_as_text` is set.
    """

    def __init__(self, path: str | Path, specials_as_text: bool = False):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        base_tokens = {
            token.translate(char_to_byte).encode("latin-1"): token_id
            for token, token_id in vocab.items()
        }
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token
            for token, token_id in [*base_tokens.items(), *special_tokens.items()]
        }
        # Add one trailing empty entry, which out-of-range ids decode to.
        self._spellings = pa.array(
            [id_to_token.get(n, b"") for n in range(max(id_to_token) + 2)],
            pa.large_binary(),
        )
        self._special = {} if specials_as_text else special_tokens
        self._of_byte = np.array([base_tokens[bytes([value])] for value in range(256)])

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int64,
        )
        self._merges = Merges(*merges.reshape(-1, 3).T, len(self._spellings))
        self._trie = _Trie(self._reachable(base_tokens))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = find_word_offsets(data, text_offsets, self._special)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID),
            id_offsets[word_offsets.searchsorted(text_offsets)] // TOKEN_ID.itemsize,
        )

    def decode(self, packed_ids: pa.Array) -> list[str]:
        """Decode each binary value of packed token ids to a string."""
        ids, id_offsets = flatten_bytes(packed_ids)
        if (id_offsets % TOKEN_ID.itemsize).any():
            raise ValueError("ids must be whole 32-bit numbers")
        data, offsets = flatten_bytes(
            self._spellings.take(
                np.minimum(ids.view(TOKEN_ID), len(self._spellings) - 1)
            )
        )
        texts = unflatten_bytes(data, offsets[id_offsets // TOKEN_ID.itemsize])
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Tokenize words by longest match, falling back to exact BPE for those that fail validation.

        `tokens` holds each token id at the position of its first byte, and -1 elsewhere.
        """
        data, offsets = flatten_bytes(words)
        word_ids = np.repeat(np.arange(len(words)), np.diff(offsets))
        tokens = self._trie.propose(data, offsets)

        starts = np.flatnonzero(tokens >= 0)
        pairs = np.flatnonzero(word_ids[starts[:-1]] == word_ids[starts[1:]])
        incompatible_pairs = pairs[
            ~self._merges.compatible(tokens[starts[pairs]], tokens[starts[pairs + 1]])
        ]
        fallback_idx = np.flatnonzero(
            np.isin(word_ids, word_ids[starts[incompatible_pairs]], kind="table")
        )
        tokens[fallback_idx] = self._merges.apply(
            self._of_byte[data[fallback_idx]], word_ids[fallback_idx]
        )

        for word_id in np.flatnonzero(
            index_in(words, pa.array(list(self._special), pa.large_binary())) >= 0
        ):
            tokens[offsets[word_id] : offsets[word_id + 1]] = -1
            tokens[offsets[word_id]] = self._special[words[word_id].as_py()]
        return unflatten_bytes(
            tokens[tokens >= 0].astype(TOKEN_ID), sizes_to_offsets(tokens >= 0)[offsets]
        )

    def _reachable(self, vocab: dict[bytes, int]) -> dict[bytes, int]:
        """Return the tokens whose bytes merge back into them. BPE never emits others, so those must not be proposed."""
        data, offsets = flatten_bytes(pa.array(list(vocab)))
        merged = self._merges.apply(
            self._of_byte[data], np.repeat(np.arange(len(vocab)), np.diff(offsets))
        )
        return {
            token: id_
            for (token, id_), first_id in zip(vocab.items(), merged[offsets[:-1]])
            if first_id == id_
        }


class _Trie:
    """A prefix tree of tokens. Nodes are keyed by parent node and last byte, with single-byte prefixes first."""

    def __init__(self, vocab: dict[bytes, int]):
        prefixes = {
            token[:size] for token in vocab for size in range(1, len(token) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        self._steps = pd.Index(
            [nodes.get(prefix[:-1], -1) * 256 + prefix[-1] for prefix in nodes]
        )
        self._token = np.array([vocab.get(prefix, -1) for prefix in nodes])

    def propose(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize each word from left to right by greedy longest match."""
        match_ids, match_sizes = self._longest_matches(
            data, np.repeat(offsets[1:], np.diff(offsets))
        )
        tokens = np.full(len(data), -1)
        positions = offsets[:-1]
        ends = offsets[1:]
        while len(positions):
            tokens[positions] = match_ids[positions]
            positions = positions + match_sizes[positions]
            positions, ends = positions[positions < ends], ends[positions < ends]
        return tokens

    def _longest_matches(
        self, data: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positions = np.arange(len(data))
        nodes = data.astype(np.int64)
        match_ids = self._token[nodes]
        match_sizes = np.ones(len(data), np.int64)
        for size in count(1):
            active = np.flatnonzero(
                (nodes >= 0) & (positions + size < word_ends[positions])
            )
            if not len(active):
                return match_ids, match_sizes
            positions = positions[active]
            nodes = self._steps.get_indexer(
                nodes[active] * 256 + data[positions + size]
            )
            matched = np.flatnonzero((nodes >= 0) & (self._token[nodes] >= 0))
            match_ids[positions[matched]], match_sizes[positions[matched]] = (
                self._token[nodes[matched]],
                size + 1,
            )


def _byte_alphabet() -> dict[int, int]:
    """Return a translation table from the tokenizer file's placeholder code points to byte values.

    The file stores visible Latin-1 bytes as themselves and maps the rest, in order, to U+0100 onwards.
    """
    escaped_bytes = [
        value
        for value in range(256)
        if not chr(value).isprintable() or chr(value) == " "
    ]
    return dict(enumerate(escaped_bytes, 256))


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
