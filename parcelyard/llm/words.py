"""Vectorized word tokenization for a batch of texts, without creating a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from parcelyard.llm.batches import unflatten_bytes, flatten_bytes

_GAP, _LETTER, _MARK = range(3)


class Words(NamedTuple):
    """The dictionary-encoded words of a batch, in text order.

    Word `i` is `distinct[codes[i]]` and is located at `data[starts[i]:ends[i]]`. Text `t` contains the words from
    `bounds[t]` up to, but not including, `bounds[t + 1]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array, punctuation: str = "") -> Words:
    """Tokenize texts into lowercase runs of letters and combining marks. Each `punctuation` character is its own token."""

    def classify(char: str) -> int:
        return (
            _LETTER
            if unicodedata.category(char)[0] in "LM"
            else _MARK if char in punctuation else _GAP
        )

    data, text_bounds = flatten_bytes(texts)
    classes = classify_bytes(data, classify)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[:-1] |= (classes == _MARK) & is_char_start(data)
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    is_word = classes[offsets[:-1]] != _GAP
    raw_tokens = unflatten_bytes(data, offsets).filter(is_word).dictionary_encode()
    lowercased = pc.utf8_lower(
        raw_tokens.dictionary.cast(pa.string())
    ).dictionary_encode()
    codes = lowercased.indices.to_numpy()[raw_tokens.indices.to_numpy()]
    starts = offsets[:-1][is_word]
    return Words(
        lowercased.dictionary,
        codes,
        np.searchsorted(starts, text_bounds),
        data,
        starts,
        offsets[1:][is_word],
    )


def classify_bytes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Return the character class of each byte of UTF-8 text. `classify` is called once per distinct character."""
    ascii_table = bytes(classify(chr(code_point)) for code_point in range(128)).ljust(
        256, b"\0"
    )
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    codes, code_points = pd.factorize(
        np.frombuffer(data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4")
    )
    code_point_classes = np.array(
        [classify(chr(code_point)) for code_point in code_points], np.uint8
    )
    classes[non_ascii] = code_point_classes[codes][
        np.cumsum(is_char_start(data[non_ascii])) - 1
    ]
    return classes


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a UTF-8 character."""
    return (data & 0xC0) != 0x80


def index_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value's first occurrence in `value_set`, or -1 if it is absent."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)
