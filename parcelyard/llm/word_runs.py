"""Hashing of word n-grams, either individually or grouped into spans of consecutive n-grams.

An n-gram's anchor is the minimum hash of its half-length n-grams (Schleimer et al., "Winnowing", 2003). It depends only
on the n-gram's own words, so identical n-grams have the same anchor at any position, and adjacent ones usually share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest, xxh3_128_digest

# U+3000 is the highest whitespace code point, so the entry after it covers all higher code points.
_IS_WHITESPACE = np.array([chr(code_point).isspace() for code_point in range(0x3002)])
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_word_ngrams(text: str, length: int) -> Iterator[tuple[int, int, bytes]]:
    """Yield (start, end, digest) for each n-gram of `length` words."""
    word_hashes = _hash_words(text)
    offsets = _find_word_boundaries(text)
    for start in range(len(word_hashes) - length + 1):
        yield offsets[start], offsets[start + length], xxh3_128_digest(
            word_hashes[start : start + length].tobytes()
        )


def stretches(text: str, length: int) -> Iterator[tuple[int, int, bytes, int, int]]:
    """Yield (start, end, digest, anchor, n-gram count) for each span of consecutive n-grams with the same anchor."""
    word_hashes = _hash_words(text)
    if len(word_hashes) < length:
        return
    offsets = _find_word_boundaries(text)
    half_length = (length + 1) // 2
    rolling_hashes = np.convolve(
        word_hashes, np.cumprod(np.full(half_length, _HASH_MULTIPLIER)), "valid"
    ).view(np.int64)
    anchors = sliding_window_view(rolling_hashes, len(word_hashes) - length + 1).min(
        axis=0
    )
    starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
    for start, next_start, anchor in zip(
        starts, [*starts[1:], len(anchors)], anchors[starts].tolist()
    ):
        stop = next_start + length - 1
        yield offsets[start], offsets[stop], xxh3_128_digest(
            word_hashes[start:stop].tobytes()
        ), anchor, next_start - start


def _hash_words(text: str) -> np.ndarray:
    return np.array(
        [
            xxh3_64_intdigest(normalize("NFKC", word).casefold().encode())
            for word in text.split()
        ],
        "<u8",
    )


def _find_word_boundaries(text: str) -> list[int]:
    """Return each word's start offset, followed by the text length. A word's span includes its trailing whitespace."""
    is_space = _IS_WHITESPACE.take(
        np.frombuffer(f" {text}".encode("utf-32-le"), "<u4"), mode="clip"
    )
    return [*np.flatnonzero(is_space[:-1] & ~is_space[1:]).tolist(), len(text)]
