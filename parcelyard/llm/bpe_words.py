"""Pre-tokenization for byte-level BPE: split texts into words, which token merges never cross.

A word is an English contraction, a run of letters, numbers or other symbols with an optional leading space, or a run
of whitespace. Word boundaries depend only on neighboring bytes, so splitting is vectorized over a whole batch.
"""

from __future__ import annotations

import re
from collections.abc import Collection

import numpy as np
from tokenizers import NormalizedString, Regex

from parcelyard.llm.words import classify_bytes, is_char_start

CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_CLASS_PATTERNS = (r"\s", r"\p{L}", r"\p{N}")
_WHITESPACE_CLASS = 0


def find_word_offsets(
    data: np.ndarray, text_offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the byte offsets of word boundaries in concatenated texts. Each special token is a separate word."""
    special_spans = _find_special_tokens(data, text_offsets, special_tokens)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[text_offsets] = True
    is_hard_boundary[[offset for span in special_spans for offset in span]] = True

    classes = _classify_characters(data)
    is_word_start = is_hard_boundary.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]
    # Split the last whitespace character before a word from its run. If it is a space, attach it to the word.
    is_whitespace = classes == _WHITESPACE_CLASS
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    )
    is_word_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    while not (at_char_start := is_char_start(data[last_whitespace])).all():
        last_whitespace -= ~at_char_start
    is_word_start[last_whitespace] = True

    _mark_contractions(data, is_hard_boundary, is_word_start)
    for start, end in special_spans:
        is_word_start[start + 1 : end] = False
    return np.flatnonzero(is_word_start)


def _classify_characters(data: np.ndarray) -> np.ndarray:
    # Use the tokenizers regex engine for character classes, since its Unicode version may differ from Python's.
    patterns = [Regex(pattern) for pattern in _CLASS_PATTERNS]

    def classify(character: str) -> int:
        matches = (
            not NormalizedString(character).split(pattern, "removed")
            for pattern in patterns
        )
        return next(
            (class_id for class_id, matched in enumerate(matches) if matched),
            len(patterns),
        )

    return classify_bytes(data, classify)


def _mark_contractions(
    data: np.ndarray, is_hard_boundary: np.ndarray, is_word_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for contraction in CONTRACTIONS:
        match_starts = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            match_starts = match_starts[~is_hard_boundary[match_starts + offset]]
            match_starts = match_starts[data[match_starts + offset] == letter]
        is_word_start[match_starts + 1] = False
        is_word_start[match_starts + len(contraction)] = True


def _find_special_tokens(
    data: np.ndarray, text_offsets: np.ndarray, tokens: Collection[bytes]
) -> list[tuple[int, int]]:
    buffer = data.tobytes()
    present_tokens = sorted(
        (token for token in tokens if token in buffer), key=len, reverse=True
    )
    if not present_tokens:
        return []
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    text_spans = zip(text_offsets[:-1].tolist(), text_offsets[1:].tolist())
    return [
        match.span()
        for start, end in text_spans
        for match in pattern.finditer(buffer, start, end)
    ]
