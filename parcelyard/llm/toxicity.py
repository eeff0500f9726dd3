"""Toxicity scoring based on the clauses matched by a weighted grammar (see `toxicity_grammar`)."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from parcelyard.llm.batches import with_batch_columns, sanitize_text
from parcelyard.llm.boosting import sigmoid
from parcelyard.llm.toxicity_grammar import (
    GRAMMAR,
    PUNCTUATION_BY_ROLE,
    WORDS_BY_ROLE,
    Role,
)
from parcelyard.llm.words import Words, index_in, split_words

# Baseline log odds for a text with no matches. A single untargeted insult at the default weight does not outweigh it;
# a second insult, a targeted insult or a threat does.
CLEAN_LOG_ODDS = -4.0
DEFAULT_WEIGHT = 3.0

WORD_TO_ROLE = {
    word: role for role, words in WORDS_BY_ROLE.items() for word in words.split()
}
WORD_TO_ROLE |= {
    char: role for role, chars in PUNCTUATION_BY_ROLE.items() for char in chars
}
BUILT_IN_WEIGHTS = {
    word: DEFAULT_WEIGHT
    for word, role in WORD_TO_ROLE.items()
    if role in (Role.INSULT, Role.HARM)
}

_MIN_STEM_LENGTH = 4
_MAX_SUFFIX_LENGTH = 5


class Match(NamedTuple):
    """A matched insult or threat: text index, clause byte span, tags, lexicon entry index and grammar path weight."""

    text: int
    clause: tuple[int, int]
    tags: tuple[str, ...]
    entry: int
    factor: float


class Lexicon:
    """Insults and harm verbs with their log-odds weights. A wildcard entry like `idiot*` matches a short suffix."""

    def __init__(self, weights: Mapping[str, float] = BUILT_IN_WEIGHTS):
        self.entries = pa.array(list(weights), pa.string())
        self.weights = np.array(list(weights.values()), float)

    def entry_of(self, words: pa.Array) -> np.ndarray:
        """Return the index of the longest matching entry for each word, or -1 if none matches."""
        entry_ids = np.full(len(words), -1)
        for indices, forms in generate_entry_forms(words):
            entry_ids[indices] = np.where(
                entry_ids[indices] < 0,
                index_in(forms, self.entries),
                entry_ids[indices],
            )
        return entry_ids

    def matches(self, words: Words) -> Iterator[Match]:
        """Yield grammar matches, parsing only sentences that contain a lexicon word since no others can match."""
        entry_ids = self.entry_of(words.distinct)
        role_indices = index_in(words.distinct, pa.array(list(WORD_TO_ROLE)))
        default_role = np.where(entry_ids >= 0, Role.INSULT, Role.OTHER)
        roles = np.where(
            role_indices >= 0,
            np.array(list(WORD_TO_ROLE.values()))[role_indices],
            default_role,
        ).astype(np.int8)
        entry_ids = entry_ids[words.codes]
        roles = roles[words.codes]
        # A closing quotation mark right after a full stop still belongs to its sentence.
        quotes = (
            np.flatnonzero((roles[1:] == Role.QUOTE) & (roles[:-1] == Role.STOP)) + 1
        )
        roles[
            quotes[
                (words.starts[quotes] == words.ends[quotes - 1])
                & ~_is_line_start(words, quotes)
            ]
        ] = Role.STOP

        sentence_bounds = np.union1d(
            words.bounds, np.flatnonzero(roles == Role.STOP) + 1
        )
        for i in np.unique(
            sentence_bounds.searchsorted(np.flatnonzero(entry_ids >= 0), "right")
        ):
            yield from _parse_sentence(
                words, roles, entry_ids, sentence_bounds[i - 1], sentence_bounds[i]
            )


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon | None = None, text_col: str = "text"
) -> DataFrame:
    """Add or replace the columns `score` (0 to 1, toxic at 0.5 or above) and `clauses` (the contributing clauses).

    Each clause has its text, matched patterns and weight. Clause weights are summed, so a long text cannot dilute
    them. `lexicon` defaults to the built-in lexicon; use `toxicity_training.fit_lexicon` to train a better one.

    Null, empty and harmless texts all get the minimum score and no clauses. Rows are scored independently, so
    duplicate rows and null keys are preserved, and empty input produces empty output.
    """
    lexicon = lexicon or Lexicon()

    def score_batch(texts: pa.Array) -> tuple:
        words = tokenize_clauses(texts)
        matches_by_clause: dict[tuple[int, tuple[int, int]], list[Match]] = {}
        for match in lexicon.matches(words):
            matches_by_clause.setdefault((match.text, match.clause), []).append(match)
        log_odds = np.full(len(texts), CLEAN_LOG_ODDS)
        clauses = [[] for _ in range(len(texts))]
        for (text_id, (start, end)), matches in matches_by_clause.items():
            if weight := sum(
                lexicon.weights[match.entry] * match.factor for match in matches
            ):
                patterns = ["+".join(match.tags) for match in matches]
                clauses[text_id].append(
                    (words.data[start:end].tobytes().decode(), patterns, weight)
                )
                log_odds[text_id] += weight
        return sigmoid(log_odds), clauses

    output_schema = "score double, clauses array<struct<text: string, patterns: array<string>, weight: double>>"
    return with_batch_columns(docs, sanitize_text(text_col), score_batch, output_schema)


def tokenize_clauses(texts: pa.Array) -> Words:
    """Tokenize texts into words and the punctuation used by the grammar."""
    return split_words(texts, "".join(PUNCTUATION_BY_ROLE.values()))


def generate_entry_forms(words: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield word indices and the entry forms they could match, longest first. Words with a role are not stemmed."""
    yield np.arange(len(words)), words
    lengths = np.where(
        index_in(words, pa.array(list(WORD_TO_ROLE))) < 0,
        pc.utf8_length(words).to_numpy(),
        0,
    )
    for suffix_len in range(1, _MAX_SUFFIX_LENGTH + 1):
        indices = np.flatnonzero(lengths >= _MIN_STEM_LENGTH + suffix_len)
        yield indices, pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.take(indices), 0, -suffix_len), "*", ""
        )


def _is_line_start(words: Words, positions: np.ndarray) -> np.ndarray:
    return np.isin(positions, words.bounds) | (
        words.data[words.starts[positions - 1]] == ord("\n")
    )


def _parse_sentence(
    words: Words, roles: np.ndarray, entry_ids: np.ndarray, start: int, stop: int
) -> Iterator[Match]:
    text_id = int(words.bounds.searchsorted(start, "right")) - 1
    state, entry_id, pending = 0, -1, []
    for position, role in enumerate(roles[start:stop].tolist(), start):
        state, output, factor = GRAMMAR[state][role]
        if role in (Role.INSULT, Role.HARM):
            entry_id = int(entry_ids[position])
        if output.tags and entry_id >= 0:
            pending.append((output.tags, entry_id, factor))
        if role == Role.PAUSE or position == stop - 1:
            clause_span = int(words.starts[start]), int(words.ends[position])
            yield from (Match(text_id, clause_span, *fields) for fields in pending)
            start, pending = position + 1, []
