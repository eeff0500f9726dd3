"""Lexicon training: learn corpus-specific insults and all entry weights from texts labelled toxic or clean.

Spark finds the words and stems associated with toxic texts, ranks them by how many toxic texts they account for, and
runs the grammar over the sample. Only the top entries' matches are collected to the driver for logistic regression.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, desc, length, log, when, xxhash64

from parcelyard.llm.batches import map_batches, sanitize_text
from parcelyard.llm.boosting import sigmoid
from parcelyard.llm.toxicity import (
    BUILT_IN_WEIGHTS,
    CLEAN_LOG_ODDS,
    WORD_TO_ROLE,
    DEFAULT_WEIGHT,
    Lexicon,
    generate_entry_forms,
    tokenize_clauses,
)
from parcelyard.llm.words import split_words
from parcelyard.sources.scratch import materialize

# Minimum log-likelihood ratio for a word's association with toxic texts to count as significant.
_SIGNIFICANCE_THRESHOLD = 8.0
_CANDIDATES_PER_ENTRY = 100
_MAX_ENTRY_LENGTH = 40
# An entry is trusted if its typical attribution share reaches this value. Smoothing discounts evidence from one text.
_TRUSTED_SHARE = 0.08
_SMOOTHING = 0.5
_WORDS_PER_STEM = 3
# Prior variances of the weights. Untrusted weights move only if many texts are not explained by the trusted entries.
_TRUSTED_VARIANCE = 4.0
_OTHER_VARIANCE = 0.002
_TRAINING_STEPS = 400


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_labels: int = 30_000,
    max_entries: int = 1_000,
) -> Lexicon:
    """Fit a lexicon of the built-in entries plus up to `max_entries` learned entries and their shared stems.

    At most `max_labels` labels are sampled, by a hash of the id. Labels other than 0 and 1, null ids and labels with no
    matching document are dropped. Texts are deduplicated and count as toxic if any duplicate is labelled toxic. If the
    sample does not contain both classes, there is nothing to learn and the built-in lexicon is returned.
    """
    sample = materialize(
        _sample_labelled_texts(docs, labels, id_col, text_col, label_col, max_labels)
    )
    base_rate = sample.agg(avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return Lexicon()
    candidates = _find_candidate_entries(
        sample, base_rate, max_entries * _CANDIDATES_PER_ENTRY
    )
    top_entries = _select_top_entries(sample, candidates, max_entries)
    prior = Lexicon(
        _find_shared_stems(top_entries, candidates) | top_entries | BUILT_IN_WEIGHTS
    )
    matches_df = map_batches(
        sample,
        partial(_matches, prior),
        "toxic int, entries array<int>, factors array<double>",
    )
    weights = _fit_weights(
        matches_df.orderBy(xxhash64(*matches_df.columns)).limit(max_labels).toArrow(),
        prior.weights,
    )
    return Lexicon(dict(zip(prior.entries.to_pylist(), weights)))


def _sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    size: int,
) -> DataFrame:
    labels_df = labels.select(
        col(id_col).alias("id"), col(label_col).try_cast("int").alias("toxic")
    ).dropna()
    labels_df = (
        labels_df.where(col("toxic").isin(0, 1))
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels_df = broadcast(labels_df.orderBy(xxhash64("id"), "id").limit(size))
    texts_df = docs.select(col(id_col).alias("id"), col(text_col).alias("text")).join(
        sampled_labels_df, "id"
    )
    return texts_df.groupBy(sanitize_text("text").alias("text")).agg(
        F.max("toxic").alias("toxic")
    )


def _find_candidate_entries(sample: DataFrame, base_rate: float, limit: int) -> Lexicon:
    """Find words and stems that occur mostly in toxic texts, and significantly more often than the base rate predicts."""
    counts_df = map_batches(
        sample, _count_forms, "form string, texts bigint, toxic bigint"
    )
    counts_df = counts_df.groupBy("form").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    total, toxic = col("texts"), col("toxic")

    def llr_term(observed: Column, rate: float) -> Column:
        return when(observed > 0, observed * log(observed / (total * rate))).otherwise(
            0
        )

    is_eligible = ~col("form").isin(list(WORD_TO_ROLE)) & (
        length("form") <= _MAX_ENTRY_LENGTH
    )
    candidates_df = counts_df.where(
        is_eligible & (toxic >= total * max(base_rate, 0.5))
    )
    scored_df = candidates_df.withColumn(
        "evidence", llr_term(toxic, base_rate) + llr_term(total - toxic, 1 - base_rate)
    )
    top_df = (
        scored_df.where(col("evidence") >= _SIGNIFICANCE_THRESHOLD)
        .orderBy(desc("evidence"), "form")
        .limit(limit)
    )
    return Lexicon(
        dict.fromkeys(top_df.toArrow()["form"].to_pylist(), 0.0) | BUILT_IN_WEIGHTS
    )


def _count_forms(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield total and toxic document frequencies per word and stem. A stem may count a few distinct words per text."""
    words = split_words(batch["text"])
    text_ids, codes = _cap_pair_repeats(words.texts(), words.codes)
    indices, forms = zip(*generate_entry_forms(words.distinct))
    encoded = pa.concat_arrays(forms).dictionary_encode()
    forms_by_word = np.full((len(words.distinct), len(forms)), -1)
    forms_by_word[
        np.concatenate(indices), np.repeat(np.arange(len(forms)), list(map(len, forms)))
    ] = encoded.indices
    text_ids, form_ids = _cap_pair_repeats(
        np.repeat(text_ids, len(forms)), forms_by_word[codes].ravel(), _WORDS_PER_STEM
    )
    toxic_counts = np.bincount(form_ids, batch["toxic"].to_numpy()[text_ids]).astype(
        np.int64
    )
    yield encoded.dictionary, np.bincount(form_ids), toxic_counts


def _select_top_entries(
    sample: DataFrame, candidates: Lexicon, limit: int
) -> dict[str, float]:
    """Return initial weights for the top entries by attribution, which each toxic text splits evenly among its entries.

    Duplicates of one toxic text make all of its rare words look toxic. Because there are many such words, each gets
    only a tiny share of the attribution, so they start at zero instead of the default weight.
    """

    def compute_shares(batch: pa.RecordBatch) -> Iterator[tuple]:
        words = split_words(batch["text"])
        text_ids, entry_ids = _cap_pair_repeats(
            words.texts(), candidates.entry_of(words.distinct)[words.codes]
        )
        yield candidates.entries.take(entry_ids), 1 / np.bincount(text_ids)[text_ids]

    shares_df = map_batches(
        sample.where(col("toxic") == 1), compute_shares, "form string, share double"
    )
    share = col("share").cast("decimal(10, 9)")
    totals_df = shares_df.groupBy("form").agg(
        F.sum(share).alias("blame"), F.sum(share * share).alias("squares")
    )
    is_trusted = col("squares") / (col("blame") + _SMOOTHING) >= _TRUSTED_SHARE
    top_df = totals_df.orderBy(desc("blame"), "form").limit(limit)
    return dict(
        top_df.select("form", when(is_trusted, DEFAULT_WEIGHT).otherwise(0.0)).collect()
    )


def _find_shared_stems(
    weights: dict[str, float], candidates: Lexicon
) -> dict[str, float]:
    """Find candidate stems shared by several trusted words, to cover suffixes not seen in the sample."""
    words = [form for form, weight in weights.items() if weight and form.isalpha()]
    counts = Counter(
        form
        for _, forms in generate_entry_forms(pa.array(words, pa.string()))
        for form in forms.to_pylist()
    )
    return {
        stem: DEFAULT_WEIGHT
        for stem in candidates.entries.to_pylist()
        if counts[stem] >= _WORDS_PER_STEM
    }


def _matches(lexicon: Lexicon, batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield the label, matched entries and summed grammar weight per entry for each text with matches."""
    factors: dict[int, Counter] = {}
    for match in lexicon.matches(tokenize_clauses(batch["text"])):
        factors.setdefault(match.text, Counter())[match.entry] += match.factor
    labels = batch["toxic"].to_numpy()[list(factors)]
    yield labels, [list(totals) for totals in factors.values()], [
        list(totals.values()) for totals in factors.values()
    ]


def _fit_weights(examples: pa.Table, prior: np.ndarray) -> np.ndarray:
    """Fit non-negative MAP weights under a Gaussian prior using Rprop (Riedmiller and Braun, 1993)."""
    entry_lists = examples["entries"].combine_chunks()
    rows = entry_lists.value_parent_indices().to_numpy()
    entry_ids = entry_lists.flatten().to_numpy()
    factors = examples["factors"].combine_chunks().flatten().to_numpy()
    labels = examples["toxic"].to_numpy()
    variances = np.where(prior > 0, _TRUSTED_VARIANCE, _OTHER_VARIANCE)
    weights = prior.copy()
    step_sizes = np.full(len(prior), 0.1)
    prev_direction = np.zeros(len(prior))
    for _ in range(_TRAINING_STEPS):
        errors = (
            sigmoid(
                CLEAN_LOG_ODDS
                + np.bincount(rows, weights[entry_ids] * factors, len(labels))
            )
            - labels
        )
        gradient = (
            np.bincount(entry_ids, errors[rows] * factors, len(prior))
            + (weights - prior) / variances
        )
        direction = np.sign(gradient)
        step_sizes = np.minimum(
            step_sizes * np.where(direction == prev_direction, 1.2, 0.5), 0.5
        )
        weights = np.maximum(weights - step_sizes * direction, 0)
        prev_direction = direction
    return weights


def _cap_pair_repeats(
    text_ids: np.ndarray, items: np.ndarray, max_repeats: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Keep at most `max_repeats` occurrences of each (text id, item) pair, dropping items equal to -1."""
    pairs = np.sort(
        np.append(
            np.full(max_repeats, -1), text_ids[items >= 0] << 32 | items[items >= 0]
        )
    )
    pairs = pairs[max_repeats:][pairs[max_repeats:] != pairs[:-max_repeats]]
    return pairs >> 32, pairs & 0xFFFFFFFF
