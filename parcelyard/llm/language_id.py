"""Word-based language identification with character n-gram backoff (based on Jauhiainen et al., "HeLI", 2016).

A word seen in any language is scored by its log frequency in each. An out-of-vocabulary word is scored by the mean log
frequency of its longest n-grams seen in any language.

If the model is too large to send to every task, only its most frequent words are sent. The remaining words are scored
by joining against the stored word and n-gram frequency tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    log1p,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    try_element_at,
    unhex,
    xxhash64,
    zip_with,
)

from parcelyard.llm.batches import (
    with_batch_columns,
    sizes_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    group_member_indices,
    sanitize_text,
)
from parcelyard.llm.words import Words, is_char_start, index_in, split_words
from parcelyard.operators.joins import lookup_join
from parcelyard.sources.scratch import materialize

UNDETERMINED = "und"
# Smoothing: the relative frequency assigned to a word or n-gram that was not seen in a language.
UNSEEN_FREQUENCY = 1e-8

_PREDICTION_SCHEMA = "lang_pred string, score double"
_WHOLE_WORD = 0
# Longer words are represented only by their n-grams, which bounds the model's size in bytes.
_MAX_WORD_LENGTH = 40
# Break ties by hashing words with equal counts into this many ranks, so a subset can fill the remaining capacity.
_RANKS_PER_COUNT = 64


class _FrequencyTable(NamedTuple):
    """Sparse (CSR) table of feature scores by language.

    Entries for feature `i` start at `bounds[i]`. Each holds a language and its gain: the feature's log frequency
    relative to that of an unseen feature.
    """

    features: pa.Array
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Languages in descending order of training text size, with a word table followed by one table per n-gram size.

    If the tables are too large for memory, `stored` holds them as DataFrames of `feature` and per-language `gains`.
    `tables` then contains a single table of the most frequent words.
    """

    languages: list[str]
    tables: list[_FrequencyTable]
    stored: list[DataFrame] | None = None


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    longest_gram: int = 5,
    max_entries: int = 600_000,
) -> LanguageModel:
    """Fit a model by counting the words and n-grams of all labelled texts.

    At most `max_entries` frequencies are held in memory. The limit does not affect predictions: a larger model reads
    from a scratch table that lasts for the lifetime of the application. Rows with no language or no letters do not
    contribute, and duplicate rows are each counted.
    """
    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    ).dropna()
    words = map_batches(labelled, _count_words, "lang string, feature string, n bigint")
    words = words.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    schema = "lang string, size int, feature string, n bigint"
    features = map_batches(words, partial(_count_ngrams, longest_gram), schema)
    features = features.where(length("feature") <= _MAX_WORD_LENGTH)
    counts = features.groupBy("lang", "size", "feature").agg(F.sum("n").alias("n"))
    counts = materialize(
        counts.groupBy("size", "feature").agg(
            collect_list(struct("lang", "n")).alias("entries")
        )
    )
    stats = (
        counts.select("size", inline("entries"))
        .groupBy("lang", "size")
        .agg(F.sum("n"), F.count("*"))
        .collect()
    )
    totals = {(lang, size): total for lang, size, total, _ in stats}
    languages = sorted(
        {lang for lang, _ in totals}, key=lambda lang: (-totals[lang, 1], lang)
    )
    counts_by_size = [
        (
            counts.where(col("size") == size),
            {lang: totals.get((lang, size), 1) for lang in languages},
        )
        for size in range(longest_gram + 1)
    ]
    if sum(num_entries for *_, num_entries in stats) <= max_entries:
        return LanguageModel(
            languages,
            [_build_frequency_table(*table_args) for table_args in counts_by_size],
        )
    word_counts, word_totals = counts_by_size[_WHOLE_WORD]
    top_words = _build_frequency_table(
        _select_top_features(word_counts, max_entries), word_totals
    )
    return LanguageModel(
        languages,
        [top_words],
        [_build_stored_table(*table_args) for table_args in counts_by_size],
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace `lang_pred`, predicted from the full text, and its confidence `score` from 0 to 1.

    Null texts and texts without letters get `und` with score 0, as does every text if the model has no languages. Ties
    (e.g. for an unknown script) go to the language with the most training text. Rows are scored independently, so
    duplicate rows and null keys are preserved. Empty input returns no rows.
    """
    if model.stored is None:
        return with_batch_columns(
            docs,
            sanitize_text(text_col),
            partial(_identify_batch, model),
            _PREDICTION_SCHEMA,
        )
    predictions = _identify_by_joins(
        docs.select(sanitize_text(text_col).alias("text")), model
    )
    predictions = predictions.select(
        col("digest").alias("_text_digest"),
        struct("lang_pred", "score").alias("_verdict"),
    )
    joined = lookup_join(
        docs.withColumn("_text_digest", _digest(sanitize_text(text_col))),
        materialize(predictions),
        "_text_digest",
    )
    fields = {name: col("_verdict")[name] for name in ("lang_pred", "score")}
    return joined.withColumns(fields).drop("_text_digest", "_verdict")


def _identify_batch(model: LanguageModel, texts: pa.Array) -> tuple:
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    words = split_words(texts)
    return _predict_from_scores(
        model.languages,
        _sum_language_scores(model, words),
        np.diff(words.bounds),
        _has_letter(texts),
    )


def _identify_by_joins(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each distinct text, keyed by `digest`. Only words not held in memory are shuffled."""
    languages = model.languages
    num_languages = len(model.languages)
    score_frequent = partial(
        _score_frequent_words, LanguageModel(languages, model.tables)
    )
    schema = "gains array<double>, words bigint, has_letter boolean, rare array<struct<feature: string, n: bigint>>"
    partial_scores = with_batch_columns(texts, col("text"), score_frequent, schema)
    partial_scores = partial_scores.withColumns(
        {"digest": _digest(col("text")), "row": monotonically_increasing_id()}
    )
    partial_scores = materialize(partial_scores.drop("text"))

    rare_scores = _with_word_scores(partial_scores.select("row", inline("rare")), model)
    gain_sums = array(
        *(F.sum(col("gains")[i] * col("n")) for i in range(num_languages))
    )
    distinct_texts = partial_scores.drop("rare").dropDuplicates(["digest"])
    joined = distinct_texts.join(
        rare_scores.groupBy("row").agg(gain_sums.alias("more")), "row", "left"
    )
    total_gains = coalesce(
        zip_with("gains", "more", lambda gain, rare_gain: gain + rare_gain), "gains"
    )

    def predict(rows: pa.Array) -> tuple:
        gains, word_counts, has_letter = rows.flatten()
        return _predict_from_scores(
            languages,
            gains.flatten().to_numpy().reshape(-1, num_languages).T,
            word_counts.to_numpy(),
            has_letter,
        )

    return with_batch_columns(
        joined, struct(total_gains, "words", "has_letter"), predict, _PREDICTION_SCHEMA
    )


def _score_frequent_words(model: LanguageModel, texts: pa.Array) -> tuple:
    """Return each text's gains from in-memory words, word count, has-letter flag and counts of the remaining words."""
    words = split_words(texts)
    is_rare = (index_in(words.distinct, model.tables[_WHOLE_WORD].features) < 0)[
        words.codes
    ]
    pair_keys, counts = np.unique(
        words.texts()[is_rare] * len(words.distinct) + words.codes[is_rare],
        return_counts=True,
    )
    text_indices, codes = np.divmod(pair_keys, len(words.distinct))
    rare_counts = pa.StructArray.from_arrays(
        [words.distinct.take(codes), counts], ["feature", "n"]
    )
    rare_words = pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(text_indices, minlength=len(texts))), rare_counts
    )
    return (
        _sum_language_scores(model, words).T.tolist(),
        np.diff(words.bounds),
        _has_letter(texts),
        rare_words,
    )


def _with_word_scores(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Add stored `gains` for the word in `feature`, with n-gram backoff. Words that match no table are dropped."""
    joined = materialize(lookup_join(words, model.stored[_WHOLE_WORD], "feature"))
    oov_words = (
        joined.where(isnull("gains"))
        .drop("gains")
        .withColumn("word", _digest(col("feature")))
    )
    mean_gains = array(*(avg(col("gains")[i]) for i in range(len(model.languages))))
    pending = oov_words.select("word", "feature").distinct()
    scored_dfs = [
        pending.select("word", lit(None).cast("array<double>").alias("gains")).limit(0)
    ]
    for size in range(len(model.stored) - 1, 0, -1):
        pending = materialize(
            pending.withColumn("number", monotonically_increasing_id())
        )
        if pending.isEmpty():
            break
        ngrams = map_batches(
            pending, partial(_explode_ngrams, size), "number bigint, feature string"
        )
        ngram_scores = (
            lookup_join(ngrams, model.stored[size], "feature", "inner")
            .groupBy("number")
            .agg(mean_gains.alias("gains"))
        )
        with_scores = materialize(pending.join(ngram_scores, "number", "left"))
        scored_dfs.append(with_scores.where(isnotnull("gains")).select("word", "gains"))
        pending = with_scores.where(isnull("gains")).select("word", "feature")
    backoff_scores = lookup_join(
        oov_words, reduce(DataFrame.union, scored_dfs), "word", "inner"
    ).drop("word")
    return joined.where(isnotnull("gains")).unionByName(backoff_scores)


def _explode_ngrams(size: int, batch: pa.RecordBatch) -> Iterator[tuple]:
    ngrams, word_indices = _extract_features(batch["feature"], size)
    yield batch["number"].take(word_indices), ngrams


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _sum_language_scores(model: LanguageModel, words: Words) -> np.ndarray:
    """Sum word scores into a matrix of shape (languages, texts)."""
    text_indices = words.texts()
    word_scores = _score_words(model, words.distinct)
    return np.array(
        [
            np.bincount(text_indices, scores[words.codes], len(words.bounds) - 1)
            for scores in word_scores.T
        ]
    )


def _predict_from_scores(
    languages: list[str],
    scores: np.ndarray,
    word_counts: np.ndarray,
    has_letter: pa.Array,
) -> tuple:
    # The words of a text are far from independent, so divide the scores by the square root of the word count.
    logits = (scores - scores.max(axis=0)) / np.sqrt(np.maximum(word_counts, 1))
    predictions = pa.array(languages).take(scores.argmax(axis=0))
    return pc.if_else(has_letter, predictions, UNDETERMINED), pc.if_else(
        has_letter, 1 / np.exp(logits).sum(axis=0), 0.0
    )


def _score_words(model: LanguageModel, words: pa.Array) -> np.ndarray:
    """Return scores of shape (words, languages), backing off from whole words to the longest matching n-grams."""
    num_languages = len(model.languages)
    scores = np.zeros((len(words), num_languages))
    pending = np.arange(len(words))
    for size in (_WHOLE_WORD, *range(len(model.tables) - 1, 0, -1)):
        if not len(pending):
            break
        table = model.tables[size]
        features, word_indices = _extract_features(words.take(pending), size)
        feature_indices = index_in(features, table.features)
        feature_indices, word_indices = (
            feature_indices[feature_indices >= 0],
            word_indices[feature_indices >= 0],
        )
        match_indices, entry_indices = group_member_indices(
            np.diff(table.bounds)[feature_indices]
        )
        entry_indices += table.bounds[feature_indices[match_indices]]
        gain_sums = np.bincount(
            word_indices[match_indices] * num_languages
            + table.languages[entry_indices],
            table.gains[entry_indices],
            len(pending) * num_languages,
        )
        match_counts = np.bincount(word_indices, minlength=len(pending))
        scores[pending] = (
            gain_sums.reshape(-1, num_languages) / np.maximum(match_counts, 1)[:, None]
        )
        pending = pending[match_counts == 0]
    return scores


def _extract_features(words: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Return the features (whole words, or n-grams of space-padded words) and each feature's source word index."""
    if size == _WHOLE_WORD:
        return words, np.arange(len(words))
    padded = pc.binary_join_element_wise("", words, "", " ")
    data, _ = flatten_bytes(padded)
    char_offsets = np.append(np.flatnonzero(is_char_start(data)), len(data))
    lengths = pc.utf8_length(padded).to_numpy()
    word_indices, positions = group_member_indices(np.maximum(lengths - size + 1, 0))
    starts = sizes_to_offsets(lengths)[word_indices] + positions
    # N-grams that start `size` characters apart do not overlap, so each shift is a view of the same buffer.
    indices_by_shift = [
        np.flatnonzero(starts % size == shift)
        for shift in range(min(size, len(char_offsets)))
    ]
    ngrams = [
        unflatten_bytes(data, char_offsets[shift::size]).take(starts[indices] // size)
        for shift, indices in enumerate(indices_by_shift)
    ]
    return (
        pa.concat_arrays(ngrams).cast(pa.string(), safe=False),
        word_indices[np.concatenate(indices_by_shift)],
    )


def _group_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    return (
        (language, batch.filter(pc.equal(batch["lang"], language)))
        for language in pc.unique(batch["lang"])
    )


def _count_words(batch: pa.RecordBatch) -> Iterator[tuple]:
    for language, rows in _group_by_language(batch):
        words = split_words(rows["text"])
        yield pa.repeat(language, len(words.distinct)), words.distinct, np.bincount(
            words.codes
        )


def _count_ngrams(longest_gram: int, batch: pa.RecordBatch) -> Iterator[tuple]:
    for language, rows in _group_by_language(batch):
        for size in range(longest_gram + 1):
            features, word_indices = _extract_features(rows["feature"], size)
            encoded = features.dictionary_encode()
            counts = np.bincount(
                encoded.indices.to_numpy(), rows["n"].to_numpy()[word_indices]
            ).astype(np.int64)
            yield pa.repeat(language, len(counts)), np.full(
                len(counts), size
            ), encoded.dictionary, counts


def _select_top_features(counts: DataFrame, max_entries: int) -> DataFrame:
    """Select the most frequent features, up to `max_entries` entries in total. Each keeps all its language entries."""
    total_count = aggregate(
        "entries.n", lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    ranked = counts.withColumn(
        "rank",
        total_count * _RANKS_PER_COUNT
        + pmod(xxhash64("feature"), lit(_RANKS_PER_COUNT)),
    )
    entries_per_rank = ranked.groupBy("rank").agg(
        F.sum(F.size("entries")).alias("entries")
    )
    top_ranks = entries_per_rank.orderBy(desc("rank")).limit(max_entries).toArrow()
    selected_ranks = top_ranks["rank"].to_numpy()[
        np.cumsum(top_ranks["entries"].to_numpy()) <= max_entries
    ]
    return (
        ranked.where(col("rank") >= int(selected_ranks[-1]))
        if len(selected_ranks)
        else ranked.limit(0)
    )


def _build_frequency_table(
    counts: DataFrame, totals: dict[str, int]
) -> _FrequencyTable:
    entries = counts.select("feature", inline("entries")).toArrow()
    entries = entries.sort_by([("feature", "ascending"), ("lang", "ascending")])
    features = entries["feature"].combine_chunks().dictionary_encode()
    language_indices = index_in(
        entries["lang"], pa.array(list(totals), pa.string())
    ).astype(np.int32)
    frequencies = (
        entries["n"].to_numpy() / np.array(list(totals.values()))[language_indices]
    )
    offsets = sizes_to_offsets(np.bincount(features.indices.to_numpy())).astype(
        np.int32
    )
    return _FrequencyTable(
        features.dictionary,
        offsets,
        language_indices,
        np.log1p(frequencies / UNSEEN_FREQUENCY).astype(np.float32),
    )


def _build_stored_table(counts: DataFrame, totals: dict[str, int]) -> DataFrame:
    """Compute per-language gains for each feature, rounded to float32 so stored and in-memory lookups agree."""
    frequencies = (
        try_element_at(map_from_entries("entries"), lit(lang)) / total
        for lang, total in totals.items()
    )
    gains = (
        log1p(coalesce(freq, lit(0)) / UNSEEN_FREQUENCY).cast("float").cast("double")
        for freq in frequencies
    )
    return counts.select("feature", array(*gains).alias("gains"))
