import math
import re
from collections import Counter

import pytest

from parcelyard.llm.language_id import (
    UNSEEN_FREQUENCY,
    fit_language_model,
    identify_language,
)
from tests.helpers import assert_rows, create_df, rows_of
from tests.llm.corpora import documents, generate_text

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ren"),
    "bb": ("ka", "ñé", "ost", "va"),
    "cc": ("ж", "да", "mi", "ки"),
}
TRAINING_DATA = [
    (generate_text(n, 50, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for n in range(4 + (lang == "bb"))
]


def features(word, size):
    return (
        [f" {word} "[start : start + size] for start in range(len(word) + 3 - size)]
        if size
        else [word]
    )


def judged_word_by_word(text):
    counts = {(lang, size): Counter() for lang in SYLLABLES for size in range(6)}
    for (training_text, lang), size in (
        (row, size) for row in TRAINING_DATA for size in range(6)
    ):
        counts[lang, size].update(
            feature
            for word in training_text.split()
            for feature in features(word, size)
        )
    words = re.findall(r"[^\W\d_]+", text.lower())
    log_scores = dict.fromkeys(["bb", "aa", "cc"], 0.0)
    for word in words:
        for size in (0, 5, 4, 3, 2, 1):
            if known_features := [
                feature
                for feature in features(word, size)
                if any(counts[lang, size][feature] for lang in log_scores)
            ]:
                for lang in log_scores:
                    frequencies = [
                        counts[lang, size][feature] / counts[lang, size].total()
                        for feature in known_features
                    ]
                    log_scores[lang] += sum(
                        math.log(frequency + UNSEEN_FREQUENCY)
                        for frequency in frequencies
                    ) / len(known_features)
                break
    best_lang = max(log_scores, key=log_scores.get)
    return best_lang, 1 / sum(
        math.exp((log_score - log_scores[best_lang]) / len(words) ** 0.5)
        for log_score in log_scores.values()
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "aa"), ("", "bb"), ("123", "digits"), ("ka ka ka", None)]
    return fit_language_model(
        create_df(spark, "text string, lang string", TRAINING_DATA + invalid_rows)
    )


def test_scores_match_reference_ngram_backoff(spark, model):
    texts = [
        "ka",
        "KA mi",
        "Ñé, ñé!",
        "lolololololo",
        "xostx",
        "ъдаъ",
        "n",
        "ka kaq 12 miж",
        "中文",
        generate_text(1, 30),
    ]
    predictions = rows_of(
        identify_language(documents(spark, enumerate(texts)), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    for doc_id, language, score in predictions:
        assert (language, pytest.approx(score, abs=1e-4)) == judged_word_by_word(
            texts[doc_id]
        )


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    long_text = (
        generate_text(1, 20_000, SYLLABLES["aa"])
        + " "
        + generate_text(1, 200_000, SYLLABLES["cc"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 \u0301!"),
        (4, long_text),
        (4, long_text),
        (None, long_text),
    ]
    predictions = identify_language(documents(spark, rows, "score", "lang"), model)
    assert_rows(
        rows_of(predictions, "doc_id", "lang_pred", "score", "lang"),
        [
            (doc_id, *(("cc", 1.0) if text == long_text else ("und", 0.0)), "own")
            for doc_id, text in rows
        ],
    )
    assert rows_of(identify_language(documents(spark, []), model)) == []


def test_model_size_respects_max_entries(spark):
    model = fit_language_model(
        create_df(spark, "text string, lang string", TRAINING_DATA), max_entries=180
    )
    assert 90 < sum(len(table.gains) for table in model.tables) <= 180


@pytest.mark.parametrize("max_entries", [0, 180])
def test_scores_use_all_counts_when_model_exceeds_max_entries(spark, max_entries):
    model = fit_language_model(
        create_df(spark, "text string, lang string", TRAINING_DATA),
        max_entries=max_entries,
    )
    training_words = sorted(
        {word for text, _ in TRAINING_DATA for word in text.split()}
    )
    texts = [
        *training_words,
        "lolololololo " * 2,
        "xostx",
        "ъдаъ",
        "n",
        "ka kaq 12 miж",
        "中文",
        generate_text(1, 30),
        generate_text(1, 30),
    ]
    expected = [*map(judged_word_by_word, texts), *[("und", 0.0)] * 3]
    predictions = identify_language(
        documents(spark, enumerate([*texts, None, "", "12 \u0301"]), "score", "row"),
        model,
    )
    assert predictions.columns == ["doc_id", "text", "score", "row", "lang_pred"]
    assert rows_of(predictions, "doc_id", "lang_pred", "score") == [
        (doc_id, language, pytest.approx(score, abs=1e-4))
        for doc_id, (language, score) in enumerate(expected)
    ]


def test_empty_training_data_predicts_undetermined(spark):
    model = fit_language_model(create_df(spark, "text string, lang string", []))
    assert rows_of(identify_language(documents(spark, [(1, "words")]), model)) == [
        (1, "words", "und", 0.0)
    ]
