"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
from random import Random

import numpy as np
import pytest

from parcelyard.llm import boosting
from parcelyard.llm.pii import fit_pii_model, redact_pii
from parcelyard.llm.pii_candidates import features, find_loose_spans, find_strict_spans
from parcelyard.llm.pii_examples import made_up_example, generate_synthetic_examples
from tests.helpers import rows_of
from tests.llm.corpora import documents, generate_text

REDACTIONS = {
    "write to ana.b@example.org, or call +44 20 7946 0958.": "write to [EMAIL], or call [PHONE].",
    "😀 from 192.0.2.17 with 4111 1111 1111 1111": "😀 from [IP] with [CARD]",
    "ask joe [at] example [dot] com today": "ask [EMAIL] today",
    "señor.muñoz@example.com": "[EMAIL]",
    "reach us on (212) 555-0142 or 212-555-0143!": "reach us on [PHONE] or [PHONE]!",
    "phone: 2125550142": "phone: [PHONE]",
    "seen at 198[.]51[.]100[.]7 and 2001:db8::8a2e:7334": "seen at [IP] and [IP]",
    "my card 4111 1111 1111 1112 was refused": "my card [CARD] was refused",
    "so +1 (578) 555-0137 4111111111111111 then": "so [PHONE] [CARD] then",
}
NON_PII_TEXTS = [
    "order 2125550142 ships on 2026-03-14 at 10:30:45",
    "the town had 1 250 000 people in 1999-2004",
    "pi is 3.14159265 and the ISBN is 978-0-306-40615-7",
    "read more at example.com or meet us @ noon",
    "Licensed under the Apache License, Version 2.0.",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def passes_luhn(digits):
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


def test_strict_spans_are_leftmost_regex_matches_that_pass_validation():
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    rng, seen_kinds = Random(1), set()
    fragments = [
        *"@..  -+()é٣a",
        "4111",
        "0255",
        "256",
        "1.2",
        "7",
        "+1",
        "x.y",
        "00000",
    ]
    for text in ("".join(rng.choices(fragments, k=40)) for _ in range(4_000)):
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in rules.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
        ]
        assert find_strict_spans(text) == expected
        seen_kinds |= {kind for kind, _, _ in expected}
    assert seen_kinds == set(rules)


def test_redacts_pii_and_preserves_similar_non_pii(spark, model):
    expected = REDACTIONS | dict(zip(NON_PII_TEXTS, NON_PII_TEXTS))
    assert (
        dict(
            rows_of(
                redact_pii(documents(spark, enumerate(expected)), model),
                "text",
                "redacted",
            )
        )
        == expected
    )


def test_model_is_accurate_and_calibrated_on_unseen_examples(model):
    examples = [made_up_example(seed) for seed in range(10**6, 10**6 + 1_500)]
    candidates = [
        (text, span, span in true_spans)
        for text, true_spans in examples
        for span in find_loose_spans(text)
    ]
    labels = np.array([label for _, _, label in candidates])
    probabilities = model.probabilities(
        np.array([features(text, span) for text, span, _ in candidates])
    )
    predicted = probabilities >= [
        model.thresholds[span.kind] for _, span, _ in candidates
    ]
    assert labels.mean() < 0.7 and labels[predicted].mean() >= 0.96
    assert labels[predicted].sum() >= 0.93 * sum(
        len(true_spans) for _, true_spans in examples
    )
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.01)


def test_boosted_trees_learn_feature_interaction():
    rows = np.random.default_rng(0).integers(boosting.FEATURE_VALUES, size=(3_000, 4))
    labels = (rows[:, 0] > 20) ^ (rows[:, 2] > 40)
    trees = boosting.fit_trees(rows[:2_000], labels[:2_000], trees=10, depth=3)
    assert ((boosting.predict_margins(trees, rows[2_000:]) > 0) == labels[2_000:]).all()


def test_handles_edge_case_rows(spark, model):
    long_text = f"{generate_text(1, 100_000)} {'a' * 200_000} {'9' * 50_000}.1.1.1 ana@example.org"
    rows = [(1, None), (2, ""), (3, long_text), (3, long_text), (None, "@ + 1")]
    redacted_df = redact_pii(documents(spark, rows, "pii", "redacted"), model)
    assert rows_of(redacted_df, "doc_id", "redacted") == [
        (doc_id, text and text.replace("ana@example.org", "[EMAIL]"))
        for doc_id, text in rows
    ]
    assert rows_of(redact_pii(documents(spark, []), model)) == []


def test_rejects_too_few_training_examples(spark):
    with pytest.raises(ValueError, match="examples"):
        fit_pii_model(generate_synthetic_examples(spark, 0))
