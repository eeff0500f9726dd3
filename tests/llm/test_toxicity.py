"""Tests for toxicity scoring. All insults and threats are synthetic."""

from itertools import product
from random import Random

import pytest

from parcelyard.llm import toxicity_grammar as grammar
from parcelyard.llm.toxicity import BUILT_IN_WEIGHTS, score_toxicity
from parcelyard.llm.toxicity_training import fit_lexicon
from tests.helpers import create_df, rows_of
from tests.llm.corpora import documents, generate_text

# Each case is (text, whether it is toxic, expected patterns per clause).
CLAUSE_CASES = [
    ("Please take out the trash.", False, [["insult"]]),
    ("You are such an IDIOT!", True, [["insult+targeted"]]),
    ("What a stupid, worthless plan", True, [["insult"], ["insult"]]),
    ("You aren't an idiot or a loser.", False, [["insult+targeted+negated"] * 2]),
    ("No, you idiot", True, [["insult+targeted"]]),
    ("She said you are an idiot. So?", False, [["insult+targeted+reported"]]),
    ('The note read "you moron" in red', False, [["insult+targeted+reported"]]),
    ('"Hello." You are scum.', True, [["insult+targeted"]]),
    ("He said so. I will kill you", True, [["threat"]]),
    ("I would never kill you", False, [["threat+negated"]]),
    ("Ich werde dich töten", True, [["threat"]]),
    ("You kill time and shoot photos", False, []),
    ("Scunthorpe's clownfish", False, []),
]


def test_clause_scores_account_for_target_negation_and_reported_speech(spark):
    scored = (
        score_toxicity(documents(spark, enumerate(text for text, _, _ in CLAUSE_CASES)))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.text, row.score >= 0.5, [clause.patterns for clause in row.clauses])
        for row in scored
    ] == CLAUSE_CASES
    assert scored[4].clauses[0].text == "you idiot"


def test_composed_transition_table_matches_transducer_cascade():
    cascade = [
        grammar.insults,
        grammar.threats,
        grammar.targets,
        grammar.negations,
        grammar.reported_speech,
    ]
    for roles in product(grammar.Role, repeat=4):
        symbols = [grammar.Symbol(role) for role in roles]
        weights = [1.0] * 4
        for transducer in cascade:
            state = None
            for i in range(4):
                state, symbols[i], weight = transducer(state, symbols[i])
                weights[i] *= weight
        state = 0
        for role, *expected in zip(roles, symbols, weights):
            state, *actual = grammar.GRAMMAR[state][role]
            assert actual == expected


def test_long_text_does_not_dilute_toxic_clause_and_neutral_texts_score_equally(spark):
    long_text = generate_text(1, 300_000) + ". You idiot"
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (4, long_text),
        (None, "fine"),
    ]
    scored = rows_of(
        score_toxicity(documents(spark, rows, "score", "clauses")), "doc_id", "score"
    )
    assert [(doc_id, score >= 0.5) for doc_id, score in scored] == [
        (doc_id, text == long_text) for doc_id, text in rows
    ]
    assert len({score for _, score in scored}) == 2
    assert rows_of(score_toxicity(documents(spark, []))) == []


def test_learns_insults_and_stems_without_overfitting_to_near_duplicates(spark):
    rng, rows = Random(1), []
    insults = [
        "grumbix",
        *(f"zorvat{suffix}" for suffix in "a e i o u ar es ul ix on".split()),
    ]
    neutral_text = generate_text(1, 120, ("pe", "qui", "dra", "bo", "fy"))
    for doc_id in range(900):
        if doc_id % 3 == 0:
            rows.append(
                (
                    doc_id,
                    f"{neutral_text} {generate_text(doc_id, 2)} grumbix grumbix",
                    1,
                )
            )
        else:
            toxic = doc_id % 10 == 1
            rows.append(
                (
                    doc_id,
                    " ".join(
                        [generate_text(doc_id, 60), *rng.choices(insults, k=3 * toxic)]
                    ),
                    int(toxic),
                )
            )
    edge_case_labels = [(None, 1), (2, None), (5, 7), (5_000, 1), (4, 0)]
    labels_df = create_df(
        spark,
        "doc_id bigint, toxic int",
        [(doc_id, toxic) for doc_id, _, toxic in rows] + edge_case_labels,
    )
    lexicon = fit_lexicon(
        documents(spark, [row[:2] for row in rows], "toxic", "id"),
        labels_df,
        max_labels=800,
    )

    unseen_texts = [
        f"{generate_text(0, 50)} grumbix zorvata",
        "zorvatem ka Zorvatys",
        neutral_text,
        "not grumbix or zorvata",
        "ka lo",
    ]
    scored = rows_of(
        score_toxicity(documents(spark, enumerate(unseen_texts)), lexicon),
        "doc_id",
        "score",
    )
    assert [score >= 0.5 for _, score in scored] == [True, True, False, False, False]


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 0), (2, 0)], [(1, 1), (2, 0)]],
    ids=["none", "one class", "too few"],
)
def test_falls_back_to_built_in_lexicon_with_insufficient_labels(spark, labels):
    lexicon = fit_lexicon(
        documents(spark, [(1, "ka"), (2, None)]),
        create_df(spark, "doc_id bigint, toxic int", labels),
    )
    assert dict(zip(lexicon.entries.to_pylist(), lexicon.weights)) == pytest.approx(
        BUILT_IN_WEIGHTS
    )
