"""Synthetic annotated sentences for training a PII model when no annotated corpus is available.

They contain PII in many formats as well as hard negatives, both with and without a preceding cue word.
"""

from __future__ import annotations

from random import Random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parcelyard.llm.batches import with_rowwise_columns
from parcelyard.llm.pii_candidates import (
    COMMON_DOMAINS,
    CUES,
    KINDS,
    Span,
    luhn_checksum,
)

# Placeholders: # = digit, N = digit 2-9, H = hex digit, O = octet (0-255), W = word, T = top-level domain.
PII_TEMPLATES = {
    "email": (
        "W@W.T",
        "W.W@W.W.T",
        "W.##@W#.W.T",
        "Wé_W@W.T",
        "W @ W.T",
        "W [at] W [dot] T",
        "W.W(at)W.T",
        "W{at}W{dot}T",
        "W at W dot T",
        "W dot W at W dot W dot T",
    ),
    "ip": (
        "O.O.O.O",
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "2001:HHH::HHHH:H",
        "fe80::HHHH:HH:HHHH",
        "2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
    ),
    "card": (
        "4###############",
        "5###############",
        "4############",
        "4### #### #### ####",
        "5###-####-####-####",
        "6###.####.####.####",
        "37## ###### #####",
    ),
    "phone": (
        "+1 (###) N##-####",
        "+1 (###) N##-####",
        "+1-N##-N##-####",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "+N# ## #### ####",
        "+N# (0) ### ######",
        "+N###########",
        "00N# ### #######",
        "0N## ######",
        "0N#/#######",
        "0N ## ## ## ##",
        "(0N#) #### ####",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "20##-0N-1#",
    "1#.0N.19##",
    "0N/1#/20##",
    "0N-0N-20## 1#:3#",
    "1#:3#:4#",
    "19##-20##",
    "N## ### ###",
    "N##.N##.N##.N##",
    "#.#.#.#.#.#",
    "0.#########",
    "-N#.#######",
    "1############",
    "1#########",
    "978##########",
    "978-#-###-#####-#",
    "$N######",
    "HHHH##########HHHHHH",
    "HHa#######fHHHHHHHHHHHH",
    "19## 19## 20## 20##",
    "N## N## N### N## N##",
    "W at W.T",
    "W at www.W.T",
    "N######",
    "N.###.###.###",
)
# Whether these are PII depends on the preceding cue word.
AMBIGUOUS_TEMPLATES = {
    "phone": ("N##N######", "N##-####", "N## N## ####"),
    "card": ("N###############",),
}

_SUFFIXES = (" ", " ", " ", " ", ". ", ", ", "\n", "!! ", "### ", " | ", ") ")


def generate_synthetic_examples(spark: SparkSession, count: int = 6_000) -> DataFrame:
    """Generate `count` deterministic examples, each with `text` and its ground-truth `spans`."""
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return with_rowwise_columns(
        spark.range(count, numPartitions=2), col("id"), made_up_example, schema
    ).drop("id")


def made_up_example(seed: int) -> tuple[str, list[Span]]:
    """Return a text of random words around one to three possibly adjacent values, along with its PII spans."""
    rng, text, spans = Random(seed), "", []
    for _ in range(rng.randint(1, 3)):
        kind, cue_kind, value = _value(rng)
        text += _fill_template(rng, "W " * rng.choice((0, 0, 1, 3, 6)))
        if cue_kind:
            text += rng.choice(CUES[cue_kind].split()) + _fill_template(
                rng, rng.choice((" ", ": ", " W ", " W W "))
            )
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice(_SUFFIXES)
    return text + _fill_template(rng, "W " * rng.randint(0, 3)), spans


def _value(rng: Random) -> tuple[str | None, str | None, str]:
    """Sample a (PII kind, cue kind, value) tuple. The PII kind is None for negatives, and the cue kind is optional."""
    draw, has_cue = rng.random(), rng.random() < 0.3
    if draw < 0.3:
        return (
            None,
            "other" if has_cue else None,
            _fill_template(rng, rng.choice(HARD_NEGATIVE_TEMPLATES)),
        )
    if draw < 0.45:
        kind = rng.choice(list(AMBIGUOUS_TEMPLATES))
        cue_kind = rng.choice((kind, "other"))
        return (
            kind if cue_kind == kind else None,
            cue_kind,
            _fill_template(rng, rng.choice(AMBIGUOUS_TEMPLATES[kind])),
        )
    kind = rng.choice(KINDS)
    value = _fill_template(rng, rng.choice(PII_TEMPLATES[kind]))
    # Leave 20% of card numbers with a random check digit to simulate typos.
    if kind == "card" and rng.random() < 0.8:
        value = value[:-1] + str(
            -luhn_checksum("".join(filter(str.isdigit, value[:-1])) + "0") % 10
        )
    return kind, kind if has_cue else None, value


def _fill_template(rng: Random, template: str) -> str:
    generators = {
        "#": lambda: str(rng.randrange(10)),
        "N": lambda: str(rng.randrange(2, 10)),
        "H": lambda: f"{rng.randrange(16):x}",
        "O": lambda: str(rng.randrange(256)),
        "W": lambda: "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))),
        "T": lambda: rng.choice(COMMON_DOMAINS),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
