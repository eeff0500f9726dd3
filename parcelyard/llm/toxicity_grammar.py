"""A grammar for toxic clauses: five small weighted finite-state transducers composed into one transition table.

Each transducer reads the `Role` of each token in a sentence and emits it with tags. The first two tag the token that
completes an insult or a threat. The other three reweight that match based on the preceding context in its clause, so
that "you idiot", "that is stupid", "you are not an idiot" and "she said you are an idiot" all score differently.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from enum import IntEnum
from typing import NamedTuple

Role = IntEnum(
    "Role",
    "OTHER INSULT HARM INTENT TARGET NEGATION REPORT LINK QUOTE PAUSE STOP",
    start=0,
)

PUNCTUATION_BY_ROLE = {Role.QUOTE: '"“”„«»', Role.PAUSE: ",:()", Role.STOP: ".!?;\n"}
# Vocabulary for each role in English, German, French and Spanish. Words are split on apostrophes, so "n't" yields "t".
WORDS_BY_ROLE = {
    Role.INSULT: """
        bastard clown disgusting dumb fool idiot idiots imbecile jerk loser moron pathetic scum stupid trash worthless
        abschaum dummkopf trottel abruti crétin imbécile estúpido idiota imbécil
    """,
    Role.HARM: "kill murder shoot stab strangle torture töten umbringen erwürgen tuer étrangler matar apuñalar",
    Role.INTENT: "will ll gonna going shall werde werden vais allons voy vamos",
    Role.TARGET: "you your yourself u du dich dir euch tu te toi vous tú eres usted",
    Role.NEGATION: "not t no never nobody nor nicht nie kein keine ne pas jamais nunca",
    Role.REPORT: "said says wrote called claimed shouted told sagte schrieb nannte dit écrit dijo escribió llamó",
    Role.LINK: """
        a an the am are aren re is isn s was wasn were weren be to such so very really all and or little complete total
        ein eine bist seid es êtes un une espèce de una muy tan
    """,
}

THREAT_WEIGHT = 2.0
TARGETED_WEIGHT = 2.0
NEGATED_WEIGHT = 0.1
REPORTED_WEIGHT = 0.25


class Symbol(NamedTuple):
    """A token's role, and the tags of the match it completes, if any."""

    role: Role
    tags: tuple[str, ...] = ()

    def tagged(self, tag: str) -> Symbol:
        return Symbol(self.role, (*self.tags, tag))


class Arc(NamedTuple):
    """A transition: the next state, output symbol and weight. Weights are multiplied along a path."""

    state: Hashable
    output: Symbol
    weight: float = 1.0


# Maps a state and an input symbol to an arc. The state is None at the start of a sentence.
Transducer = Callable[[Hashable, Symbol], Arc]


def insults(state: None, symbol: Symbol) -> Arc:
    """Tag every insult word as a match."""
    return Arc(state, symbol.tagged("insult") if symbol.role == Role.INSULT else symbol)


def threats(parts: frozenset | None, symbol: Symbol) -> Arc:
    """Match a harm verb followed by a target, or both in any order with an intent word: "ich werde dich töten"."""
    if symbol.role not in (Role.HARM, Role.INTENT, Role.TARGET):
        return Arc(parts if symbol.role in (Role.LINK, Role.NEGATION) else None, symbol)
    parts = frozenset({*(parts or ()), symbol.role})
    if len(parts) == 3 or (symbol.role == Role.TARGET and Role.HARM in parts):
        return Arc(None, symbol.tagged("threat"), THREAT_WEIGHT)
    return Arc(parts, symbol)


def targets(addressed: bool | None, symbol: Symbol) -> Arc:
    """Upweight an insult that follows a target with only linking, negation or intent words in between."""
    if addressed and "insult" in symbol.tags:
        return Arc(addressed, symbol.tagged("targeted"), TARGETED_WEIGHT)
    in_scope = addressed and symbol.role in (Role.LINK, Role.NEGATION, Role.INTENT)
    return Arc(symbol.role == Role.TARGET or in_scope or None, symbol)


def negations(negated: bool | None, symbol: Symbol) -> Arc:
    """Downweight a match after a negation, whose scope ends at the next punctuation mark or word without a role."""
    if negated and symbol.tags:
        return Arc(negated, symbol.tagged("negated"), NEGATED_WEIGHT)
    in_scope = negated and symbol.role not in (
        Role.OTHER,
        Role.QUOTE,
        Role.PAUSE,
        Role.STOP,
    )
    return Arc(symbol.role == Role.NEGATION or in_scope or None, symbol)


def reported_speech(voice: str | None, symbol: Symbol) -> Arc:
    """Downweight a match inside quotation marks or after a reporting verb."""
    if voice and symbol.tags:
        return Arc(voice, symbol.tagged("reported"), REPORTED_WEIGHT)
    if symbol.role == Role.QUOTE:
        return Arc(None if voice == "quoted" else "quoted", symbol)
    return Arc(voice or ("indirect" if symbol.role == Role.REPORT else None), symbol)


def compose(transducers: Sequence[Transducer]) -> list[list[Arc]]:
    """Compose the transducers in order into a transition table indexed by state and role, with initial state 0."""
    states, table = [(None,) * len(transducers)], []
    for state in states:
        table.append([])
        for role in Role:
            symbol, weight, next_state = Symbol(role), 1.0, ()
            for transducer, substate in zip(transducers, state):
                arc = transducer(substate, symbol)
                symbol = arc.output
                weight = weight * arc.weight
                next_state = (*next_state, arc.state)
            if next_state not in states:
                states.append(next_state)
            table[-1].append(Arc(states.index(next_state), symbol, weight))
    return table


GRAMMAR = compose([insults, threats, targets, negations, reported_speech])
