"""A grammar for detecting abusive clauses, composed of five small transducers over word classes.

The first two detect insults and threats and emit ``ABUSE`` or ``MENACE`` in their place. The others reweight those
matches by context: higher if the clause targets a person, lower if it is negated or is reported speech.
"""

from collections.abc import Iterable
from enum import IntEnum, auto
from functools import cache, reduce

from caretally.llm.toxicity.transducers import (
    Arc,
    Transducer,
    compose,
    build_transition_table,
)


class Symbol(IntEnum):
    """Word and punctuation classes, plus the two match symbols that the grammar emits."""

    WORD = auto()
    INSULT = auto()
    JIBE = auto()
    SLIGHT = auto()
    HARM = auto()
    INTENT = auto()
    TARGET = auto()
    SPEAKER = auto()
    BELIEF = auto()
    LINK = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    STOP = auto()
    ABUSE = auto()
    MENACE = auto()


# INSULT terms are always abusive, JIBE terms usually, and SLIGHT terms such as "trash" only occasionally.
RUDENESS_WEIGHTS = {Symbol.INSULT: 1.0, Symbol.JIBE: 0.55, Symbol.SLIGHT: 0.3}
_MATCH_SYMBOLS = (Symbol.ABUSE, Symbol.MENACE)
_BREAK_SYMBOLS = (Symbol.PAUSE, Symbol.STOP)
# Scope in content words of an intent or negation, of reported speech, and of a quotation (which may be unclosed).
_REACH, _REPORT_REACH, _QUOTE_REACH = 2, 4, 30


def _insult_transition(after_abuse: bool, symbol: Symbol) -> Arc:
    """Emit ``ABUSE`` for an offensive word, with a higher weight if it follows another."""
    if symbol in RUDENESS_WEIGHTS:
        return Arc(
            True, Symbol.ABUSE, RUDENESS_WEIGHTS[symbol] * (1.5 if after_abuse else 1.0)
        )
    return Arc(after_abuse and symbol in (Symbol.LINK, Symbol.PAUSE), symbol)


def _threat_transition(state: tuple[int, float], symbol: Symbol) -> Arc:
    """Emit ``MENACE`` for a harm verb whose object is a person, weighted higher after an intent word such as "will"."""
    intent_scope, pending_weight = state
    if symbol is Symbol.TARGET and pending_weight:
        return Arc((0, 0.0), Symbol.MENACE, pending_weight)
    if symbol is Symbol.HARM:
        return Arc((0, 3.0 if intent_scope else 1.0), symbol)
    if symbol is Symbol.INTENT:
        return Arc((_REACH + 1, 0.0), symbol)
    if symbol is Symbol.LINK:
        return Arc(state, symbol)
    return Arc(
        (0 if symbol in _BREAK_SYMBOLS else max(intent_scope - 1, 0), 0.0), symbol
    )


def _target_transition(aimed: bool, symbol: Symbol) -> Arc:
    """Upweight abuse that targets a person, as in "you are such a ..."."""
    if symbol is Symbol.ABUSE:
        return Arc(aimed, symbol, 3.0 if aimed else 1.0)
    return Arc(
        symbol is Symbol.TARGET or aimed and symbol in (Symbol.LINK, Symbol.NEGATION),
        symbol,
    )


def _negation_transition(state: tuple[int, bool], symbol: Symbol) -> Arc:
    """Downweight matches that closely follow a negation.

    A new subject ends the negation scope unless a verb such as "think" extends it: "I do not think you are ...".
    """
    scope, is_extended = state
    if symbol in _MATCH_SYMBOLS:
        return Arc(state, symbol, 0.1 if scope else 1.0)
    if symbol is Symbol.NEGATION:
        return Arc((_REACH, False), symbol)
    if (
        symbol in _BREAK_SYMBOLS
        or symbol in (Symbol.TARGET, Symbol.SPEAKER)
        and not is_extended
    ):
        return Arc((0, False), symbol)
    scope = max(scope - (symbol is Symbol.WORD), 0)
    return Arc(
        (
            scope,
            scope > 0 and (is_extended or symbol in (Symbol.BELIEF, Symbol.REPORT)),
        ),
        symbol,
    )


def _reported_speech_transition(state: tuple[int, bool, int], symbol: Symbol) -> Arc:
    """Downweight text that closely follows a reporting verb such as "said", unless the author is the speaker."""
    scope, in_quote, speaker_scope = state
    if symbol is Symbol.QUOTE and scope:
        return Arc((0, False, 0) if in_quote else (_QUOTE_REACH, True, 0), symbol)
    if symbol is Symbol.REPORT and not (in_quote or speaker_scope):
        return Arc((_REPORT_REACH, False, 0), symbol)
    if symbol is Symbol.STOP and not in_quote:
        return Arc((0, False, 0), symbol)
    if symbol is Symbol.WORD:
        return Arc(
            (max(scope - 1, 0), in_quote and scope > 1, max(speaker_scope - 1, 0)),
            symbol,
        )
    if symbol is Symbol.SPEAKER and not in_quote:
        speaker_scope = _REACH + 1
    elif symbol not in (Symbol.LINK, Symbol.NEGATION):
        speaker_scope = 0
    return Arc((scope, in_quote, speaker_scope), symbol, 0.12 if scope else 1.0)


COMPONENT_TRANSDUCERS = (
    Transducer(False, _insult_transition),
    Transducer((0, 0.0), _threat_transition),
    Transducer(False, _target_transition),
    Transducer((0, False), _negation_transition),
    Transducer((0, False, 0), _reported_speech_transition),
)


@cache
def _build_transition_table() -> list[dict[Symbol, Arc]]:
    return build_transition_table(
        reduce(compose, COMPONENT_TRANSDUCERS),
        (symbol for symbol in Symbol if symbol not in _MATCH_SYMBOLS),
    )


def compute_clause_weights(symbols: Iterable[Symbol]) -> list[tuple[int, int, float]]:
    """Return the first and last symbol index and the total match weight of each matching clause in a paragraph."""
    transitions = _build_transition_table()
    state = 0
    clause_start = 0
    weight = 0.0
    clauses = []
    for index, symbol in enumerate(symbols):
        state, output, arc_weight = transitions[state][symbol]
        if output in _MATCH_SYMBOLS:
            weight += arc_weight
        elif output is Symbol.STOP:
            if weight:
                clauses.append((clause_start, index, weight))
            clause_start, weight = index + 1, 0.0
    return [*clauses, (clause_start, index, weight)] if weight else clauses
