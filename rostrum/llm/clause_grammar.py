"""A weighted finite-state grammar for scoring abusive clauses.

Five small transducers each rewrite a stream of word classes and weight their output. They are
composed into one transition table, where an arc's weight is the product of the five weights if it
emits an insult or a threat, and zero otherwise. For example, "you are an idiot" scores higher than
"idiot", which scores higher than "you are not an idiot" and "they called me an idiot". A violent
verb such as "kill" only scores when its object is a person.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

# Classes the lexicon assigns to words and punctuation, followed by symbols only transducers emit.
INPUT_SYMBOLS = range(14)
(
    WORD,
    FILLER,
    ABUSE,
    BOOSTER,
    VIOLENCE,
    INTENT,
    PERSON,
    SELF,
    NEGATOR,
    REPORT,
    QUOTE,
    PAUSE,
    CLAUSE_END,
    LINE_END,
) = INPUT_SYMBOLS
VOW, INSULT, THREAT = range(14, 17)
END_SYMBOLS = (CLAUSE_END, LINE_END)
MATCH_SYMBOLS = (INSULT, THREAT)

# Maps (state, input symbol) to (next state, output symbol, weight). The initial state is 0.
Transducer = Callable[[int, int], tuple[int, int, float]]


def _update_cue_scope(state: int, symbol: int, is_cue: bool, words: int) -> int:
    """Return the number of content words remaining in a cue's scope.

    Function words do not count, and a clause boundary closes the scope.
    """
    if is_cue:
        return words
    return 0 if symbol in END_SYMBOLS else max(0, state - (symbol in (WORD, INSULT)))


def insult(state: int, symbol: int) -> tuple[int, int, float]:
    """Rewrite `ABUSE` as `INSULT`, with a higher weight directly after `BOOSTER` or `ABUSE`."""
    next_state = int(symbol in (ABUSE, BOOSTER))
    if symbol == ABUSE:
        return next_state, INSULT, 1.5 if state else 1.0
    return next_state, symbol, 1.0


def threat(state: int, symbol: int) -> tuple[int, int, float]:
    """Rewrite `VIOLENCE` as `VOW` within the scope of an `INTENT` cue."""
    output_symbol = VOW if state and symbol == VIOLENCE else symbol
    return (
        _update_cue_scope(state, symbol, symbol == INTENT, words=3),
        output_symbol,
        1.0,
    )


def target(state: int, symbol: int) -> tuple[int, int, float]:
    """Upweight insults that closely follow a person, and emit `THREAT` for violence against one.

    A negative state is the negated `VOW` or `VIOLENCE` symbol whose object is still pending.
    """
    is_person = symbol in (PERSON, SELF)
    if symbol in (VOW, VIOLENCE):
        return -symbol, FILLER, 1.0
    next_state = _update_cue_scope(max(state, 0), symbol, is_person, words=2)
    if state < 0 and is_person:
        return next_state, THREAT, 3.0 if state == -VOW or symbol == SELF else 0.7
    return next_state, symbol, 2.5 if state > 0 and symbol == INSULT else 1.0


def negation(state: int, symbol: int) -> tuple[int, int, float]:
    """Downweight symbols that follow a negator with no content word or pause in between."""
    next_state = (
        0
        if symbol == PAUSE
        else _update_cue_scope(state, symbol, symbol == NEGATOR, words=1)
    )
    return next_state, symbol, 0.2 if state else 1.0


def reported_speech(state: int, symbol: int) -> tuple[int, int, float]:
    """Downweight symbols that are quoted or follow a reporting verb in the same clause.

    Quote state resets at each line end, so an unmatched quote cannot downweight a whole document.
    """
    quoted, reported = divmod(state, 2)
    quoted = symbol != LINE_END and quoted != (symbol == QUOTE)
    reported = symbol not in END_SYMBOLS and (reported or symbol == REPORT)
    return 2 * quoted + reported, symbol, 0.25 if state else 1.0


def compose_transducers(
    transducers: Sequence[Transducer],
) -> list[list[tuple[int, float]]]:
    """Compose chained transducers into a table of (next state, weight) per state and symbol."""
    states = [(0,) * len(transducers)]
    state_ids = {states[0]: 0}
    transitions = []
    for state in states:
        arcs = []
        for symbol in INPUT_SYMBOLS:
            next_state, weight = (), 1.0
            for transducer, substate in zip(transducers, state):
                substate, symbol, factor = transducer(substate, symbol)
                next_state = (*next_state, substate)
                weight = weight * factor
            if state_ids.setdefault(next_state, len(states)) == len(states):
                states.append(next_state)
            arcs.append(
                (state_ids[next_state], weight if symbol in MATCH_SYMBOLS else 0.0)
            )
        transitions.append(arcs)
    return transitions


CASCADE = (insult, threat, target, negation, reported_speech)
