"""Deterministic weighted transducers, whose weights multiply under composition."""

from collections.abc import Callable, Hashable, Iterable
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition on one input symbol: the next state, output symbol and weight."""

    state: Hashable
    output: Hashable
    weight: float = 1.0


class Transducer(NamedTuple):
    """A start state and a transition function that maps a state and input symbol to an arc."""

    start: Hashable
    arc: Callable[[Hashable, Hashable], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def transition(states: tuple, symbol: Hashable) -> Arc:
        first_arc = first.arc(states[0], symbol)
        second_arc = second.arc(states[1], first_arc.output)
        return Arc(
            (first_arc.state, second_arc.state),
            second_arc.output,
            first_arc.weight * second_arc.weight,
        )

    return Transducer((first.start, second.start), transition)


def build_transition_table(
    transducer: Transducer, alphabet: Iterable[Hashable]
) -> list[dict[Hashable, Arc]]:
    """Return the outgoing arcs of every reachable state, indexed by state id. The start state has id 0."""
    alphabet, states, state_ids, table = (
        list(alphabet),
        [transducer.start],
        {transducer.start: 0},
        [],
    )
    for state in states:
        arcs = {symbol: transducer.arc(state, symbol) for symbol in alphabet}
        for arc in arcs.values():
            if arc.state not in state_ids:
                state_ids[arc.state] = len(states)
                states.append(arc.state)
        table.append(
            {
                symbol: arc._replace(state=state_ids[arc.state])
                for symbol, arc in arcs.items()
            }
        )
    return table
