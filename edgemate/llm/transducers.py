"""Deterministic weighted transducers over a small alphabet, and their composition."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass

# A state transition: (next state, output symbol, weight).
Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A transition table ``arcs[state][symbol]``, with zero-based symbols and start state 0."""

    arcs: list[list[tuple[int, int, float]]]

    @classmethod
    def from_rule(
        cls,
        transition: Callable[[Hashable, int], Arc],
        start_state: Hashable,
        n_symbols: int,
    ) -> "Transducer":
        """Tabulate ``transition(state, symbol)`` for every state reachable from ``start_state``."""
        states, arcs = [start_state], []
        for state in states:
            arcs.append([])
            for symbol in range(n_symbols):
                next_state, output_symbol, weight = transition(state, symbol)
                if next_state not in states:
                    states.append(next_state)
                arcs[-1].append((states.index(next_state), int(output_symbol), weight))
        return cls(arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to ``other`` and multiplies weights."""

        def transition(state: tuple[int, int], symbol: int) -> Arc:
            left_state, intermediate_symbol, left_weight = self.arcs[state[0]][symbol]
            right_state, output_symbol, right_weight = other.arcs[state[1]][
                intermediate_symbol
            ]
            return (left_state, right_state), output_symbol, left_weight * right_weight

        return Transducer.from_rule(transition, (0, 0), len(self.arcs[0]))

    def run(self, symbols: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield the output symbol and arc weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output_symbol, weight = self.arcs[state][symbol]
            yield output_symbol, weight
