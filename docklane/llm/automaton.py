"""A suffix automaton stored as a dense transition table, for vectorised cross-parsing of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return the transitions of the suffix automaton, where every substring is a path from state 0.

    It is built online and has fewer than two states per symbol (Blumer et al., 1985).
    """
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


@dataclass(frozen=True)
class CrossParser:
    """Greedily splits byte strings into the longest phrases that occur in a reference sample.

    ``columns`` maps the sample's bytes to indices from 1, and ``steps[state, column]`` is the next
    state. The first states, one per column, mark the start of a new phrase with that byte.
    """

    columns: np.ndarray
    steps: np.ndarray

    @classmethod
    def of(cls, sample: np.ndarray) -> CrossParser:
        alphabet = np.unique(sample)
        width = len(alphabet) + 1
        columns = np.zeros(256, np.int32)
        columns[alphabet] = np.arange(1, width)
        transitions = build_suffix_automaton(columns[sample].tolist())
        table = np.tile(np.arange(width, dtype=np.int32), (width + len(transitions), 1))
        for state, state_transitions in enumerate(transitions, width):
            for column, target in state_transitions.items():
                table[state, column] = width + target
        table[1:width] = table[table[width, 1:]]
        return cls(columns, table)

    def phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count phrases per column of ``byte_matrix``; a byte not in the sample counts as one."""
        width = self.steps.shape[1]
        states, counts = np.zeros((2, byte_matrix.shape[1]), np.int32)
        for row in byte_matrix:
            states = self.steps.take(states * width + self.columns.take(row))
            counts += states < width
        return counts
