"""Generalised suffix automaton: the minimal automaton for all substrings of several sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Suffix automaton built online (Blumer et al., Theoretical Computer Science 1985).

    ``endings[state]`` lists the end positions of the state's substrings, as (sequence index,
    exclusive end offset). ``completed[state]`` lists the indices of the sequences that are a suffix
    of the state's longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._longest = [0]
        self._link = [-1]
        for sequence in sequences:
            state = _ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

        self.endings: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for sequence_index, sequence in enumerate(sequences):
            for state, stop in self.matching_statistics(sequence):
                while state != _ROOT:
                    self.endings[state].append((sequence_index, stop))
                    state = self._link[state]

        self.completed: list[list[int]] = [[] for _ in self._moves]
        for state in sorted(range(1, len(self._moves)), key=self._longest.__getitem__):
            matches = [
                i
                for i, _ in self.endings[state]
                if len(sequences[i]) == self._longest[state]
            ]
            self.completed[state] = matches + self.completed[self._link[state]]

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each symbol."""
        state, length = _ROOT, 0
        for symbol in symbols:
            while state != _ROOT and symbol not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            if symbol in self._moves[state]:
                state = self._moves[state][symbol]
                length = length + 1
            yield state, length

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self._moves[state]:
            return self._exact_successor(state, symbol)
        new_state = self._add({}, self._longest[state] + 1, _ROOT)
        while state >= _ROOT and symbol not in self._moves[state]:
            self._moves[state][symbol] = new_state
            state = self._link[state]
        if state >= _ROOT:
            self._link[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Find or clone the state whose longest string is that of ``state`` plus ``symbol``."""
        target = self._moves[state][symbol]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add(
            dict(self._moves[target]), self._longest[state] + 1, self._link[target]
        )
        self._link[target] = clone
        while state >= _ROOT and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self._link[state]
        return clone

    def _add(
        self, transitions: dict[int, int], max_length: int, suffix_link: int
    ) -> int:
        self._moves.append(transitions)
        self._longest.append(max_length)
        self._link.append(suffix_link)
        return len(self._moves) - 1
