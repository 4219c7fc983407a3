"""Relative Lempel-Ziv parsing of word sequences against a reference block."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class ReferenceBlock:
    """Reference word sequences, indexed by an incrementally built suffix automaton."""

    def __init__(self) -> None:
        self._moves: list[dict[bytes | None, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._last = 0

    def add(self, words: Sequence[bytes]) -> None:
        # The None sentinel matches no word, so a factor cannot span two sequences.
        for word in (*words, None):
            self._extend(word)

    def factors(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Parse ``words`` greedily into ranges that occur in the block, in linear time.

        Standard RLZ starts each factor where the previous one ended, which misses long matches that
        cross the boundary. Here each factor is also extended backwards as far as it matches, so
        factors may overlap and every match is contained in a single factor.
        """
        transitions, state, start = self._moves, 0, 0
        for pos, word in enumerate(words):
            if word not in transitions[state]:
                if start < pos:
                    yield start, pos
                while state and word not in transitions[state]:
                    state = self._links[state]
                start = (
                    pos - self._lengths[state]
                    if word in transitions[state]
                    else pos + 1
                )
            state = transitions[state].get(word, 0)
        if start < len(words):
            yield start, len(words)

    def _extend(self, word: bytes | None) -> None:
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        state = self._last
        self._last = new_state = self._new_state({}, 0, lengths[state] + 1)
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = suffix_links[state]
        if state < 0:
            return
        target = suffix_links[new_state] = transitions[state][word]
        if lengths[target] > lengths[state] + 1:
            clone = self._new_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            while state >= 0 and transitions[state].get(word) == target:
                transitions[state][word] = clone
                state = suffix_links[state]
            suffix_links[target] = suffix_links[new_state] = clone

    def _new_state(self, transitions: dict, suffix_link: int, length: int) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1
