"""Greedy relative Lempel-Ziv parsing of a word sequence against one reference block.

Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv Compression of Genomes" (SPIRE 2010).
"""

from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple


class Factor(NamedTuple):
    """A match of `length` words at offset `start` in the input and `source` in the reference."""

    start: int
    length: int
    source: int


class ReferenceIndex:
    """Suffix automaton over a block of words, storing where each phrase's first occurrence ends."""

    def __init__(self, words: Sequence[Hashable]):
        transitions: list[dict] = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        first_ends = [0]
        last = 0
        for end, word in enumerate(words, 1):
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(end)
            first_ends.append(end)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = transitions[state][word]
            if max_lengths[target] == max_lengths[state] + 1:
                suffix_links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            first_ends.append(first_ends[target])
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(word) == target:
                transitions[state][word] = clone
                state = suffix_links[state]
        self._moves = transitions
        self._first_ends = first_ends
        self._size = len(words)

    def long_factors(
        self, words: Sequence[Hashable], window: int, offset: int | None = None
    ) -> Iterator[Factor]:
        """Yield factors of at least `window` words that cover every window found in the reference.

        A greedy parse alone would miss a match that spans two factors, so the windows crossing
        each boundary are checked, and the parse resumes from the first one that matches.

        If `words` come from the same text as the reference, `offset` is their start position
        relative to it; a factor's source must then start before the factor does.
        """
        offset = self._size if offset is None else offset
        start = 0
        while start + window <= len(words):
            factor = self._longest_match(words, start, len(words), offset)
            if factor.length >= window:
                yield factor
            boundary = start + max(factor.length, 1)
            candidate_starts = range(max(start, boundary - window) + 1, boundary)
            match_starts = (
                i
                for i in candidate_starts
                if i + window <= len(words)
                and self._longest_match(words, i, i + window, offset).length == window
            )
            start = next(match_starts, boundary)

    def _longest_match(
        self, words: Sequence[Hashable], start: int, stop: int, offset: int
    ) -> Factor:
        transitions = self._moves
        first_ends = self._first_ends
        state = length = 0
        for i in range(start, stop):
            next_state = transitions[state].get(words[i])
            if next_state is None or first_ends[next_state] > offset + i:
                break
            state, length = next_state, length + 1
        return Factor(start, length, first_ends[state] - length)
