"""A generalised suffix automaton over words that matches n-grams from many texts in one pass."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence

_ROOT, _NONE = 0, -1


class WindowAutomaton:
    """Matches windows of the given items: ``width`` consecutive words, or a whole shorter item.

    A state represents the word sequences that share the same end positions in the items. They are
    suffixes of one another, so a state and a length identify one sequence. A state's suffix link
    points to the state of its next shorter suffix.
    """

    def __init__(self, items: Sequence[Sequence[bytes]], width: int) -> None:
        self._edges: list[dict[bytes, int]] = [{}]
        self._links = [_NONE]
        self._lengths = [0]
        for words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)
        self._index_windows(items, width)

    def _new_state(self, length: int, suffix_link: int, edges: dict[bytes, int]) -> int:
        self._edges.append(edges)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._edges) - 1

    def _extend(self, last_state: int, word: bytes) -> int:
        """Extend the item prefix at ``last_state`` with ``word`` and return the resulting state."""
        if word in self._edges[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._new_state(self._lengths[last_state] + 1, _ROOT, {})
        state = last_state
        while state != _NONE and word not in self._edges[state]:
            self._edges[state][word] = new_state
            state = self._links[state]
        if state != _NONE:
            self._links[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Follow the ``word`` transition, cloning the target if it also holds longer sequences."""
        target = self._edges[state][word]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._new_state(length, self._links[target], dict(self._edges[target]))
        self._links[target] = clone
        while state != _NONE and self._edges[state].get(word) == target:
            self._edges[state][word] = clone
            state = self._links[state]
        return clone

    def _index_windows(self, items: Sequence[Sequence[bytes]], width: int) -> None:
        """Index the windows among each state's suffixes, shortest first, with their items."""
        windows_by_state: defaultdict[int, dict[int, set[int]]] = defaultdict(dict)
        for item_index, words in enumerate(items):
            state, size = _ROOT, min(width, len(words))
            for n_read, word in enumerate(words, start=1):
                state = self._edges[state][word]
                while self._lengths[self._links[state]] >= size:
                    state = self._links[state]
                if n_read >= size:
                    windows_by_state[state].setdefault(size, set()).add(item_index)

        self._windows: list[tuple[tuple[int, set[int]], ...]] = [()] * len(self._edges)
        for state in sorted(range(1, len(self._edges)), key=self._lengths.__getitem__):
            state_windows = windows_by_state.get(state, {})
            self._windows[state] = self._windows[self._links[state]] + tuple(
                state_windows.items()
            )
        self._shortest = [
            windows[0][0] if windows else sys.maxsize for windows in self._windows
        ]

    def occurrences(
        self, words: Sequence[bytes]
    ) -> Iterator[tuple[int, int, set[int]]]:
        """Yield the start, end and matching item indexes of each window found in ``words``.

        ``match_length`` is the length of the longest sequence that ends at the current word and
        occurs in any item.
        """
        edges = self._edges
        links = self._links
        lengths = self._lengths
        min_window_sizes = self._shortest
        state = match_length = _ROOT
        for end, word in enumerate(words, start=1):
            while state and word not in edges[state]:
                state = links[state]
                match_length = lengths[state]
            if state := edges[state].get(word, _ROOT):
                match_length += 1
                if match_length >= min_window_sizes[state]:
                    for size, item_indexes in self._windows[state]:
                        if size <= match_length:
                            yield end - size, end, item_indexes
