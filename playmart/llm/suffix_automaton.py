"""A word-level generalised suffix automaton for matching substrings of many items in one pass."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

_ROOT = 0


class Window(NamedTuple):
    """A word n-gram and the ``items`` that contain it. ``number`` is its unique id."""

    number: int
    n_words: int
    items: set


class SuffixAutomaton:
    """Accepts every word-level substring of any item, using at most two states per word.

    A state represents substrings with the same end positions, each a suffix of the longest one.
    Its suffix link points to the state of the next shorter suffix.

    Args:
        items: ``(item_id, words, width)`` tuples, where ``width`` is the window size in words.
    """

    def __init__(self, items: Sequence[tuple[object, Sequence[bytes], int]]) -> None:
        self._moves: list[dict[bytes, int]] = [{}]
        self._links = [-1]
        self._longest = [0]
        interned: dict[bytes, bytes] = {}
        for _, words, _ in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, interned.setdefault(word, word))

        self._windows: dict[int, dict[int, Window]] = {}
        self._n_windows = 0
        for item_id, words, width in items:
            self._mark_windows(item_id, words, width)
        self._shortest = min((width for _, words, width in items if words), default=1)

        # For each state, the nearest state on its suffix-link path (including itself) with a window.
        self._nearest = [_ROOT] * len(self._moves)
        for state in sorted(range(1, len(self._moves)), key=self._longest.__getitem__):
            inherited = self._nearest[self._links[state]]
            self._nearest[state] = state if state in self._windows else inherited

    def matches(
        self, words: Iterable[bytes], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(stop, length, state)`` for the longest match ending at each word."""
        transitions = self._moves
        links = self._links
        max_lengths = self._longest
        state = length = 0
        for stop, word in enumerate(words, 1):
            next_state = transitions[state].get(word)
            while next_state is None and state:
                state = links[state]
                length = max_lengths[state]
                next_state = transitions[state].get(word)
            if next_state is not None:
                state = next_state
                length += 1
                if length >= min_length:
                    yield stop, length, state

    def occurrences(self, words: Iterable[bytes]) -> Iterator[tuple[int, Window]]:
        """Yield ``(stop, window)`` for each window occurrence; ``stop`` is its exclusive end."""
        for stop, length, state in self.matches(words, self._shortest):
            while state := self._nearest[state]:
                for window in self._windows[state].values():
                    if window.n_words <= length:
                        yield stop, window
                state = self._links[state]

    def _add_state(
        self, transitions: dict[bytes, int], link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _extend(self, state: int, word: bytes) -> int:
        if word in self._moves[state]:
            return self._exact_target(state, word)
        new_state = self._add_state({}, _ROOT, self._longest[state] + 1)
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``word``.

        Clones the transition's target if it also represents longer substrings.
        """
        target = self._moves[state][word]
        max_length = self._longest[state] + 1
        if self._longest[target] == max_length:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], max_length
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state][word] == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _mark_windows(
        self, item_id: object, words: Sequence[bytes], width: int
    ) -> None:
        state = _ROOT
        for stop, word in enumerate(words, 1):
            state = self._moves[state][word]
            while self._longest[self._links[state]] >= width:
                state = self._links[state]
            if stop >= width:
                self._n_windows += 1
                window = Window(self._n_windows, width, set())
                self._windows.setdefault(state, {}).setdefault(width, window).items.add(
                    item_id
                )
