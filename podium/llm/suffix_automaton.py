"""A word-level generalised suffix automaton for finding benchmark n-grams in text."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class Item(NamedTuple):
    """A benchmark item. A match of any `window` consecutive words counts as contamination."""

    name: str | None
    words: Sequence[bytes]
    window: int


class SuffixAutomaton:
    """Accepts every word n-gram of any item, using at most two states per item word."""

    def __init__(self, items: Sequence[Item]):
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for item in items:
            state = 0
            for word in item.words:
                state = self._extend(state, word)
        self._windows = self._locate_windows(items)

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[bytes, int]
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._link) - 1

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is this state's plus `word`, cloning if needed."""
        target = self._moves[state][word]
        max_length = self._longest[state] + 1
        if self._longest[target] == max_length:
            return target
        clone = self._add_state(
            max_length, self._link[target], dict(self._moves[target])
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _extend(self, state: int, word: bytes) -> int:
        if word in self._moves[state]:
            return self._exact_target(state, word)
        new_state = self._add_state(self._longest[state] + 1, 0, {})
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_target(state, word)
        return new_state

    def _locate_windows(
        self, items: Sequence[Item]
    ) -> list[tuple[tuple[int, set], ...]]:
        """Return each state's (window size, item names) pairs, including those of its suffixes."""
        windows_by_state = defaultdict(lambda: defaultdict(set))
        for name, words, window_size in items:
            state = 0
            for end, word in enumerate(words, 1):
                state = self._moves[state][word]
                while self._longest[self._link[state]] >= window_size:
                    state = self._link[state]
                if end >= window_size:
                    windows_by_state[state][window_size].add(name)
        windows = [()] * len(self._link)
        for state in sorted(range(1, len(windows)), key=self._longest.__getitem__):
            windows[state] = windows[self._link[state]] + tuple(
                windows_by_state.get(state, {}).items()
            )
        return windows

    def occurrences(self, words: Iterable[bytes]) -> Iterator[tuple[int, int, set]]:
        """Yield the start word index, exclusive end index and item names of each window match."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        windows = self._windows
        vocabulary = transitions[0]
        state = match_length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = match_length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = transitions[state][word]
            match_length += 1
            for size, names in windows[state]:
                if size <= match_length:
                    yield end - size, end, names
