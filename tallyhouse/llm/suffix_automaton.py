"""A generalised suffix automaton that finds windows of several token sequences in a stream."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class WindowAutomaton:
    """Suffix automaton (Blumer et al., 1985) over all items, with an index of their *windows*.

    A window is ``window_size`` consecutive tokens of an item, or the whole item if it is shorter.
    A state represents substrings with the same end positions, at most one of which is a window.
    ``items`` maps each window's state to the indices of the items that contain it.
    """

    def __init__(self, items: Sequence[Sequence[int]], window_size: int):
        self._next: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for item in items:
            state = _ROOT
            for token in item:
                state = self._extend(state, token)

        self.items: dict[int, set[int]] = defaultdict(set)
        self._width: dict[int, int] = {}
        for item_idx, item in enumerate(items):
            width, state = min(window_size, len(item)), _ROOT
            for end, token in enumerate(item, 1):
                state = self._next[state][token]
                while self._longest[self._link[state]] >= width:
                    state = self._link[state]
                if end >= width:
                    self._width[state] = width
                    self.items[state].add(item_idx)
        self.narrowest = min(self._width.values(), default=window_size)

        # For each state, the first window on its chain of suffix links, or the root if none.
        self._window = [_ROOT] * len(self._next)
        for state in sorted(range(1, len(self._next)), key=self._longest.__getitem__):
            self._window[state] = (
                state if state in self._width else self._window[self._link[state]]
            )

    def windows(self, tokens: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, state)`` for every occurrence of a window in ``tokens``."""
        transitions = self._next
        link = self._link
        longest = self._longest
        window = self._window
        state = match_length = 0
        for end, token in enumerate(tokens, 1):
            while state and token not in transitions[state]:
                state = link[state]
                match_length = longest[state]
            state = transitions[state].get(token, _ROOT)
            match_length = match_length + 1 if state else 0
            window_state = window[state]
            while window_state:
                if self._width[window_state] <= match_length:
                    yield end - self._width[window_state], end, window_state
                window_state = window[link[window_state]]

    def _new_state(self, transitions: dict[int, int], link: int, longest: int) -> int:
        self._next.append(transitions)
        self._link.append(link)
        self._longest.append(longest)
        return len(self._next) - 1

    def _extend(self, last: int, token: int) -> int:
        """Get or create the state for the longest substring of ``last`` followed by ``token``."""
        if token in self._next[last]:
            return self._tight_target(last, token)
        new_state = self._new_state({}, _ROOT, self._longest[last] + 1)
        state = last
        while state >= 0 and token not in self._next[state]:
            self._next[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._tight_target(state, token)
        return new_state

    def _tight_target(self, state: int, token: int) -> int:
        """Return the transition target, cloning it if it also represents longer substrings."""
        target = self._next[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        transitions = dict(self._next[target])
        clone = self._new_state(
            transitions, self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(token) == target:
            self._next[state][token] = clone
            state = self._link[state]
        return clone
