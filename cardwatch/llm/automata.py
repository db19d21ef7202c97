"""Suffix automata over sequences of words, for matching statistics."""

from __future__ import annotations


class SuffixAutomaton:
    """Accepts every run of neighbouring words of the sequences added so far. A word is any hashable value."""

    def __init__(self) -> None:
        self.steps: list[dict] = [{}]
        self.suffix = [-1]
        self.longest = [0]

    def matches(self, words: list) -> list[int]:
        """For each place the length of the longest run ending there that an added sequence holds."""
        steps, suffix, longest = self.steps, self.suffix, self.longest
        state = length = 0
        found = []
        for word in words:
            while state and word not in steps[state]:
                state = suffix[state]
                length = longest[state]
            if word in steps[state]:
                state = steps[state][word]
                length += 1
            found.append(length)
        return found

    def add(self, words: list) -> None:
        """Accept the runs of another sequence as well."""
        state = 0
        for word in words:
            state = self._extend(state, word)

    def _extend(self, last: int, word) -> int:
        known = self.steps[last].get(word)
        if known is not None:
            return known if self.longest[known] == self.longest[last] + 1 else self._split(last, word, known)
        new = self._state({}, 0, self.longest[last] + 1)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.suffix[last]
        if last >= 0:
            known = self.steps[last][word]
            self.suffix[new] = known if self.longest[known] == self.longest[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word, known: int) -> int:
        """Give the shorter runs of a state one of their own."""
        short = self._state(self.steps[known].copy(), self.suffix[known], self.longest[last] + 1)
        self.suffix[known] = short
        while last >= 0 and self.steps[last].get(word) == known:
            self.steps[last][word] = short
            last = self.suffix[last]
        return short

    def _state(self, steps: dict, suffix: int, longest: int) -> int:
        self.steps.append(steps)
        self.suffix.append(suffix)
        self.longest.append(longest)
        return len(self.steps) - 1
