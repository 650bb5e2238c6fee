"""A generalised suffix automaton that compactly matches all word n-grams of multiple sequences."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """A suffix automaton built online in linear time (Blumer et al., 1985).

    Construction restarts at the root for each sequence. A state represents the n-grams with the
    same end positions: its longest n-gram, of `lengths[state]` words, and each suffix of it that is
    longer than the longest n-gram of the suffix link `links[state]`.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for sequence in sequences:
            state = ROOT
            for word in sequence:
                state = self._extend(state, word)

    def stream(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        state = length = 0
        for word in words:
            while state != ROOT and word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(word, ROOT)
            length = length + 1 if state != ROOT else 0
            yield state, length

    def windows(self, sequence: Sequence[int], size: int) -> Iterator[int]:
        """Yield the state of each `size`-word window of a sequence the automaton was built from."""
        state = ROOT
        for word_count, word in enumerate(sequence, 1):
            state = self.moves[state][word]
            while self.lengths[self.links[state]] >= size:
                state = self.links[state]
            if word_count >= size:
                yield state

    def _extend(self, state: int, word: int) -> int:
        if word in self.moves[state]:
            return self._exact_successor(state, word)
        new_state = self._add({}, ROOT, self.lengths[state] + 1)
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest n-gram is `state`'s plus `word`, cloning if needed."""
        target = self.moves[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add(dict(self.moves[target]), self.links[target], length)
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.lengths) - 1
