"""A suffix automaton over words that finds what its passages hold more than once."""

from collections.abc import Iterable


class SuffixAutomaton:
    """Recognises all word-level substrings of the given passages, each counted ``copies`` times.

    A state represents the substrings that share a set of end positions (an endpos class).
    ``length`` is the length of the longest one, and ``link`` is the suffix link to the state of
    the longest suffix that ends at more positions.
    """

    def __init__(self, passages: Iterable[tuple[list[bytes], int]]) -> None:
        self.moves: list[dict] = [{}]
        self.link, self.length = [-1], [0]
        occurrences, last = [0], 0
        for index, (words, copies) in enumerate(passages):
            # The integer index is a unique separator, so no match can span two passages.
            last = self._extend(last, [*words, index], copies, occurrences)

        states_by_length = sorted(
            range(1, len(self.length)), key=self.length.__getitem__
        )
        for state in reversed(states_by_length):
            occurrences[self.link[state]] += occurrences[state]
        # For each state, the length of its longest suffix that occurs at least twice.
        self.repeated = [0] * len(self.length)
        for state in states_by_length:
            is_dup = occurrences[state] > 1
            self.repeated[state] = (
                self.length[state] if is_dup else self.repeated[self.link[state]]
            )

    def _extend(
        self, last: int, words: list, copies: int, occurrences: list[int]
    ) -> int:
        transitions = self.moves
        link = self.link
        length = self.length
        for word in words:
            state, last = last, len(transitions)
            transitions.append({})
            link.append(0)
            length.append(length[state] + 1)
            occurrences.append(copies)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = link[state]
            if state < 0:
                continue
            if length[target] == length[state] + 1:
                link[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            link.append(link[target])
            length.append(length[state] + 1)
            occurrences.append(0)
            link[target] = link[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = link[state]
        return last

    def matching_statistics(self, words: list[bytes]) -> list[int]:
        """Return the length of the longest match ending at each word that the passages repeat."""
        transitions = self.moves
        link = self.link
        length = self.length
        repeated = self.repeated
        statistics, state, match_len = [], 0, 0
        for word in words:
            while not (target := transitions[state].get(word)) and state:
                state = link[state]
                match_len = length[state]
            if target:
                state, match_len = target, match_len + 1
            statistics.append(
                match_len if match_len < repeated[state] else repeated[state]
            )
        return statistics

    def repeated_spans(
        self, words: list[bytes], min_words: int
    ) -> list[tuple[int, int]]:
        """Return maximal spans covered by repeated substrings of at least ``min_words`` words."""
        spans: list[tuple[int, int]] = []
        for end, match_len in enumerate(self.matching_statistics(words), start=1):
            if match_len >= min_words:
                should_merge = spans and end - match_len <= spans[-1][1]
                spans.append((spans.pop()[0] if should_merge else end - match_len, end))
        return spans
