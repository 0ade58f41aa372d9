"""Streaming BPE merges for words of any length, in constant memory.

Appending input to a word can only change tokens within a bounded distance of its end, and that bound depends
only on the merge list. See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

from collections.abc import Sequence
from itertools import pairwise

Merge = tuple[str, str]

_UNRANKED = (1 << 30) - 1


def compute_lookahead(merges: Sequence[Merge]) -> int:
    """Return the number of symbols that must follow a token before further input can no longer change it.

    Initially only the last symbol is unstable, since it may end the word. A merge propagates instability from
    its right token to its left one, which may or may not be merged. Merges apply in list order, so a single pass
    finds the maximum distance from the end at which each token can start and still be the first unstable one.

    That order holds only if no merge produces a token used by an earlier merge; otherwise ``ValueError`` is raised.
    """
    lookaheads: dict[str, int] = {}
    used_tokens: set[str] = set()
    for left, right in merges:
        if left + right in used_tokens:
            raise ValueError(f"the merge list uses {left + right!r} before it makes it")
        used_tokens.update((left, right))
        lookaheads[left] = max(
            lookaheads.get(left, 1), lookaheads.get(right, 1) + len(left)
        )
        lookaheads[left + right] = max(
            lookaheads.get(left + right, 1), lookaheads[left]
        )
    return max(lookaheads.values(), default=1)


class MergeTransducer:
    """Consumes symbols incrementally, one word at a time, and emits each token once it is final.

    A symbol is one character. The buffer never exceeds twice the lookahead.
    """

    def __init__(
        self, ranks: dict[Merge, int], lookahead: int, end_of_word_suffix: str = ""
    ):
        self._ranks = ranks
        self._lookahead = lookahead
        self._word_end = end_of_word_suffix
        self.held = ""

    def feed(self, symbols: str) -> list[str]:
        """Append ``symbols`` to the current word and return any finalized tokens."""
        finalized, consumed = [], 0
        while len(symbols) - consumed > (
            capacity := 2 * self._lookahead - len(self.held)
        ):
            self.held += symbols[consumed : consumed + capacity]
            consumed += capacity
            for token in self._merged(list(self.held)):
                if len(self.held) - len(token) < self._lookahead:
                    break
                finalized.append(token)
                self.held = self.held[len(token) :]
        self.held += symbols[consumed:]
        return finalized

    def end_word(self) -> list[str]:
        tokens, self.held = list(self.held), ""
        if tokens:
            tokens[-1] += self._word_end
        return self._merged(tokens)

    def _merged(self, tokens: list[str]) -> list[str]:
        """Merge the adjacent pair with the lowest rank, leftmost first, until no merge applies."""
        get_rank = self._ranks.get
        ranks = [get_rank(pair, _UNRANKED) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) != _UNRANKED:
            i = ranks.index(min_rank)
            token = tokens[i] = tokens[i] + tokens.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank((tokens[i - 1], token), _UNRANKED)
            if i < len(ranks):
                ranks[i] = get_rank((token, tokens[i + 1]), _UNRANKED)
        return tokens
