"""Blockwise suffix sorting of one shard's bytes, one bucket at a time.

Only a sample of the suffixes is ranked up front. It is chosen by a difference cover, so any two suffixes
reach sampled positions after the same small shift. This bounds the bytes read per comparison, regardless of
repeat length. See Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007).
"""

from collections.abc import Iterator

import numpy as np

from dialhouse.llm.arrays import change_mask, sliding_uint64, find_runs

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)
BUCKET_SUFFIXES = 1 << 18

_IS_COVERED = np.isin(np.add.outer(range(PERIOD), range(PERIOD)) % PERIOD, COVER)
# Smallest shift that puts two positions in the sample, indexed by their remainders modulo the period.
_COMMON_SHIFT = (_IS_COVERED[:, None] & _IS_COVERED[None]).argmax(2)
_SLOT = np.searchsorted(COVER, range(PERIOD))
# A sort key is the id of a group of tied suffixes, followed by this many tie-breaking bytes.
_KEY_BYTES = 5
_MAX_GROUPS = 1 << (64 - 8 * _KEY_BYTES)


class _SuffixSortState:
    """Partially sorted suffixes. ``tied`` holds the indices whose order is still unresolved."""

    def __init__(self, suffixes: np.ndarray):
        self.suffixes = suffixes.copy()
        self.tied = np.arange(len(suffixes))
        self.begins_group = self.tied == 0

    def refine(self, keys: np.ndarray) -> None:
        """Sort each group of tied suffixes by ``keys``, which has one value per tied index."""
        group_ids = np.cumsum(
            self.begins_group[self.tied], dtype=np.uint64
        ) - np.uint64(1)
        keys = group_ids << np.uint64(8 * _KEY_BYTES) | keys.astype(np.uint64)
        order = np.argsort(keys)
        self.suffixes[self.tied] = self.open[order]
        self.begins_group[self.tied] = is_group_start = change_mask(keys[order])
        self.tied = self.tied[~(is_group_start & np.roll(is_group_start, -1))]

    @property
    def open(self) -> np.ndarray:
        return self.suffixes[self.tied]


class SuffixSorter:
    def __init__(self, data: np.ndarray):
        self._size = len(data)
        self._words = sliding_uint64(data, ">", padding=PERIOD)
        self._dice = np.random.default_rng(0)
        self._rank_sample()

    def buckets(
        self, suffixes: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the positions ``suffixes`` in consecutive buckets of about ``bucket_size``."""
        oversampling = min(bucket_size, 32)
        candidates = self._dice.choice(
            suffixes, len(suffixes) * oversampling // bucket_size, replace=False
        )
        for splitter in self._sorted(candidates)[oversampling::oversampling]:
            is_before = self._precede(suffixes, splitter)
            yield self._sorted(suffixes[is_before])
            suffixes = suffixes[~is_before]
        yield self._sorted(suffixes)

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return whether each pair of suffixes shares a prefix of ``length`` bytes.

        ``length`` must be at least 8, and both suffixes must have at least ``length`` bytes.
        """
        matches = np.arange(len(left))
        for depth in (length - 8, *range(0, length - 8, 8)):
            matches = matches[
                self._words[left[matches] + depth]
                == self._words[right[matches] + depth]
            ]
        return np.bincount(matches, minlength=len(left)) > 0

    def _rank_sample(self) -> None:
        """Rank the sampled suffixes by prefix doubling. Shifting by whole periods stays within the sample."""
        sample = np.add.outer(np.arange(0, self._size, PERIOD), COVER).ravel()
        if len(sample) > 2 * _MAX_GROUPS:
            raise ValueError(f"{self._size} bytes are too many for one shard")
        self._ranks = np.zeros(len(sample), np.int32)
        state = self._by_first_period(sample[sample < self._size])
        shift = PERIOD
        pending = np.arange(len(state.suffixes))
        while len(pending):
            group_starts = np.maximum.accumulate(
                np.where(state.begins_group[pending], pending, 0)
            )
            self._ranks[_sample_indices(state.suffixes[pending])] = group_starts
            pending = state.tied
            state.refine(self._rank_after(state.open, shift))
            shift *= 2

    def _rank_after(self, suffixes: np.ndarray, shift: np.ndarray | int) -> np.ndarray:
        """Return sort keys for suffixes that share a prefix of ``shift`` bytes.

        Suffixes that end within that prefix sort first, from shortest to longest.
        """
        in_bounds = suffixes + shift < self._size
        ranks = self._ranks[_sample_indices(np.where(in_bounds, suffixes + shift, 0))]
        return self._size + np.where(in_bounds, ranks + 1, -suffixes)

    def _by_first_period(self, suffixes: np.ndarray) -> _SuffixSortState:
        state = _SuffixSortState(suffixes)
        state.refine(self._words[suffixes])
        for depth in range(8, PERIOD, _KEY_BYTES):
            state.refine(
                self._words[state.open + depth] >> np.uint64(64 - 8 * _KEY_BYTES)
            )
        return state

    def _compare_tied(self, left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
        """Compare pairs of suffixes whose first ``PERIOD`` bytes are equal, returning -1, 0 or 1 for each."""
        shift = _COMMON_SHIFT[left % PERIOD, right % PERIOD]
        return np.sign(self._rank_after(left, shift) - self._rank_after(right, shift))

    def _sorted(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort suffixes by prefix, then break ties by quicksort on sample ranks, vectorized across groups."""
        state = self._by_first_period(suffixes)
        while len(state.tied):
            starts, sizes = find_runs(state.begins_group[state.tied])
            pivots = np.repeat(state.open[starts + self._dice.integers(sizes)], sizes)
            state.refine(self._compare_tied(state.open, pivots) + 1)
        return state.suffixes

    def _precede(self, suffixes: np.ndarray, splitter: int) -> np.ndarray:
        is_before = np.zeros(len(suffixes), bool)
        tied = np.arange(len(suffixes))
        for depth in range(0, PERIOD, 8):
            words = self._words[suffixes[tied] + depth]
            splitter_word = self._words[splitter + depth]
            is_before[tied] = words < splitter_word
            tied = tied[words == splitter_word]
        is_before[tied] = self._compare_tied(suffixes[tied], splitter) < 0
        return is_before


def _sample_indices(positions: np.ndarray) -> np.ndarray:
    periods = positions // PERIOD
    return periods * len(COVER) + _SLOT[positions - periods * PERIOD]


def assign_substring_ids(
    data: np.ndarray,
    starts: np.ndarray,
    length: int,
    bucket_size: int = BUCKET_SUFFIXES,
) -> np.ndarray:
    """Return an id for the ``length``-byte substring at each of ``starts``. Only equal substrings share an id.

    Equal substrings are adjacent in the suffix array, which is materialized one bucket at a time.
    """
    sorter = SuffixSorter(data)
    ids = np.zeros(len(data), np.int32)
    prev_suffix = starts[:0]
    for bucket in sorter.buckets(starts, bucket_size):
        suffixes = np.concatenate([prev_suffix, bucket])
        ids[suffixes[1:]] = ids[suffixes[:1]] + np.cumsum(
            ~sorter.agree(suffixes[:-1], suffixes[1:], length)
        )
        prev_suffix = suffixes[-1:]
    return ids[starts]
