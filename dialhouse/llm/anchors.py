"""Split texts into segments so that identical byte windows always fall in segments with the same anchor.

A window's anchor is its minimizer: the minimum hash of its fixed-size substrings, independent of surrounding text.
Adjacent windows usually share an anchor. See Schleimer et al., "Winnowing" (2003).
"""

from dataclasses import dataclass

import numpy as np

from dialhouse.llm.arrays import GOLDEN_RATIO_64, change_mask, sliding_uint64, mix64

_WINDOW_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class Segments:
    """Runs of ``counts`` consecutive windows beginning at ``starts``, each contained in one of the ``rows``."""

    starts: np.ndarray
    counts: np.ndarray
    rows: np.ndarray
    anchors: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> "Segments":
        return Segments(
            self.starts[index],
            self.counts[index],
            self.rows[index],
            self.anchors[index],
        )


def build_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, num_buckets: int
) -> Segments:
    """Group each text's sliding byte windows into segments. An anchor is a bucket id followed by 32 hash bits."""
    last_starts = offsets[1:] - window_size
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[np.maximum(last_starts + 1, 0)] = True
    starts = [np.zeros(0, np.int64)]
    hashes = [np.zeros(0, np.uint64)]
    num_windows = len(data) - window_size + 1
    for batch_start in range(0, num_windows, _WINDOW_BATCH_SIZE):
        min_hashes = _compute_min_hashes(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window_size - 1],
            window_size,
        )
        run_starts = np.flatnonzero(
            change_mask(min_hashes)
            | is_boundary[batch_start : batch_start + len(min_hashes)]
        )
        starts.append(batch_start + run_starts)
        hashes.append(mix64(min_hashes[run_starts]))
    starts = np.concatenate(starts)
    hashes = np.concatenate(hashes).view(np.int64)
    rows = np.repeat(
        np.arange(len(last_starts)), np.diff(np.searchsorted(starts, offsets))
    )
    anchors = (hashes >> 32) % num_buckets << 32 | hashes & 0xFFFFFFFF
    return Segments(starts, np.diff(starts, append=num_windows), rows, anchors)[
        starts <= last_starts[rows]
    ]


def _compute_min_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum substring hash of each window.

    Substrings span half a window in whole 64-bit words (one to three), enough to make chance matches rare.
    """
    num_words = min(max(window_size // 16, 1), 3)
    hashes = word_hashes = mix64(sliding_uint64(data)[:-7])
    for word_index in range(1, num_words):
        hashes = hashes[:-8] * GOLDEN_RATIO_64 + word_hashes[8 * word_index :]
    num_substrings = window_size - 8 * num_words + 1
    num_compared = 1
    while step := min(num_compared, num_substrings - num_compared):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_compared += step
    return hashes
