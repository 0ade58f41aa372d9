"""Vectorized word tokenization for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dialhouse.llm.arrays import flatten_bytes, sizes_to_offsets, unflatten_bytes

# Lowercase A-Z and map non-alphanumeric ASCII bytes to zero.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """The word tokens of a batch of texts, in order.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Text ``n`` has the
    words from ``offsets[n]`` up to ``offsets[n + 1]``. ``starts`` are byte offsets within each word's text.
    """

    spellings: pa.LargeBinaryArray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = flatten_bytes(texts)
        normalized = np.frombuffer(
            np.insert(data, text_offsets, 0).tobytes().translate(_NORMALIZATION_TABLE),
            np.uint8,
        )
        text_offsets = text_offsets + np.arange(1, len(text_offsets) + 1)
        is_word_byte = normalized != 0
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2]
        sizes = boundaries[1::2] - boundaries[::2]
        offsets = np.searchsorted(starts, text_offsets)
        starts = starts - np.repeat(text_offsets[:-1], np.diff(offsets))
        return cls(
            unflatten_bytes(normalized[is_word_byte], sizes_to_offsets(sizes)),
            starts,
            sizes,
            offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)
