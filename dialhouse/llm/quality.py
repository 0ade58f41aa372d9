"""A quality classifier: a small convolutional network over the bytes of a whole document.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a convolution, max pooling
and a hidden layer. The hidden activations are averaged over all chunks to produce one probability per document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from dialhouse.llm.arrays import flatten_bytes, sizes_to_offsets, concat_ranges
from dialhouse.llm.training import (
    MAX_EXAMPLE_BYTES,
    MAX_EXAMPLES,
    Adam,
    TextModel,
    balanced_batches,
    fit_on_sample,
)

# Chunks overlap by the filter width, so every WIDTH-byte window of a text is fully contained in some chunk.
WIDTH, STRIDE = 8, 96
CHUNK_BYTES = STRIDE + WIDTH
EMBEDDING, FILTERS, HIDDEN = 4, 24, 16

_STEPS, _BATCH, _RATE = 300, 160, 0.02
# Each training step samples a few random chunks per text, so the network cannot overfit to a single passage.
_CHUNKS_PER_STEP = 3
_CHUNK_BATCH_SIZE = 256


def _chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into chunks and return a matrix with one row per chunk, plus the chunk count per text.

    The last chunk is aligned to the end of its text. Only texts shorter than a chunk are zero-padded.
    """
    data, offsets = flatten_bytes(texts)
    sizes = np.diff(offsets)
    last_start = np.maximum(sizes - (CHUNK_BYTES - 1), 0)
    counts = -(-last_start // STRIDE) + 1
    starts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * STRIDE,
        np.repeat(last_start, counts),
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[
        starts + np.repeat(offsets[:-1], counts)
    ]
    chunks[np.arange(CHUNK_BYTES) >= (np.repeat(sizes, counts) - starts)[:, None]] = 0
    return chunks, counts


def _mean_by_document(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (
        np.add.reduceat(values, sizes_to_offsets(counts)[:-1], dtype=np.float64)
        / counts[:, None]
    )


@dataclass(frozen=True)
class ByteNetwork:
    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        def init_weights(std: float, *shape: int) -> np.ndarray:
            return rng.normal(0, std, shape).astype(np.float32)

        return cls(
            init_weights(0.5, 256, EMBEDDING),
            init_weights((WIDTH * EMBEDDING) ** -0.5, WIDTH * EMBEDDING, FILTERS),
            init_weights(FILTERS**-0.5, FILTERS, HIDDEN),
            init_weights(0, HIDDEN),
            init_weights(HIDDEN**-0.5, HIDDEN),
            init_weights(0, 1),
        )

    @classmethod
    def fit(cls, texts: pa.Array, targets: np.ndarray) -> "ByteNetwork":
        rng = np.random.default_rng(0)
        network, (chunks, counts) = cls.untrained(rng), _chunk_texts(texts)
        # Centre the hidden pre-activations on a data sample so that no ReLU unit starts out dead.
        network.hidden_bias[:] = (
            -network._pooled(rng.choice(chunks, _CHUNK_BATCH_SIZE)).mean(0)
            @ network.hidden
        )
        optimizer = Adam(list(vars(network).values()), _RATE, _STEPS)
        offsets = sizes_to_offsets(counts)
        for batch in balanced_batches(targets, _BATCH, _STEPS, rng):
            sampled = np.concatenate(
                [
                    offsets[row] + rng.permutation(counts[row])[:_CHUNKS_PER_STEP]
                    for row in batch
                ]
            )
            optimizer.step(
                network.gradients(
                    chunks[sampled],
                    np.minimum(counts[batch], _CHUNKS_PER_STEP),
                    targets[batch],
                )
            )
        return network

    def scores(self, texts: pa.Array) -> np.ndarray:
        chunks, counts = _chunk_texts(texts)
        batches = np.split(
            chunks, range(_CHUNK_BATCH_SIZE, len(chunks), _CHUNK_BATCH_SIZE)
        )
        activations = np.vstack(
            [self._described(self._pooled(batch)) for batch in batches]
        )
        return self._probability(_mean_by_document(activations, counts))

    def gradients(
        self, chunks: np.ndarray, counts: np.ndarray, targets: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each parameter array, in field order."""
        embedded = self.embedding.take(chunks, 0)
        feature_maps = np.stack(
            [self._responses(embedded, shift) for shift in range(WIDTH)], 2
        )
        feature_maps = feature_maps.reshape(len(chunks), STRIDE, FILTERS)
        max_positions = feature_maps.argmax(1)
        pooled = np.take_along_axis(feature_maps, max_positions[:, None], 1)[:, 0]
        activations = self._described(pooled)
        doc_features = _mean_by_document(activations, counts)

        grad_logits = (self._probability(doc_features) - targets) / len(targets)
        grad_hidden = (
            np.repeat(grad_logits / counts, counts)[:, None]
            * self.output
            * (activations > 0)
        )
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling passes gradient only to the argmax window. Accumulate it by filter, position and byte value.
        max_windows = sliding_window_view(chunks, WIDTH, 1)[
            np.arange(len(chunks))[:, None], max_positions
        ]
        bin_indices = max_windows + 256 * np.arange(FILTERS * WIDTH).reshape(
            FILTERS, WIDTH
        )
        grad_by_byte = np.bincount(
            bin_indices.ravel(), np.repeat(grad_pooled, WIDTH), FILTERS * WIDTH * 256
        )
        grad_by_byte = grad_by_byte.reshape(FILTERS, WIDTH, 256)
        return [
            np.einsum(
                "fwb,wef->be",
                grad_by_byte,
                self.filters.reshape(WIDTH, EMBEDDING, FILTERS),
                optimize=True,
            ),
            (grad_by_byte @ self.embedding).reshape(FILTERS, -1).T,
            pooled.T @ grad_hidden,
            grad_hidden.sum(0),
            grad_logits @ doc_features,
            grad_logits.sum(keepdims=True),
        ]

    def _responses(self, embedded: np.ndarray, shift: int) -> np.ndarray:
        """Convolve with stride WIDTH from offset ``shift``. The windows are contiguous, so no copy is needed."""
        windows = embedded[:, shift : shift + STRIDE].reshape(
            len(embedded), -1, WIDTH * EMBEDDING
        )
        return windows @ self.filters

    def _pooled(self, chunks: np.ndarray) -> np.ndarray:
        embedded = self.embedding.take(chunks, 0)
        running_max = self._responses(embedded, 0)
        for shift in range(1, WIDTH):
            np.maximum(running_max, self._responses(embedded, shift), out=running_max)
        return running_max.max(1)

    def _described(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)

    def _probability(self, doc_features: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            0.5 * (doc_features @ self.output + self.output_bias)
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> TextModel:
    """Train a ``ByteNetwork`` for ``score_documents``. A ``label`` of 1 marks a high-quality text.

    Text is the only feature. The training sample is capped at ``max_examples`` texts and ``max_bytes`` in total;
    see ``sample_examples`` for how null, duplicate and conflicting labels are handled. Training is deterministic
    and returns a constant model if either class is missing.
    """
    return fit_on_sample(ByteNetwork.fit, docs, labels, max_examples, max_bytes)
