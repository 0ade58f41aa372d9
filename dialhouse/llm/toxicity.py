"""Toxicity classifier that feeds mean-pooled character n-gram embeddings to a linear softmax layer.

Out-of-vocabulary words, such as misspelled insults, still share most n-grams with words seen in training.
See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dialhouse.llm.arrays import to_binary_array
from dialhouse.llm.training import (
    MAX_EXAMPLE_BYTES,
    MAX_EXAMPLES,
    Adam,
    TextModel,
    balanced_batches,
    fit_on_sample,
)

# N-gram lengths range from 3 to this many characters.
MAX_NGRAM_LENGTH = 9
BUCKET_BITS, DIMENSIONS = 22, 4

_STEPS = 150
_BATCH = 64
_RATE = 0.1
_LABEL_NOISE = 0.02
# Minimum document frequency of an n-gram, and the learning rate multiplier for an n-gram with weight 1.
_LEAST_TEXTS, _PACE = 3, 400
# G statistic at which confidence reaches 0.5, and the minimum log odds against label 1 for an empty text.
_HALF_CONVINCING, _BENEFIT_OF_DOUBT = 20, 2
# Smooth every average with this many zero vectors so that one weak n-gram cannot dominate a very short text.
_NEUTRAL_NGRAMS = 300
_CHARS_PER_CHUNK = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Translation table for UTF-8 bytes that maps non-alphanumeric ASCII characters to spaces.
_NON_ALNUM_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
)


def _hash_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield hash buckets for the n-grams of the lowercased words, each padded with a boundary marker at both ends."""
    padded = f" {text.translate(_NON_ALNUM_TO_SPACE).decode(errors='replace').lower()} "
    for start in range(0, len(padded), _CHARS_PER_CHUNK):
        chunk = padded[start : start + _CHARS_PER_CHUNK + MAX_NGRAM_LENGTH]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        is_word_char = code_points != 0x20
        hashes = (
            code_points[:-1] * _HASH_MULTIPLIER ^ code_points[1:]
        ) * _HASH_MULTIPLIER
        within_word = is_word_char[1:]
        for n in range(3, MAX_NGRAM_LENGTH + 1):
            hashes = (hashes[:-1] ^ code_points[n - 1 :]) * _HASH_MULTIPLIER
            within_word = within_word[:-1] & is_word_char[n - 2 : -1]
            yield np.compress(
                within_word[:_CHARS_PER_CHUNK], hashes[:_CHARS_PER_CHUNK]
            ) >> (32 - BUCKET_BITS)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(-1, keepdims=True))
    return exp_logits / exp_logits.sum(-1, keepdims=True)


def _logit_gradients(probabilities: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the gradient of the mean cross-entropy with respect to the logits, allowing for label noise.

    Examples that strongly contradict the model are down-weighted, as they would otherwise suppress all weights.
    """
    one_hot = np.eye(2)[targets]
    target_probs = (probabilities * one_hot).sum(1, keepdims=True)
    return (
        (probabilities - one_hot)
        * target_probs
        / (target_probs + _LABEL_NOISE)
        / len(targets)
    )


def _ngram_weights(doc_freqs: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    """Score how discriminative each n-gram is, from 0 to 1, using its per-class document frequencies.

    A few insults contribute little to a long text's average, so plain gradient descent overfits to the words
    around them. Scaling each embedding's updates by this weight prevents that (Wang and Manning, 2012).
    """
    priors = class_counts / class_counts.sum()
    g_statistic = 2 * (
        doc_freqs * np.log(np.maximum(doc_freqs, 1) / (doc_freqs.sum(0) * priors))
    ).sum(0)
    smoothed_rates = (doc_freqs + priors) / class_counts
    weights = (
        np.log(smoothed_rates[1] / smoothed_rates[0])
        * g_statistic
        / (g_statistic + _HALF_CONVINCING)
    ) ** 2
    return weights / weights.max(initial=1e-9)


@dataclass(frozen=True)
class SubwordClassifier:
    """Hashed n-gram classifier. ``vectors`` has one embedding per entry of ``buckets``; all others are zero."""

    buckets: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, targets: np.ndarray) -> "SubwordClassifier":
        """Jointly train the embeddings and the softmax layer by gradient descent on the cross-entropy."""
        features = []
        doc_freqs = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for text, target in zip(to_binary_array(texts).to_pylist(), targets):
            buckets, counts = np.unique(
                np.concatenate(list(_hash_ngrams(text))), return_counts=True
            )
            features.append(
                (
                    buckets,
                    (counts / (counts.sum() + _NEUTRAL_NGRAMS)).astype(np.float32),
                )
            )
            doc_freqs[target, buckets] += 1
        in_vocab = doc_freqs.sum(0) >= _LEAST_TEXTS
        bucket_to_row = (np.cumsum(in_vocab) - 1).astype(np.int32)
        for i, (buckets, term_freqs) in enumerate(features):
            features[i] = (
                bucket_to_row[buckets[in_vocab[buckets]]],
                term_freqs[in_vocab[buckets]],
            )
        lr_scale = _PACE * _ngram_weights(
            doc_freqs[:, in_vocab], np.bincount(targets)[:, None]
        )[:, None].astype(np.float32)

        rng = np.random.default_rng(0)
        raw_embeddings = np.zeros((len(lr_scale), DIMENSIONS), np.float32)
        output_weights = rng.normal(size=(DIMENSIONS, 2))
        bias = np.zeros(2)
        optimizer = Adam([raw_embeddings, output_weights, bias], _RATE, _STEPS)
        for batch in balanced_batches(targets, _BATCH, _STEPS, rng):
            rows, term_freqs = map(np.concatenate, zip(*(features[i] for i in batch)))
            example_indices = np.repeat(
                np.arange(_BATCH), [len(features[i][0]) for i in batch]
            )
            embeddings = lr_scale * raw_embeddings
            logits = np.stack(
                [
                    np.bincount(
                        example_indices, term_freqs * class_scores[rows], _BATCH
                    )
                    for class_scores in (embeddings @ output_weights).T
                ],
                1,
            )
            logit_grads = _logit_gradients(_softmax(logits + bias), targets[batch])
            bucket_grads = np.stack(
                [
                    np.bincount(
                        rows, term_freqs * class_grads[example_indices], len(embeddings)
                    )
                    for class_grads in logit_grads.T
                ],
                1,
            )
            optimizer.step(
                [
                    lr_scale * (bucket_grads @ output_weights.T).astype(np.float32),
                    embeddings.T @ bucket_grads,
                    logit_grads.sum(0),
                ]
            )
            # Clamp the bias so that a text with no known n-grams is never classified as label 1.
            bias[1] = min(bias[1], bias[0] - _BENEFIT_OF_DOUBT)
        return cls(
            np.flatnonzero(in_vocab), lr_scale * raw_embeddings, output_weights, bias
        )

    @cached_property
    def _margins(self) -> np.ndarray:
        """Per-bucket logit margin for label 1. The output layer is linear, so it can be applied before pooling."""
        margins = np.zeros(1 << BUCKET_BITS, np.float32)
        margins[self.buckets] = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        return margins

    def scores(self, texts: pa.Array) -> np.ndarray:
        logits = np.zeros((len(texts), 2))
        for i, text in enumerate(to_binary_array(texts).to_pylist()):
            sums, counts = zip(
                *(
                    (self._margins.take(buckets).sum(dtype=float), len(buckets))
                    for buckets in _hash_ngrams(text)
                )
            )
            logits[i, 1] = sum(sums) / (sum(counts) + _NEUTRAL_NGRAMS)
        return _softmax(logits + self.bias)[:, 1]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> TextModel:
    """Train a ``SubwordClassifier`` for ``score_documents``, where a ``label`` of 1 means toxic.

    Training uses only the text, sampling at most ``max_examples`` texts and ``max_bytes`` in total. See
    ``sample_examples`` for how null, duplicate and conflicting labels are handled. Training is deterministic.
    If either class is missing, a constant model is returned; otherwise a text without words scores low.
    """
    return fit_on_sample(SubwordClassifier.fit, docs, labels, max_examples, max_bytes)
