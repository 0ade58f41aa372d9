"""Shared text classifier utilities: sampling a bounded training set, fitting a model and scoring documents."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialhouse.llm.arrays import to_binary_array
from dialhouse.llm.documents import annotate, broadcast_object
from dialhouse.operators.joins import join_skewed

# Models are fitted in a single process, so cap the number and total size of the training examples.
MAX_EXAMPLES = 4000
MAX_EXAMPLE_BYTES = 10 << 20


class TextModel(Protocol):
    def scores(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        """Return the probability of label 1 for each text."""


@dataclass(frozen=True)
class _ConstantModel:
    score: float

    def scores(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        return np.full(len(texts), self.score)


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    """Sample distinct, untruncated texts and their ``label`` by text hash. Each class gets half of both limits.

    ``labels`` has ``doc_id`` and ``label`` columns. Null ids and labels other than 0 and 1 are ignored, and
    conflicting labels for a text resolve to 1. Texts larger than 5% of ``max_bytes`` are excluded.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts_df = docs.select(
        "doc_id",
        text.alias("text"),
        F.xxhash64(text).alias("lot"),
        F.octet_length(text).alias("size"),
    )
    labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    grouped_by_text = join_skewed(texts_df, labels, "doc_id").groupBy("lot", "size")
    labelled_df = grouped_by_text.agg(F.max("label").alias("label"))

    def sample_class(label: int) -> DataFrame:
        eligible_df = labelled_df.filter(
            (F.col("label") == label) & (F.col("size") <= max_bytes // 20)
        )
        return eligible_df.orderBy("lot").limit(max_examples // 2)

    cumulative_bytes = F.sum("size").over(Window.partitionBy("label").orderBy("lot"))
    sampled_df = (
        sample_class(0)
        .union(sample_class(1))
        .withColumn("used", cumulative_bytes)
        .filter(F.col("used") <= max_bytes // 2)
    )
    examples_df = (
        texts_df.join(F.broadcast(sampled_df), ["lot", "size"])
        .select("lot", "text", "label")
        .distinct()
    )
    return examples_df.toArrow().sort_by("lot")


def fit_on_sample(
    fit: Callable[[pa.LargeBinaryArray, np.ndarray], TextModel],
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    max_bytes: int,
) -> TextModel:
    """Fit a model on a sample. If either class is missing, the model always predicts the smoothed positive rate."""
    examples = sample_examples(docs, labels, max_examples, max_bytes)
    targets = examples["label"].to_numpy().astype(np.int64)
    if len(np.unique(targets)) < 2:
        return _ConstantModel((targets.sum() + 1) / (len(targets) + 2))
    return fit(to_binary_array(examples["text"].combine_chunks()), targets)


def score_documents(docs: DataFrame, model: TextModel) -> DataFrame:
    """Add the model's ``score`` (0 to 1) for each full text, without a shuffle. Null text is treated as empty."""
    broadcast_model = broadcast_object(docs.sparkSession, model)
    return annotate(
        docs,
        lambda texts: [broadcast_model.value.scores(texts).astype(np.float64)],
        "score double",
    )


def balanced_batches(
    targets: np.ndarray, batch_size: int, num_steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield a class-balanced batch of ``batch_size`` indices per step, cycling through each class's examples."""
    class_batches = []
    for class_indices in (np.flatnonzero(targets == label) for label in (0, 1)):
        permutations = [
            rng.permutation(class_indices)
            for _ in range(num_steps * (batch_size // 2) // len(class_indices) + 1)
        ]
        class_batches.append(
            np.concatenate(permutations)[: num_steps * (batch_size // 2)].reshape(
                num_steps, -1
            )
        )
    yield from np.hstack(class_batches)


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) whose learning rate decays to zero over ``num_steps``."""

    def __init__(self, weights: list[np.ndarray], learning_rate: float, num_steps: int):
        self._state = [
            (weight, np.zeros_like(weight), np.zeros_like(weight)) for weight in weights
        ]
        self._rate = learning_rate
        self._steps = num_steps
        self._done = 0

    def step(self, gradients: list[np.ndarray]) -> None:
        step_size = self._rate * min(1, 2 - 2 * self._done / self._steps)
        self._done += 1
        step_size *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        for (weight, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
