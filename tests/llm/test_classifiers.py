"""Tests for the quality and toxicity classifiers. All low-quality and toxic samples are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from dialhouse.llm import quality
from dialhouse.llm.quality import ByteNetwork, train_quality_model
from dialhouse.llm.toxicity import SubwordClassifier, train_toxicity_model
from dialhouse.llm.training import sample_examples, score_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    prose,
    with_conflicting_columns,
)

INSULTS = ["numbskull", "dimwitted", "blockhead"]


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def junk(dice, words):
    return dice.choice(["$$$ ", " | ", "!! "]).join(prose(dice, words).upper().split())


def make_toxic_text(dice, insult):
    return (
        f"{prose(dice, dice.randrange(60))} {insult} {prose(dice, dice.randrange(60))}"
    )


@pytest.fixture(scope="module")
def network():
    rng = random.Random(2)
    targets = np.arange(200) % 2
    texts = [
        (prose if is_high_quality else junk)(rng, rng.randint(5, 80))
        for is_high_quality in targets
    ]
    return ByteNetwork.fit(pa.array(texts), targets)


@pytest.fixture(scope="module")
def subwords():
    rng = random.Random(6)
    targets = (np.arange(400) % 5 == 0).astype(int)
    texts = [
        make_toxic_text(rng, rng.choice(INSULTS) if is_toxic else "")
        for is_toxic in targets
    ]
    return SubwordClassifier.fit(pa.array(texts), targets)


def test_quality_model_scores_unseen_documents_on_full_text(network):
    rng = random.Random(3)
    high_quality = [prose(rng, 50) for _ in range(50)] + [
        f"{junk(rng, 200)} {prose(rng, 20_000)}"
    ]
    low_quality = [junk(rng, 50) for _ in range(50)] + [
        f"{prose(rng, 2000)} {junk(rng, 20_000)}"
    ]
    assert (
        network.scores(pa.array(low_quality)).max()
        < 0.3
        < network.scores(pa.array(high_quality)).min()
    )


@pytest.mark.parametrize("size", [8, 103, 104, 199, 200, 255])
def test_chunks_cover_every_convolution_window(size):
    text = bytes(range(1, size + 1))
    chunks, _ = quality._chunk_texts(pa.array([text]))
    windows = {
        bytes(chunk[start : start + quality.WIDTH])
        for chunk in chunks
        for start in range(quality.STRIDE)
    }
    assert windows >= {
        text[start : start + quality.WIDTH] for start in range(size - quality.WIDTH + 1)
    }


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    targets = np.array([1, 0])
    network = ByteNetwork(
        *(param.astype(float) for param in vars(ByteNetwork.untrained(rng)).values())
    )
    texts = pa.array([rng.bytes(400), rng.bytes(150)])
    for param, gradient in zip(
        vars(network).values(), network.gradients(*quality._chunk_texts(texts), targets)
    ):
        perturbation = rng.normal(0, 1e-7, param.shape)
        losses = []
        for _ in range(2):
            losses.append(-np.log(np.abs(1 - targets - network.scores(texts))).mean())
            param += perturbation
        assert losses[1] - losses[0] == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-2
        )


def test_toxicity_model_flags_unseen_misspellings_but_not_clean_text(subwords):
    rng = random.Random(7)
    toxic = [
        make_toxic_text(rng, word)
        for word in ("numbskulll", "DIMWITED", "blokhead", "block-heads") * 10
    ]
    clean = [prose(rng, rng.randrange(100)) for _ in range(200)]
    assert subwords.scores(pa.array(clean)).max() < 0.3
    assert (subwords.scores(pa.array(toxic)) > 0.7).mean() >= 0.9


def test_toxicity_model_distinguishes_insult_from_benign_words_sharing_its_short_ngrams():
    rng = random.Random(8)
    benign_words = ["blockhelm", "clockheavy", "rockhead"]

    def make_text(is_toxic: bool) -> str:
        return " ".join(
            [
                make_toxic_text(rng, "blockhead" * is_toxic),
                *benign_words * rng.randint(1, 4),
            ]
        )

    targets = (np.arange(400) % 5 == 0).astype(int)
    model = SubwordClassifier.fit(pa.array(map(make_text, map(bool, targets))), targets)
    predicted = model.scores(pa.array(map(make_text, map(bool, targets)))) >= 0.7
    assert (predicted == targets).mean() >= 0.98


def test_toxicity_model_weights_start_and_end_of_long_text_equally(subwords):
    filler = prose(random.Random(1), 50_000)
    toxic_text = " ".join(INSULTS * 100)
    prefix_score, suffix_score, clean_score = subwords.scores(
        pa.array([f"{toxic_text} {filler}", f"{filler} {toxic_text}", filler])
    )
    assert clean_score < prefix_score == pytest.approx(suffix_score)


def test_scoring_handles_edge_cases_and_preserves_other_columns(
    spark, network, subwords
):
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS), "Score", "label"
    )
    for model in (network, subwords):
        rows = score_documents(docs, model).collect()
        assert sorted_rows(row[:-1] for row in rows) == sorted_rows(
            (*row, "mine", "mine") for row in EDGE_CASE_ROWS
        )
        for row in rows:
            assert 0 <= row.score <= 1
            assert row.score == pytest.approx(
                model.scores(pa.array([row.text or ""]))[0], abs=1e-5
            )
    assert score_documents(make_documents(spark, []), network).collect() == []


def test_sampling_returns_distinct_full_texts_within_row_and_byte_limits(spark):
    docs = make_documents(spark, [(n, f"text number {n % 50:08d}") for n in range(100)])
    labels = make_labels(spark, [(n, n % 2) for n in range(100)])
    assert (
        sorted(sample_examples(docs, labels, 10, 10_000)["label"].to_pylist())
        == [0] * 5 + [1] * 5
    )
    texts = sample_examples(docs, labels, 1000, 400)["text"].to_pylist()
    assert len(texts) == len(set(texts)) == 20


def test_sampling_handles_null_duplicate_and_invalid_labels(spark):
    labels = make_labels(
        spark,
        [
            (None, 1),
            (900, 0),
            (901, 1),
            (902, None),
            (903, 0),
            (903, 0),
            (904, 7),
            (12345, 1),
        ],
    )
    examples = sample_examples(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS), "label", "lot"),
        labels,
        100,
        10_000,
    )
    expected = {"": 1} | {text: 0 for doc_id, text in EDGE_CASE_ROWS if doc_id == 903}
    assert (
        dict(zip(examples["text"].to_pylist(), examples["label"].to_pylist()))
        == expected
    )


def test_training_without_both_classes_returns_constant_model(spark):
    texts = pa.array(["anything"])
    assert train_toxicity_model(
        make_documents(spark, []), make_labels(spark, [])
    ).scores(texts) == [0.5]
    assert train_quality_model(
        make_documents(spark, [(1, "a")]), make_labels(spark, [(1, 1)])
    ).scores(texts) == [2 / 3]


def test_training_on_texts_without_shared_words():
    assert (
        SubwordClassifier.fit(pa.array(["", "x"]), np.array([0, 1]))
        .scores(pa.array(["", "x"]))
        .max()
        < 0.3
    )
