"""Helpers for building small test corpora."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Covers null and duplicate IDs; null, empty and whitespace-only texts; a duplicate row; and a very long text.
EDGE_CASE_ROWS = [
    (None, None),
    (None, "a text without an id\nof\nthree lines, and more than fifty bytes"),
    (900, None),
    (901, ""),
    (902, " \t\n\n\n "),
    (903, "the very same row\nstands here twice,\nand is more than fifty bytes long"),
    (903, "the very same row\nstands here twice,\nand is more than fifty bytes long"),
    (903, "the same id with another text"),
    (904, "Ünïcödé ΣΑΣ İ 日本語 😀\x00\x1c"),
    (-5, " ".join(f"word{i % 9973}" + "\n" * (i % 2) for i in range(60_000))),
]


def make_documents(spark, rows) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add a column with a dot in its name, plus one for each of ``names``, all set to the literal ``mine``."""
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in ("odd.name", *names))
    )


def prose(dice: random.Random, words: int) -> str:
    syllables = [
        "an",
        "ber",
        "co",
        "de",
        "el",
        "fa",
        "gi",
        "ho",
        "in",
        "la",
        "mé",
        "on",
        "ra",
        "st",
        "th",
    ]
    return " ".join(
        "".join(dice.choices(syllables, k=dice.randint(1, 3))) for _ in range(words)
    )


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
