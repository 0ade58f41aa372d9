"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dialhouse.llm.documents import NULL_ID_SENTINEL, annotate, document_key
from dialhouse.llm.gray_index import GROUP_LIMIT, build_spanning_edges
from dialhouse.operators.graph import connected_components
from dialhouse.operators.joins import join_skewed
from dialhouse.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 14


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of a text: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has a fingerprint of zero.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, 64).sum(0, np.uint16)
        )
        num_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a ``fingerprint`` column computed over each document's full text. Null text is treated as empty."""
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    return annotate(docs, compute_fingerprints, "fingerprint long")


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row. Other columns are ignored.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``; no such pair is
    missed. ``component_id`` is the smallest id in the connected component, or null if all its ids are null. Null,
    empty and blank texts have a fingerprint of zero and are matched like any other text.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    leaders = _find_component_leaders(fingerprints, max_distance, group_limit)
    component_ids = leaders.groupBy("leader").agg(
        F.nullif(F.min("document.id"), F.lit(NULL_ID_SENTINEL)).alias("component_id")
    )
    components = join_skewed(leaders.drop("document"), component_ids, "leader")
    return join_skewed(fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) from each of the ``near_duplicate_components``.

    Ties on id are broken by a hash of the text. If both are equal, an arbitrary one of the tied rows is kept.
    """
    leaders = _find_component_leaders(
        _materialize_fingerprints(docs, shingle_words), max_distance, group_limit
    )
    retained_keys = leaders.groupBy("leader").agg(F.min("document").alias("document"))
    keyed_docs = docs.select(
        document_key().alias("document"), F.struct("*").alias("row")
    ).dropDuplicates(["document"])
    return keyed_docs.join(retained_keys, "document", "left_semi").select("row.*")


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    keyed_docs = docs.select("doc_id", document_key().alias("document"), "text")
    return materialize(with_fingerprints(keyed_docs, shingle_words).drop("text"))


def _find_component_leaders(
    fingerprints: DataFrame, max_distance: int, group_limit: int
) -> DataFrame:
    """Map each ``fingerprint`` to its minimum ``document`` key and its component's minimum fingerprint, ``leader``."""
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("document"))
    )
    edges = materialize(build_spanning_edges(vertices, max_distance, group_limit))
    components = connected_components(edges).toDF("fingerprint", "leader")
    return vertices.join(components, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "fingerprint")
    )
