"""Hamming-distance similarity search over 64-bit fingerprints, using a tree index in Gray code order.

Neighbours in Gray code order share most of their leading bits. Each node stores the bits common to all
fingerprints in its subtree, excluding those its parent covers. A search accumulates the distance as it descends
and prunes a subtree once the threshold is exceeded. See Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialhouse.llm.arrays import change_mask, concat_ranges, find_runs
from dialhouse.operators.joins import join_skewed
from dialhouse.session import materialize

# Maximum number of fingerprints compared with each other in a single group.
GROUP_LIMIT = 8192

_FAN_OUT = 4
_VISIT_BATCH_SIZE = 1 << 14


def compute_gray_ranks(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned value in the reflected binary Gray code."""
    return reduce(
        lambda rank, shift: rank ^ rank >> np.uint64(shift),
        (1, 2, 4, 8, 16, 32),
        fingerprints,
    )


class GrayIndex:
    """Tree index over pre-sorted fingerprints. Each level stores a bitmask and a bit pattern per node."""

    def __init__(self, fingerprints: np.ndarray):
        self._fingerprints = fingerprints
        self._levels = []
        ones, zeros = fingerprints, ~fingerprints
        while len(ones) > 1:
            starts = np.arange(0, len(ones), _FAN_OUT)
            parent_ones, parent_zeros = (
                np.bitwise_and.reduceat(bits, starts) for bits in (ones, zeros)
            )
            inherited = np.repeat(parent_ones | parent_zeros, _FAN_OUT)[: len(ones)]
            self._levels.append(((ones | zeros) & ~inherited, ones))
            ones, zeros = parent_ones, parent_zeros
        self._levels.append((ones | zeros, ones))

    def close_pairs(
        self, ends: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of index pairs ``i < j < ends[i]`` whose fingerprints are within ``max_distance``."""
        queries = np.flatnonzero(ends > np.arange(1, len(ends) + 1))
        stack = [
            (
                len(self._levels) - 1,
                queries,
                np.zeros_like(queries),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            height, *visits = stack.pop()
            if len(visits[0]) > _VISIT_BATCH_SIZE:
                stack.append(
                    (height, *(column[_VISIT_BATCH_SIZE:] for column in visits))
                )
            queries, nodes, distances = (
                column[:_VISIT_BATCH_SIZE] for column in visits
            )
            masks, patterns = self._levels[height]
            distances = distances + np.bitwise_count(
                (self._fingerprints[queries] ^ patterns[nodes]) & masks[nodes]
            )
            matches = np.flatnonzero(distances <= max_distance)
            queries = queries[matches]
            nodes = nodes[matches]
            distances = distances[matches]
            if not height:
                yield queries, nodes
            elif len(matches):
                # Descend into the children that cover any index after the query's and before its end.
                leaves_per_child = _FAN_OUT ** (height - 1)
                starts = np.maximum(nodes * _FAN_OUT, (queries + 1) // leaves_per_child)
                counts = (
                    np.minimum(
                        (nodes + 1) * _FAN_OUT,
                        (ends[queries] - 1) // leaves_per_child + 1,
                    )
                    - starts
                )
                stack.append(
                    (
                        height - 1,
                        queries.repeat(counts),
                        concat_ranges(starts, counts),
                        distances.repeat(counts),
                    )
                )


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Return ``(node, other)`` edges between the distinct values of ``fingerprint``.

    The edges form the same connected components as the set of all pairs within ``max_distance``.

    With the bits split into ``max_distance + 1`` bands, any such pair matches on at least one band. Fingerprints
    are grouped by band value, and groups larger than ``group_limit`` are split again on the bits that still
    vary. Each group is indexed within one task, which emits at most one edge per member.
    """
    (initial_bands,) = (
        fingerprints.sparkSession.range(1)
        .select(_split_bitmask(F.lit(-1).cast("long"), max_distance))
        .first()
    )
    to_split = fingerprints.select(
        "fingerprint", F.lit(0).alias("mask"), F.lit(initial_bands).alias("parts")
    )
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    groups = []
    while True:
        members = to_split.select("*", F.explode("parts").alias("part")).selectExpr(
            "mask | part AS mask",
            "fingerprint & (mask | part) AS pattern",
            "fingerprint",
        )
        members = members.distinct() if groups else members
        oversized_groups = materialize(
            members.groupBy("mask", "pattern")
            .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
            .filter(
                (F.col("size") > group_limit) & (F.bit_count("varying") > max_distance)
            )
            .select("mask", "pattern", _split_bitmask(F.col("varying"), max_distance))
        )
        if oversized_groups.isEmpty():
            break
        joined = materialize(
            join_skewed(members, oversized_groups, ["mask", "pattern"], "left")
        )
        groups.append(joined.filter(F.isnull("parts")).drop("parts"))
        to_split = joined.filter(F.isnotnull("parts"))
    grouped = reduce(DataFrame.unionByName, groups, members).repartition(
        "mask", "pattern"
    )
    build_edges = partial(_link_groups, max_distance=max_distance)
    return grouped.sortWithinPartitions("mask", "pattern").mapInArrow(
        build_edges, "node long, other long"
    )


def _split_bitmask(bits: Column, max_distance: int) -> Column:
    """Distribute the set bits round-robin across ``max_distance + 1`` masks."""
    single_bit_masks = F.lit([1 << i for i in range(63)] + [-1 << 63])
    set_bits = F.filter(single_bit_masks, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(band: int) -> Column:
        band_bits = F.filter(set_bits, lambda _, i: i % (max_distance + 1) == band)
        return F.aggregate(
            band_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.array(*map(build_mask, range(max_distance + 1))).alias("parts")


def _link_groups(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of each group. A batch's last group is buffered because it may continue in the next batch."""
    pending = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                pending,
                [batch[name].to_numpy() for name in ("mask", "pattern", "fingerprint")],
            ]
        )
        last_group_start = np.flatnonzero(
            change_mask(rows[0]) | change_mask(rows[1])
        ).max(initial=0)
        yield _build_star_edges(*rows[:, :last_group_start], max_distance)
        pending = rows[:, last_group_start:]
    yield _build_star_edges(*pending, max_distance)


def _build_star_edges(
    masks: np.ndarray, patterns: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Run union-find within each group and link each fingerprint to the first one in its connected component."""
    starts, sizes = find_runs(change_mask(masks) | change_mask(patterns))
    ends = np.repeat(starts + sizes, sizes)
    fingerprints = fingerprints[
        np.lexsort([compute_gray_ranks(fingerprints.view(np.uint64)), ends])
    ]
    roots = np.arange(len(ends))
    for left, right in GrayIndex(fingerprints.view(np.uint64)).close_pairs(
        ends, max_distance
    ):
        while (disjoint := roots[left] != roots[right]).any():
            left = roots[left[disjoint]]
            right = roots[right[disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    non_root = fingerprints[roots] != fingerprints
    return pa.record_batch(
        {"node": fingerprints[non_root], "other": fingerprints[roots[non_root]]}
    )
