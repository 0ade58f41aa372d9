"""Exact set membership as a native column expression, for keys from a known universe.

The first Bloom filter holds the member keys, the second holds the first's false positives from the universe, the
third holds the members that pass the second, and so on until none remain. See Larisch et al., "CRLite" (2017).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialhouse.session import materialize

# The cascade is embedded in the query plan. This limit fits about five million keys from a universe of a billion.
MAX_CASCADE_BYTES = 16 << 20

# Each level is sized so that the next has roughly this fraction of its key count.
_SHRINK_FACTOR = 1 / 8
# Size of the bitmaps returned by bitmap_construct_agg.
_PAGE_BYTES = 4096


@dataclass(frozen=True)
class _BloomLevel:
    depth: int
    probes: int
    bits: bytearray

    def position(self, key: Column, probe: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.depth), probe, key), F.lit(8 * len(self.bits))
        )

    def passes(self, key: Column) -> Column:
        def is_set(probe: Column) -> Column:
            position = self.position(key, probe)
            byte = F.substring(F.lit(self.bits), F.shiftright(position, 3) + 1, 1)
            return F.bit_get(F.conv(F.hex(byte), 16, 10).cast("int"), position % 8) == 1

        return F.forall(F.lit(list(range(self.probes))), is_set)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[_BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Check whether ``key`` is a member. Exact only for keys in the universe the cascade was built for."""
        is_member = F.when(key.isNull(), False)
        for level in self.levels:
            is_member = is_member.when(~level.passes(key), level.depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade that separates ``members`` from the rest of ``universe``. Both have a single ``key`` column.

    Duplicate keys are allowed; null is never a member. The universe is scanned twice, and only its keys that
    pass the first level are shuffled. Size grows with the member count and the logarithm of the universe size.
    Raises ``ValueError`` before building a level that would take the cascade over ``max_bytes``.
    """
    key, levels = F.col("key"), []
    included = materialize(members.dropna().distinct())
    excluded = universe.dropna()
    num_included = included.count()
    num_excluded = excluded.count()
    while num_included:
        num_probes = max(
            1,
            math.ceil(
                math.log2(max(num_excluded, 1) / (num_included * _SHRINK_FACTOR))
            ),
        )
        num_bytes = math.ceil(num_included * num_probes / math.log(2) / 8)
        if num_bytes + sum(len(level.bits) for level in levels) > max_bytes:
            raise ValueError(f"the cascade would need more than {max_bytes} bytes")
        levels.append(
            _populate_level(
                _BloomLevel(len(levels), num_probes, bytearray(num_bytes)), included
            )
        )
        included, excluded = (
            materialize(
                excluded.filter(levels[-1].passes(key)).distinct().subtract(included)
            ),
            included,
        )
        num_included, num_excluded = included.count(), num_included
    return BloomCascade(tuple(levels))


def _populate_level(level: _BloomLevel, keys: DataFrame) -> _BloomLevel:
    positions = F.transform(
        F.lit(list(range(level.probes))),
        lambda probe: level.position(F.col("key"), probe),
    )
    pages = (
        keys.select(F.explode(positions).alias("position"))
        .groupBy(F.expr(f"position DIV {8 * _PAGE_BYTES}"))
        .agg(F.bitmap_construct_agg(F.col("position") % (8 * _PAGE_BYTES)))
    )
    for page_index, page in pages.collect():
        start = page_index * _PAGE_BYTES
        level.bits[start : start + _PAGE_BYTES] = page[: len(level.bits) - start]
    return level
