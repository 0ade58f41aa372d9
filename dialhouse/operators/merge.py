"""Rules for merging an incoming batch into stored rows.

Every rule inserts incoming rows with new keys and deletes nothing; the rules differ in which stored
rows they update. Stored rows with duplicate keys are evaluated independently and are not deduplicated.
Merges are idempotent.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialhouse.operators.joins import join_skewed
from dialhouse.operators.ranking import keep_max_per_key


@dataclass(frozen=True)
class MergeRule:
    """A merge strategy that joins on ``keys``: a non-null business key, then any null-safe keys.

    ``replaces`` is the update condition on the ``version`` of a ``stored`` and an ``incoming`` row; without
    one, the merge is insert-only. Conditions are standard SQL, so that Spark and an external warehouse apply
    the same rule. A batch must have one row per key unless ``several_versions`` is set.
    """

    keys: tuple[str, ...]
    replaces: str | None = None
    version: str | None = None
    several_versions: bool = False

    @property
    def same_key(self) -> str:
        business_key, *other_keys = self.keys
        null_safe_conditions = (
            f"(stored.{key} IS NOT DISTINCT FROM incoming.{key})" for key in other_keys
        )
        return " AND ".join(
            [f"stored.{business_key} = incoming.{business_key}", *null_safe_conditions]
        )

    @property
    def outdates(self) -> str:
        """The full SQL condition, including the key match, under which an incoming row replaces a stored one."""
        return f"{self.same_key} AND ({self.replaces or 'false'})"

    @property
    def deciding_columns(self) -> tuple[str, ...]:
        """The key and version columns needed to evaluate the rule."""
        return (*self.keys, self.version) if self.version else self.keys

    def incoming(self, batch: DataFrame) -> DataFrame:
        """Return the batch with one row per key, as the other methods expect, deduplicating if needed."""
        return (
            keep_max_per_key(batch, self.keys, [self.version])
            if self.several_versions
            else batch
        )

    def verdicts(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        """Flag whether each stored row is ``matched`` and ``replaced`` by an incoming row."""
        incoming_keys = incoming.select(*self.deciding_columns).alias("incoming")
        joined = join_skewed(
            stored.alias("stored"), incoming_keys, F.expr(self.same_key), "left"
        )
        matched = F.isnotnull(f"incoming.{self.keys[0]}")
        replaced = matched & F.expr(self.replaces or "false").eqNullSafe(True)
        return joined.select(
            "stored.*", matched.alias("matched"), replaced.alias("replaced")
        )

    def updated(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return all stored rows, with outdated ones replaced by their incoming rows.

        One side of each join is projected to the key and version columns, so it is often small enough
        to broadcast when the full rows would not be.
        """
        unchanged = _join_stored_incoming(
            stored, incoming.select(*self.deciding_columns), self.outdates, "left_anti"
        )
        replacements = _join_stored_incoming(
            stored.select(*self.deciding_columns), incoming, self.outdates, "inner"
        )
        return unchanged.unionByName(replacements.select("incoming.*"))

    def absent(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return the incoming rows with new keys. Stored keys are deduplicated before the shuffle."""
        stored_keys = stored.select(*self.keys).distinct()
        return incoming.alias("incoming").join(
            stored_keys.alias("stored"), F.expr(self.same_key), "left_anti"
        )

    def merged(self, stored: DataFrame, batch: DataFrame) -> DataFrame:
        """Return the full table with the batch's updates and inserts applied."""
        incoming = self.incoming(batch)
        return self.updated(stored, incoming).unionByName(self.absent(stored, incoming))


def _join_stored_incoming(
    stored: DataFrame, incoming: DataFrame, condition: str, how: str
) -> DataFrame:
    return join_skewed(
        stored.alias("stored"), incoming.alias("incoming"), F.expr(condition), how
    )


def insert_absent(key: str) -> MergeRule:
    """Insert rows with new keys and never update stored rows."""
    return MergeRule((key,))


def append_versions(key: str, version: str) -> MergeRule:
    """Add every version that is not stored, older ones too. A null version is one version."""
    return MergeRule((key, version))


def upsert(key: str) -> MergeRule:
    """Insert new keys and overwrite matching rows, even if the stored row is newer."""
    return MergeRule((key,), "true")


def upsert_if_newer_non_null(key: str, version: str) -> MergeRule:
    """Like ``newest_wins``, except that a row with a null version never replaces a stored row."""
    return MergeRule(
        (key,),
        f"incoming.{version} IS NOT NULL AND ({newest_wins(key, version).replaces})",
        version,
    )


def newest_wins(key: str, version: str, *, several_versions: bool = False) -> MergeRule:
    """Replace a stored row only if its version is null or strictly earlier than the latest incoming one."""
    is_outdated = f"stored.{version} IS NULL OR stored.{version} < incoming.{version}"
    return MergeRule((key,), is_outdated, version, several_versions)
