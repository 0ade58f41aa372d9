"""Contact journey reports: version history, repeat contacts, transfer chains and case groups."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialhouse.feeds import contacts
from dialhouse.feeds.contacts import ID, UPDATED
from dialhouse.operators.graph import connected_components, find_roots
from dialhouse.operators.history import sequence_events
from dialhouse.operators.joins import join_skewed
from dialhouse.session import materialize

LINK_COLUMNS = (
    "initial_contact_id",
    "previous_contact_id",
    "next_contact_id",
    "related_contact_id",
)
TRACKED_COLUMNS = ("agent_username", "queue_name", "recording_status")

# Placeholders that carriers send for a withheld number (matched case-insensitively).
WITHHELD_ADDRESSES = ("anonymous", "private", "restricted", "unavailable", "unknown")


def version_history(
    contact_records: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return each contact's timestamped versions with their version number, validity period and delivery count."""
    versions = (
        contacts.rank_duplicates(contact_records, *tracked_columns)
        .groupBy(ID, F.col(UPDATED).alias("valid_from"))
        .agg(
            F.count("*").alias("copies"),
            F.max_by(F.struct(*tracked_columns), "copy_rank").alias("best"),
        )
    )
    return (
        sequence_events(
            materialize(versions).filter(F.isnotnull("valid_from")), ID, "valid_from"
        )
        .withColumnsRenamed({"place": "version_no", "next_time": "valid_to"})
        .select(ID, "version_no", "valid_from", "valid_to", "copies", "best.*")
    )


def repeat_rates(
    contact_records: DataFrame,
    max_gap: timedelta = timedelta(days=1),
    withheld: Sequence[str] = WITHHELD_ADDRESSES,
) -> DataFrame:
    """Compute, per queue, the share of contacts followed by another from the same caller within ``max_gap``.

    Repeats suggest unresolved cases. Transfers continue an existing contact, so they are excluded entirely.
    Contacts whose caller address is null or in ``withheld`` are counted separately as ``unidentified``.
    """
    caller_col = "customer_endpoint_address"
    start_col = "initiation_timestamp"
    is_identified = ~F.lower(caller_col).isin([address.lower() for address in withheld])
    calls = materialize(
        contacts.current(
            contact_records, caller_col, start_col, "queue_name", "previous_contact_id"
        )
        .filter(F.isnull("previous_contact_id"))
        .select(
            F.when(is_identified, F.col(caller_col)).alias(caller_col),
            start_col,
            "queue_name",
        )
        .dropna(subset=[start_col])
    )
    sequenced_calls = sequence_events(
        calls.select(caller_col, start_col).dropna().distinct(), caller_col, start_col
    )
    return (
        join_skewed(calls, sequenced_calls, [caller_col, start_col], "left")
        .groupBy("queue_name")
        .agg(
            F.count(caller_col).alias("contacts"),
            F.count_if(F.col("next_time") <= F.col(start_col) + max_gap).alias(
                "repeated"
            ),
            F.count_if(F.isnull(caller_col)).alias("unidentified"),
        )
        .withColumn("repeat_rate", F.try_divide("repeated", "contacts"))
    )


def transfer_chains(contact_records: DataFrame) -> DataFrame:
    """Resolve each contact to the root of its transfer chain.

    A chain is ``complete`` if the root has no previous contact, ``cut`` if it references an unknown contact,
    and ``circular`` if the chain leads into a cycle. Only transferred contacts are traversed.
    """
    current = materialize(contacts.current(contact_records, "previous_contact_id"))
    transfers = current.toDF("node", "parent").filter(F.isnotnull("parent"))
    edges = join_skewed(
        transfers, current.select(F.col(ID).alias("parent")), "parent", "left_semi"
    )
    root_status = F.when(F.isnull("previous_contact_id"), "complete").otherwise("cut")
    roots = current.select(F.col(ID).alias("root"), root_status.alias("root_status"))
    chains = join_skewed(find_roots(edges), roots, "root", "left")
    is_root = F.isnull("node")
    return current.join(chains, F.col(ID) == F.col("node"), "left").select(
        ID,
        F.when(is_root, F.col(ID)).otherwise(F.col("root")).alias("root_contact_id"),
        F.when(is_root, 0).otherwise(F.col("hops")).alias("hops"),
        F.when(is_root, root_status)
        .otherwise(F.coalesce("root_status", F.lit("circular")))
        .alias("chain_status"),
    )


def case_groups(contact_records: DataFrame) -> DataFrame:
    """Assign each contact to a case: a connected component of linked contacts, identified by its minimum ID."""
    current = materialize(contacts.current(contact_records, *LINK_COLUMNS))
    linked_ids = F.array_except(F.array(*LINK_COLUMNS), F.array(ID, F.lit(None)))
    candidate_edges = current.select(
        F.col(ID).alias("node"), F.explode(linked_ids).alias("other")
    )
    edges = join_skewed(
        candidate_edges, current.select(F.col(ID).alias("other")), "other", "left_semi"
    )
    non_roots = connected_components(edges).toDF(ID, "group_id")
    groups = non_roots.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    members = join_skewed(non_roots, groups, "group_id").unionByName(
        groups.withColumn(ID, F.col("group_id"))
    )
    return current.join(members, ID, "left").select(
        ID,
        F.coalesce("group_id", ID).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
