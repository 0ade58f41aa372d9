"""Warehouse setup and maintenance jobs, run on scratch copies of a snapshot's tables."""

from pyspark.sql import DataFrame, SparkSession

from dialhouse.feeds import contacts
from dialhouse.feeds.contact_columns import JSON_COLUMNS, LEVEL_COLUMNS
from dialhouse.sources.snapshot import read_table
from dialhouse.warehouse.layout import TableLayout
from dialhouse.warehouse.maintenance import repair_contacts
from dialhouse.warehouse.setup import (
    TARGETS,
    create_tables,
    create_target,
    describe_tables,
)
from dialhouse.warehouse.table import Table, Warehouse

# Covers every data type, plus the text columns most likely to break CSV parsing.
HANDOVER_COLUMNS = (
    *"""
    contact_id disconnect_reason agent_connection_attempts initiation_timestamp disconnect_timestamp
    last_update_timestamp agent_arn agent_username agent_routing_profile_name customer_endpoint_address
    queue_arn queue_name queue_duration contact_lens_enabled quality_agent_audio_score
    quality_customer_audio_score attribute_caller_name attribute_account_no attribute_all_linked_accounts
    attribute_chosen_account_object attribute_contact_flow_name attribute_send_to call_data_queue_name
    tag_billing_department
    """.split(),
    *JSON_COLUMNS,
    "source_file",
    "etl_loaded_timestamp",
    *LEVEL_COLUMNS.values(),
)


def create_scratch_target(
    spark: SparkSession, sf_dir: str, layout: TableLayout
) -> Table:
    """Create a scratch target table populated from the snapshot, along with its staging table."""
    return create_target(
        Warehouse.scratch(spark), layout, read_table(spark, sf_dir, layout.name)
    )


def warehouse_create_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the three target tables and their staging tables, and return column metadata for all six."""
    initial_dfs = {name: read_table(spark, sf_dir, name) for name in TARGETS}
    return describe_tables(*create_tables(Warehouse.scratch(spark), initial_dfs))


def target_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the contact table after converting blank strings to nulls and deduplicating contacts."""
    target = create_scratch_target(spark, sf_dir, contacts.TARGET)
    repair_contacts(target)
    return target.read().select(*contacts.SUMMARY_COLUMNS)
