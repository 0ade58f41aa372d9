"""Queries that load a snapshot's feeds into scratch copies of its targets and return the resulting tables."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from dialhouse.feeds import analytics, contacts, evaluations
from dialhouse.operators.ranking import count_non_null
from dialhouse.operators.schema import union_with_labels
from dialhouse.session import scratch_folder
from dialhouse.sources.snapshot import SNAPSHOT_TIME, read_table, read_tables
from dialhouse.validation.acceptance import run_checks, count_findings
from dialhouse.warehouse.queries import create_scratch_target
from dialhouse.warehouse.setup import create_target
from dialhouse.warehouse.table import Table, Warehouse

# Start of the two-day outage whose contacts were never loaded into the table.
OUTAGE_START = datetime(2026, 8, 14, tzinfo=UTC)

# Output columns for a rebuilt contact table: a sample from every section of the record.
REBUILD_COLUMNS = """
    aws_account_id aws_contact_trace_record_format_version contact_id contact_association_id
    initial_contact_id previous_contact_id next_contact_id related_contact_id instance_arn channel
    initiation_method disconnect_reason answering_machine_detection_status agent_connection_attempts
    initiation_timestamp last_update_timestamp agent_arn agent_username agent_routing_profile_name
    campaign_id customer_endpoint_address customer_endpoint_type system_endpoint_address system_endpoint_type
    transferred_to_endpoint_address transferred_to_endpoint_type queue_arn queue_name queue_duration
    contact_lens_enabled contact_lens_language_locale contact_lens_redaction_behavior
    contact_lens_redaction_mask_mode contact_lens_redaction_policy contact_lens_sentiment_behavior
    quality_agent_audio_score attribute_caller_name call_data_queue_name tag_aws_connect_instance_id
    segment_purpose_analytics_reference agent_hierarchy_groups recordings references_data source_file
    etl_loaded_timestamp agent_hierarchy_level_1_group_name agent_hierarchy_level_5_group_name
""".split()

# Output columns for an archive load: those whose source field is missing or different in the legacy schema.
ARCHIVE_COLUMNS = """
    contact_id initial_contact_id channel disconnect_reason agent_connection_attempts initiation_timestamp
    disconnect_timestamp scheduled_timestamp last_update_timestamp agent_arn agent_username
    agent_interaction_duration agent_connected_to_agent_timestamp agent_number_of_holds
    agent_device_platform_name agent_routing_profile_name campaign_id customer_endpoint_address queue_arn
    queue_name queue_duration queue_enqueue_timestamp queue_dequeue_timestamp contact_lens_enabled
    contact_lens_language_locale quality_agent_audio_score quality_customer_audio_score attribute_caller_name
    attribute_is_authenticated attribute_survey_id attribute_account_no attribute_client_group
    call_data_cif_key call_data_source_no call_data_queue_name tag_billing_cost_center tag_billing_department
    tag_billing_division total_pause_count agent_hierarchy_groups media_streams recordings references_data
    source_file etl_loaded_timestamp agent_hierarchy_level_1_group_name agent_hierarchy_level_2_group_name
    agent_hierarchy_level_3_group_name agent_hierarchy_level_4_group_name agent_hierarchy_level_5_group_name
""".split()
