"""Source-to-target mapping for the 137 columns of the flattened contact table, in column order.

To load a new field, add a line here and add the column to the warehouse tables.
"""

import re
from typing import NamedTuple


class ContactColumn(NamedTuple):
    """A flattened column definition. ``kind`` determines how the value is extracted from ``source``.

    text, time, bigint, double, boolean: a scalar at a dotted field path.
    json: an array or struct at a dotted field path, serialised as a JSON string.
    key: a value in one of the ``DOCUMENT_KEYS`` documents, given as (document, key, *nested path).
    level: a group name at a dotted path relative to ``HIERARCHY_PATH``.
    references: a JSON array of objects, read from the first listed column present in the source.
    run_time: the load timestamp, which has no source field.
    """

    name: str
    kind: str
    source: str | tuple[str | int, ...]

    @property
    def sql_type(self) -> str:
        if self.kind in ("time", "run_time"):
            return "timestamp_ntz"
        return self.kind if self.kind in ("bigint", "double", "boolean") else "string"


def to_snake_case(name: str) -> str:
    """Convert to snake case: ``statusFICA`` to ``status_fica``, ``connect:instanceId`` to ``connect_instance_id``."""
    return re.sub(r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])|:", "_", name).lower()


# The keys that contact flows are known to set in a contact's attributes.
ATTRIBUTE_KEYS = tuple("""
    AnalyticsProvider CallerCifKey CallerIdNumber CallerIdType CallerName CallerPhoneNumber ContactFlowId
    ContextManagerSessionId CustomerNumber IsAnalyticsEnabled IsAuthenticated IsChatAnalyticsEnabled
    IsIdentified IsScreenRecordingEnabled IsSpeechAnalyticsEnabled IsSurveyEnabled SurveyId accountNo
    allLinkedAccounts chosenAccountObject cifKey clientGroup contactFlowName customerId evalReturnCode
    fromTelephoneBanking homeLanguageCode idNumber pinType registrationStatus sbuSegment sendTo statusFICA
    FicComplete
    """.split())

# The attribute containing the telephony system's nested JSON object, and that object's keys.
CALL_DATA_ATTRIBUTE = "callData"
CALL_DATA_KEYS = tuple("""
    defaultANI cifKey idNumber connectionStatus sourceNo destinationNo queueName connectionId contextId
    isIdentified isAuthenticated
    """.split())

# The resource tags used for billing and routing.
TAG_KEYS = (
    "BillingCostCenter",
    "BillingDepartment",
    "BillingDivision",
    "SpeechAnalytics",
    "aws:connect:instanceId",
    "aws:connect:systemEndpoint",
)

# Keys to extract from each JSON document in a record.
DOCUMENT_KEYS = {
    "attributes": (*ATTRIBUTE_KEYS, CALL_DATA_ATTRIBUTE),
    "call_data": CALL_DATA_KEYS,
    "tags": TAG_KEYS,
    "segmentattributes": ("connect:Subtype", "connect:Purpose"),
}

# Column name for each agent hierarchy level; level 1 is the top.
LEVEL_COLUMNS = {
    level: f"agent_hierarchy_level_{level}_group_name" for level in range(1, 6)
}
HIERARCHY_PATH = "Agent.HierarchyGroups"

_ANALYTICS_CONFIG_PATH = "ContactLens.ConversationalAnalytics.Configuration"


def _build_struct_columns(
    prefix: str, parent_path: str, field_specs: str
) -> list[ContactColumn]:
    """Build a struct's prefixed columns from whitespace-separated ``Field[:kind]`` specs; kind defaults to text."""
    columns = []
    for spec in field_specs.split():
        field, _, kind = spec.partition(":")
        name = prefix + to_snake_case(field).removeprefix(prefix)
        columns.append(
            ContactColumn(name, kind or "text", f"{parent_path}.{field}".lstrip("."))
        )
    return columns


def _keys(prefix: str, document: str, keys: tuple[str, ...]) -> list[ContactColumn]:
    return [
        ContactColumn(prefix + to_snake_case(key), "key", (document, key))
        for key in keys
    ]


def _build_purpose_column(name: str, key: str) -> ContactColumn:
    json_path = ("connect:Purpose", "ValueMap", key, "ValueList", 0, "ValueString")
    return ContactColumn(name, "key", ("segmentattributes", *json_path))


CONTACT_COLUMNS = (
    *_build_struct_columns(
        "",
        "",
        """AWSAccountId AWSContactTraceRecordFormatVersion ContactId ContactAssociationId InitialContactId
        PreviousContactId NextContactId RelatedContactId InstanceARN Channel InitiationMethod
        DisconnectReason AnsweringMachineDetectionStatus AgentConnectionAttempts:bigint
        InitiationTimestamp:time ConnectedToSystemTimestamp:time DisconnectTimestamp:time
        ScheduledTimestamp:time TransferCompletedTimestamp:time LastUpdateTimestamp:time""",
    ),
    *_build_struct_columns(
        "agent_",
        "Agent",
        """ARN ActiveRegion Username AfterContactWorkDuration:bigint AfterContactWorkStartTimestamp:time
        AfterContactWorkEndTimestamp:time AgentInitiatedHoldDuration:bigint AgentInteractionDuration:bigint
        ConnectedToAgentTimestamp:time CustomerHoldDuration:bigint LongestHoldDuration:bigint
        NumberOfHolds:bigint VoiceEnhancementMode""",
    ),
    *_build_struct_columns(
        "agent_device_",
        "Agent.DeviceInfo",
        "OperatingSystem PlatformName PlatformVersion",
    ),
    *_build_struct_columns(
        "agent_routing_profile_", "Agent.RoutingProfile", "ARN Name"
    ),
    *_build_struct_columns("campaign_", "Campaign", "CampaignId"),
    *_build_struct_columns("customer_endpoint_", "CustomerEndpoint", "Address Type"),
    *_build_struct_columns("system_endpoint_", "SystemEndpoint", "Address Type"),
    *_build_struct_columns(
        "transferred_to_endpoint_", "TransferredToEndpoint", "Address Type"
    ),
    *_build_struct_columns(
        "queue_",
        "Queue",
        "ARN Name Duration:bigint EnqueueTimestamp:time DequeueTimestamp:time",
    ),
    *_build_struct_columns(
        "recording_", "Recording", "DeletionReason Location Status Type"
    ),
    *_build_struct_columns(
        "contact_lens_", _ANALYTICS_CONFIG_PATH, "Enabled:boolean LanguageLocale"
    ),
    *_build_struct_columns(
        "contact_lens_redaction_",
        f"{_ANALYTICS_CONFIG_PATH}.RedactionConfiguration",
        "Behavior MaskMode Policy",
    ),
    *_build_struct_columns(
        "contact_lens_sentiment_",
        f"{_ANALYTICS_CONFIG_PATH}.SentimentConfiguration",
        "Behavior",
    ),
    ContactColumn(
        "quality_agent_audio_score", "double", "QualityMetrics.Agent.Audio.QualityScore"
    ),
    ContactColumn(
        "quality_customer_audio_score",
        "double",
        "QualityMetrics.Customer.Audio.QualityScore",
    ),
    *_keys("attribute_", "attributes", ATTRIBUTE_KEYS),
    *_keys("call_data_", "call_data", CALL_DATA_KEYS),
    *_keys("tag_", "tags", TAG_KEYS),
    ContactColumn(
        "segment_connect_subtype",
        "key",
        ("segmentattributes", "connect:Subtype", "ValueString"),
    ),
    _build_purpose_column("segment_purpose_analytics_reference", "analytics"),
    _build_purpose_column(
        "segment_purpose_contact_search_reference", "contact-attributes-search"
    ),
    *_build_struct_columns(
        "", "", "LastPausedTimestamp:time LastResumedTimestamp:time"
    ),
    *_build_struct_columns(
        "", "", "TotalPauseCount:bigint TotalPauseDurationInSeconds:bigint"
    ),
    *_build_struct_columns(
        "agent_", "Agent", "HierarchyGroups:json StateTransitions:json"
    ),
    *_build_struct_columns(
        "contact_lens_",
        f"{_ANALYTICS_CONFIG_PATH}.ChannelConfiguration",
        "AnalyticsModes:json",
    ),
    *_build_struct_columns(
        "contact_lens_redaction_",
        f"{_ANALYTICS_CONFIG_PATH}.RedactionConfiguration",
        "Entities:json",
    ),
    *_build_struct_columns(
        "contact_lens_", _ANALYTICS_CONFIG_PATH, "SummaryConfiguration:json"
    ),
    ContactColumn(
        "quality_agent_audio_issues",
        "json",
        "QualityMetrics.Agent.Audio.PotentialQualityIssues",
    ),
    ContactColumn(
        "quality_customer_audio_issues",
        "json",
        "QualityMetrics.Customer.Audio.PotentialQualityIssues",
    ),
    *_build_struct_columns("", "", "MediaStreams:json Recordings:json"),
    ContactColumn("references_data", "references", ("references_json", "References")),
    ContactColumn("source_file", "text", "source_file"),
    ContactColumn("etl_loaded_timestamp", "run_time", ""),
    *(
        ContactColumn(name, "level", f"Level{level}.GroupName")
        for level, name in LEVEL_COLUMNS.items()
    ),
)

JSON_COLUMNS = tuple(
    column.name for column in CONTACT_COLUMNS if column.kind in ("json", "references")
)
KEY_COLUMNS = tuple(column.name for column in CONTACT_COLUMNS if column.kind == "key")
SOURCE_TIME_COLUMNS = tuple(
    column.name for column in CONTACT_COLUMNS if column.kind == "time"
)
