import json
from datetime import datetime

import pytest

from dialhouse.feeds import analytics, contacts, evaluations
from dialhouse.feeds.contact_columns import JSON_COLUMNS, LEVEL_COLUMNS
from dialhouse.sources.snapshot import read_table
from tests.helpers import (
    RUN_TIME,
    make_contact,
    contact_records,
    final_plan,
    local_time_at,
    collect_single_row,
    rows,
)


@pytest.mark.parametrize(
    "feed", [contacts, evaluations, analytics], ids=lambda feed: feed.TARGET.name
)
def test_target_schemas_match_warehouse(spark, snapshot, feed):
    assert feed.TARGET.schema == read_table(spark, snapshot, feed.TARGET.name).schema


def test_flatten_returns_all_target_columns_for_minimal_source(spark):
    flattened = contacts.flatten(
        spark.sql("SELECT ' c ' AS CONTACTID, 'plain' AS recordings"), run_time=RUN_TIME
    )
    assert flattened.dtypes == list(contacts.TARGET.columns.items())
    non_null = {
        name: value
        for name, value in collect_single_row(flattened).items()
        if value is not None
    }
    loaded_at = datetime(2026, 9, 2, 0, 30)
    assert non_null == {
        "contact_id": "c",
        "etl_loaded_timestamp": loaded_at,
        **dict.fromkeys(JSON_COLUMNS, "null"),
    }


@pytest.mark.parametrize(
    "attributes",
    [
        """'{"CallerName": " Ada ", "callername": "x", "callData": {"cifKey": 7}}'""",
        """to_json(map('CallerName', 'Ada', 'callData', '{"cifKey": "7"}'))""",
        """map('CallerName', 'Ada', 'callData', '{"cifKey": 7}', 'cifKey', ' ')""",
        "named_struct('CallerName', 'Ada', 'callData', named_struct('cifKey', 7))",
    ],
    ids=["object", "string in an object", "map", "struct"],
)
def test_extracts_attributes_from_json_map_or_struct(spark, attributes):
    columns = ["attribute_caller_name", "call_data_cif_key", "attribute_cif_key"]
    assert rows(
        contacts.flatten(spark.sql(f"SELECT {attributes} AS Attributes"), columns)
    ) == [("Ada", "7", None)]


def test_malformed_call_data_does_not_affect_other_attributes(spark):
    records = contact_records(
        spark,
        make_contact(
            "c", attributes=json.dumps({"sendTo": "x", "callData": '{"cifKey": 7'})
        ),
    )
    assert rows(
        contacts.flatten(records, ["attribute_send_to", "call_data_cif_key"])
    ) == [("x", None)]


_LEVELS = "named_struct('level1', named_struct('groupname', ' Top '), 'LEVEL3', named_struct('GroupName', 'Site'))"
_LEVELS_JSON = '{"Level1": {"GroupName": "Top"}, "Level2": {"GroupName": " "}, "Level3": {"GroupName": "Site"}}'


@pytest.mark.parametrize(
    "groups",
    [
        _LEVELS,
        f"array({_LEVELS}, NULL)",
        f"'{_LEVELS_JSON}'",
        f"'[{_LEVELS_JSON}, {{}}]'",
    ],
    ids=["struct", "list", "JSON object", "JSON list"],
)
def test_extracts_hierarchy_levels_from_struct_array_or_json(spark, groups):
    records = spark.sql(f"SELECT named_struct('HierarchyGroups', {groups}) AS agent")
    assert rows(contacts.flatten(records, list(LEVEL_COLUMNS.values()))) == [
        ("Top", None, "Site", None, None)
    ]


def test_serializes_arrays_as_compact_json(spark):
    records = spark.sql(
        "SELECT array(named_struct('Type', ' é ', 'Note', NULL)) AS mediastreams, array_repeat('x', 0) AS recordings,"
        " array(map('Value', 3)) AS `references`"
    )
    flattened = contacts.flatten(
        records, ["media_streams", "recordings", "references_data"]
    )
    assert rows(flattened) == [('[{"Type":" é "}]', "[]", '[{"Value":"3"}]')]


def test_deduplication_ranks_by_timestamp_completeness_file_and_position(spark):
    records = contact_records(
        spark,
        make_contact("time", 9, "older", agent={"ARN": "a"}),
        make_contact(" time ", 10, "wins"),
        make_contact("time", None, "undated"),
        make_contact("completeness", 10, "wins", agent={"ARN": "a"}, source_file="a"),
        make_contact(
            "completeness",
            10,
            "blank agent",
            agent={"ARN": " ", "Username": ""},
            source_file="b",
        ),
        make_contact("file", 10, "wins", source_file="b"),
        make_contact(
            "file",
            10,
            "same instant",
            source_file="a",
            lastupdatetimestamp="2026-09-01T12:00:00+02:00",
        ),
        make_contact("place", None, "first"),
        make_contact("place", None, "wins", lastupdatetimestamp="n/a"),
        make_contact(" ", 10, "no id"),
    )
    expected = [
        (contact_id, "wins") for contact_id in ("completeness", "file", "place", "time")
    ]
    assert rows(contacts.current(records, "queue_name")) == expected
    assert (
        rows(
            contacts.target_rows(records, latest_only=True), "contact_id", "queue_name"
        )
        == expected
    )
    versions = contacts.target_rows(records, latest_only=False).filter(
        "queue_name <> 'wins'"
    )
    assert rows(versions, contacts.UPDATED, "queue_name") == [
        (None, "undated"),
        (local_time_at(9), "older"),
    ]


def test_current_prunes_unused_columns(spark, snapshot):
    records = read_table(spark, snapshot, "contact_records")
    plan = final_plan(
        contacts.current(records, "channel", "agent_interaction_duration")
    )
    read_schema = plan.partition("ReadSchema")[2]
    assert "RoutingProfile" in read_schema
    assert "attributes" not in read_schema and "HierarchyGroups" not in read_schema
    assert plan.count("Exchange") == 1
