from dataclasses import replace

import pytest

from dialhouse.feeds import contacts
from dialhouse.feeds.contact_columns import LEVEL_COLUMNS
from dialhouse.warehouse.layout import TableLayout
from dialhouse.warehouse.maintenance import (
    add_hierarchy_columns,
    compact,
    repair_contacts,
)
from dialhouse.warehouse.setup import catalog_columns, create_target
from tests.helpers import make_df, local_time_at, rows

OLD_LAYOUT = TableLayout(
    "contacts", {"contact_id": "string", "agent_hierarchy_groups": "string"}
)


def test_hierarchy_migration_is_idempotent(spark, warehouse):
    groups = '{"Level2": {"GroupName": " Sales "}}'
    existing_rows = [
        ("a", groups),
        ("a", groups),
        ("b", f"[{groups}]"),
        ("c", "null"),
        ("d", groups[:-1]),
    ]
    target = create_target(
        warehouse, OLD_LAYOUT, make_df(spark, OLD_LAYOUT.schema.toDDL(), existing_rows)
    )
    for _ in range(2):
        add_hierarchy_columns(target)
        backfilled_rows = rows(
            spark.table(target.catalog_name), "contact_id", LEVEL_COLUMNS[2]
        )
        assert backfilled_rows == [
            ("a", "Sales"),
            ("a", "Sales"),
            ("b", "Sales"),
            ("c", None),
            ("d", None),
        ]
    added_columns_df = catalog_columns(target.staging).filter("ordinal_position > 2")
    assert rows(added_columns_df, "ordinal_position", "column_name") == list(
        enumerate(LEVEL_COLUMNS.values(), start=3)
    )


def test_migration_fails_on_staging_and_target_schema_mismatch(warehouse):
    target = create_target(warehouse, OLD_LAYOUT)
    target.staging.create(
        replace(OLD_LAYOUT.staging, columns=dict(reversed(OLD_LAYOUT.columns.items())))
    )
    with pytest.raises(ValueError, match="differ after the change"):
        add_hierarchy_columns(target)


def test_repair_cleans_and_deduplicates_contacts(spark, warehouse):
    existing_rows = [
        ("a", local_time_at(9), "older", " "),
        (" a", local_time_at(10), " ", " "),
        ("a ", local_time_at(10), " q\t", " "),
        (" ", None, "no id", " "),
    ]
    target = create_target(warehouse, contacts.TARGET)
    ddl = "contact_id string, last_update_timestamp timestamp_ntz, queue_name string, recordings string"
    target.replace(make_df(spark, ddl, existing_rows))
    assert repair_contacts(target) == 3
    assert repair_contacts(target) == 0
    assert rows(target.read(), "contact_id", "queue_name", "recordings") == [
        ("a", "q\t", " ")
    ]


def test_compaction_merges_small_files_and_skips_large_files(spark, warehouse):
    def make_notes(num_rows: int, num_partitions: int):
        return spark.range(0, num_rows, 1, num_partitions).selectExpr(
            "md5(string(id)) AS note"
        )

    table = create_target(
        warehouse, TableLayout("notes", {"note": "string"}), make_notes(5000, 1)
    )
    (large_folder,) = table.folders
    table.exchange([], make_notes(10, 5))
    rows_before = rows(table.read())
    assert compact(table, small_bytes=50_000) == 5
    assert compact(table, small_bytes=50_000) == 0
    assert len(table.folders) == 2 and large_folder in table.folders
    assert rows(spark.table(table.catalog_name)) == rows_before
