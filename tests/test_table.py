import time
from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from dialhouse.operators.merge import upsert
from dialhouse.session import materialize, session_settings
from dialhouse.warehouse import table as stored_tables
from dialhouse.warehouse.layout import TableLayout
from dialhouse.warehouse.setup import create_target
from dialhouse.warehouse.table import ConcurrentModificationError, Warehouse
from tests.helpers import SimulatedCrash, final_plan, make_df, rows, stop

LAYOUT = TableLayout(
    "notes", {"id": "string", "note": "string"}, required=("id",), indexed=("id",)
)


@pytest.fixture
def notes(spark):
    return lambda *records: make_df(spark, "id string, note string", records).coalesce(
        1
    )


@pytest.fixture
def table(warehouse, notes):
    return create_target(warehouse, LAYOUT, notes(("a", "old")))


def read_visible_rows(table) -> list[tuple]:
    catalog_rows = rows(table.warehouse.spark.table(table.catalog_name))
    assert rows(table.warehouse.table(table.name).read()) == catalog_rows
    return catalog_rows


def test_create_target_preserves_rows_unless_recreate_is_set(warehouse, table):
    checkpoint_dir = table.progress_folder("source")
    assert read_visible_rows(create_target(warehouse, LAYOUT)) == [("a", "old")]
    assert table.progress_folder("source") == checkpoint_dir
    assert (
        read_visible_rows(
            create_target(
                warehouse, replace(LAYOUT, columns={"id": "int"}), recreate=True
            )
        )
        == []
    )
    assert table.progress_folder("source") != checkpoint_dir


def test_reading_missing_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="create the warehouse tables first"):
        warehouse.table("unknown").read()


def test_replace_rejects_null_key(table, notes):
    with pytest.raises(ValueError, match="refuses 1 rows without id"):
        table.replace(notes(("b", "fine"), (None, "bad")))
    assert read_visible_rows(table) == [("a", "old")]


def test_load_rejects_batch_with_unknown_column(table, notes):
    with pytest.raises(ValueError, match="no column for extra"):
        table.load(notes(("a", "new")).withColumn("extra", F.lit(1)), upsert("id"))


def test_partial_write_failure_leaves_table_unchanged(spark, table):
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "string(id) AS id", "IF(id = 3, raise_error('lost'), 'x') AS note"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert read_visible_rows(table) == [("a", "old")]


def test_task_retries_write_each_row_exactly_once(spark, table):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    notes = spark.range(0, 50_000, 1, 2).selectExpr("string(id) AS id", "'x' AS note")
    assert (
        table.replace(notes.mapInArrow(fail_at_end_of_first_attempt, notes.schema))
        == 50_000
    )
    assert read_visible_rows(table) == rows(notes)


def test_written_files_are_not_visible_until_published(table, notes, monkeypatch):
    monkeypatch.setattr(table, "_publish", stop)
    with pytest.raises(SimulatedCrash):
        table.merge(notes(("a", "new"), ("b", "new")), upsert("id"))
    assert table.superseded()
    assert read_visible_rows(table) == [("a", "old")]


def test_opening_table_completes_interrupted_catalog_update(
    spark, table, notes, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(stored_tables, "show_folders", stop)
        table.replace(notes(("a", "new")))
    assert rows(spark.table(table.catalog_name)) == [("a", "old")]
    assert read_visible_rows(table.warehouse.table(table.name)) == [("a", "new")]


def test_reader_has_snapshot_isolation(table, notes):
    snapshot_df = table.read()
    table.replace(notes(("a", "new")))
    assert rows(snapshot_df) == [("a", "old")]


def test_stale_writer_raises_concurrent_modification_error(warehouse, table, notes):
    warehouse.table(table.name).replace(notes(("a", "faster")))
    with pytest.raises(ConcurrentModificationError):
        table.replace(notes(("a", "slower")))
    assert read_visible_rows(table) == [("a", "faster")]


def test_merge_skips_data_files_in_unaffected_partitions(warehouse, notes):
    table = create_target(
        warehouse,
        replace(LAYOUT, partition_by="id"),
        notes(*((key, "old") for key in "abc")),
    )
    folders_before = set(table.folders)
    unaffected_files = Path(table.folder.removeprefix("file:")).glob(
        "rows/*/*p[ac]/part-*"
    )
    original_contents = {file: file.read_bytes() for file in unaffected_files}
    for file in original_contents:
        file.write_text(
            "damage made up for this test, which fails any job that opens the file"
        )
    report = table.merge(notes(("b", "new"), ("d", "new")), upsert("id"))
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert len(original_contents) == len(folders_before & set(table.folders)) == 2
    assert (report.replaced_rows, report.inserted_rows) == (1, 1)
    assert read_visible_rows(table) == [
        ("a", "old"),
        ("b", "new"),
        ("c", "old"),
        ("d", "new"),
    ]


def test_catalog_registers_one_partition_per_folder_regardless_of_file_count(
    spark, table
):
    table.replace(spark.range(0, 12, 1, 12).selectExpr("string(id) AS id"))
    assert [table.usage(folder)[0] for folder in table.folders] == [12]
    assert rows(
        spark.sql(f"SHOW PARTITIONS {table.warehouse.database}.notes_folders")
    ) == [tuple(table.folders)]
    assert spark.catalog.getTable(table.catalog_name).tableType == "VIEW"


def test_drop_scratch_removes_database_from_catalog(spark, table):
    Warehouse.drop_scratch()
    assert not spark.catalog.databaseExists(table.warehouse.database)


def test_load_removes_only_its_own_staging_files(warehouse, table, notes):
    table.load(notes(("a", "dry run")), None)
    previous_staging_folders = table.staging.folders
    reopened_table = warehouse.table(table.name)
    reopened_table.load(notes(("a", "new")), upsert("id"), empty_staging=True)
    assert read_visible_rows(reopened_table.staging) == []
    superseded = reopened_table.staging.superseded()
    assert [
        path.partition("/rows/")[2] for path in superseded if "/rows/" in path
    ] == previous_staging_folders


def test_table_does_not_depend_on_superseded_files(table, notes):
    table.replace(notes(("a", "new")))
    old_index_dir, old_data_dir, old_manifest = (
        Path(path.removeprefix("file:")) for path in table.superseded()
    )
    for file in (
        *old_index_dir.glob("part-*"),
        *old_data_dir.glob("part-*"),
        old_manifest,
    ):
        file.write_text("expired")
    table.warehouse.table(table.name).merge(notes(("b", "new")), upsert("id"))
    assert read_visible_rows(table) == [("a", "new"), ("b", "new")]


def test_added_columns_are_null_in_existing_rows(table):
    for _ in range(2):
        table.add_columns({"note": "string", "level": "int"})
    assert read_visible_rows(table) == [("a", "old", None)]


def test_opening_table_restores_missing_catalog_entries(spark, table):
    spark.sql(f"DROP VIEW {table.catalog_name}")
    spark.sql(f"DROP TABLE {table.warehouse.database}.notes_folders")
    assert read_visible_rows(table.warehouse.table(table.name)) == [("a", "old")]


def test_rejects_catalog_name_owned_by_another_warehouse(spark, table, tmp_path):
    with pytest.raises(ValueError, match="is taken"):
        create_target(Warehouse(spark, str(tmp_path), table.warehouse.database), LAYOUT)


def test_warehouse_path_supports_spaces_and_quotes(spark, notes, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "our team's data"), f"test_{uuid4().hex}"
    )
    table = create_target(warehouse, LAYOUT, notes(("a", "old")))
    table.load(notes(("a", "new")), upsert("id"))
    assert read_visible_rows(table) == [("a", "new")]


@pytest.mark.parametrize("most_keys, is_broadcast", [(2, True), (1, False)])
def test_merge_plans_broadcast_only_within_key_limit(
    spark, table, notes, monkeypatch, most_keys, is_broadcast
):
    plans, exchange = [], table.exchange
    monkeypatch.setattr(stored_tables, "MAX_BROADCAST_KEYS", most_keys, raising=False)
    monkeypatch.setattr(
        table,
        "exchange",
        lambda old, new: plans.append(final_plan(new)) or exchange(old, new),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    ):
        table.merge(materialize(notes(("a", "new"), ("b", "new"))), upsert("id"))
    assert ("Broadcast" in plans[0]) == is_broadcast
    assert read_visible_rows(table) == [("a", "new"), ("b", "new")]


def test_indexing_does_not_slow_down_with_long_path(spark, tmp_path):
    def time_table_creation(folder: Path) -> float:
        warehouse = Warehouse(spark, str(folder), f"paths_{uuid4().hex}")
        start = time.monotonic()
        warehouse.table("notes").create(
            LAYOUT, spark.range(0, 20_000, 1, 1).selectExpr("string(id) AS id")
        )
        return time.monotonic() - start

    baseline_seconds = time_table_creation(tmp_path / "short")
    assert (
        time_table_creation(tmp_path.joinpath(*["long" * 60] * 8))
        < 3 * baseline_seconds + 5
    )
