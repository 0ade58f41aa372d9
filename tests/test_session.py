"""Test the scratch space, session settings and file operations that the jobs rely on."""

from types import SimpleNamespace

import pytest

from dialhouse.quoting import identifier, literal
from dialhouse.session import (
    SCRATCH_SETTING,
    build_session,
    materialize,
    scratch_folder,
    session_settings,
)
from dialhouse.storage import Storage
from tests.helpers import SimulatedCrash, collect_single_row, stop


def test_materialize_writes_to_scratch_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(SCRATCH_SETTING) in file for file in files)


def test_scratch_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SCRATCH_SETTING):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "any")


def test_build_session_preserves_active_session_settings(spark):
    assert build_session() is spark
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"


def test_session_settings_are_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(SimulatedCrash), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "not.set.before": "x"}
    ):
        stop()
    assert spark.conf.getAll == original_conf


def test_sql_quoting_escapes_special_characters(spark):
    text = "a`b.c 'd' \\n ${spark.master}"
    assert collect_single_row(
        spark.sql(f"SELECT {literal(text)} AS {identifier('a`b.c')}")
    ) == {"a`b.c": text}


def test_write_new_does_not_overwrite_existing_file(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    path = str(tmp_path / "notes/é.txt")
    storage.write_new(path, "first é")
    with pytest.raises(FileExistsError):
        storage.write_new(path, "second")
    assert storage.read_text(path) == "first é"


def test_find_handles_glob_characters_in_paths(spark, tmp_path):
    folder = tmp_path / "a {b,c} [d]"
    folder.mkdir()
    for name in ("x,y.txt", "z}.txt", "other"):
        (folder / name).touch()
    assert Storage(spark, str(folder)).find(str(folder), "*.txt") == [
        "x,y.txt",
        "z}.txt",
    ]
