from pyspark.sql import functions as F

from dialhouse.functions.paths import is_dated, is_side_file, extract_date_partitions
from tests.helpers import apply_column_function


def test_side_file_matching_is_exact_and_case_sensitive(spark):
    matches = [
        "a/redacted/x.json",
        "ivr/x.json",
        "a/2026/08/12/temporary/x.json",
        "a/x.WAV",
        "a/b/_SUCCESS",
        "_SUCCESS",
    ]
    non_matches = [
        "a/REDACTED/x.json",
        "a/ivr-out/x.json",
        "a/redacted_x.json",
        "a/ivr",
        "a/x.Wav",
        "a/x.wav.json",
    ]
    non_matches += ["a/x_SUCCESS", "a/_SUCCESS/x.json", "a/xwav"]
    expected = dict.fromkeys(matches, True) | dict.fromkeys(non_matches, False)
    assert apply_column_function(spark, is_side_file, expected) == expected


def test_additional_folders_can_be_excluded(spark):
    expected = {"a/2024/08/12/x.json": True, "a/2026/08/12/2024.json": False}
    assert (
        apply_column_function(
            spark, lambda path: is_side_file(path, ["2024"]), expected
        )
        == expected
    )


def test_extracts_date_partitions_from_segments_before_filename(spark):
    dated = {
        "a/2026/08/02/x y.json": ["2026", "08", "02"],
        "a/2020/01/01/2026/13/45/x.json": ["2026", "13", "45"],
    }
    undated = [
        "a/2026/8/02/x.json",
        "a/2026/08/02/x.JSON",
        "a/2026/08/02/.json",
        "a/2026/08/02/09/x.json",
    ]
    undated += ["a/2026/08/02/x.json\n", "a/12026/08/02/x.json"]
    expected = dated | dict.fromkeys(undated, [None] * 3)
    assert (
        apply_column_function(
            spark,
            lambda path: F.array(*extract_date_partitions(path).values()),
            expected,
        )
        == expected
    )
    assert apply_column_function(spark, is_dated, expected) == {
        path: path in dated for path in expected
    }
