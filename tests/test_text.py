import random

import pytest

from dialhouse.functions.text import (
    cleaned,
    flag,
    is_blank,
    real_number,
    repaired_utf8,
    unless_blank,
    whole_number,
)
from dialhouse.session import session_settings
from tests.helpers import apply_column_function


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_cleaned_trims_only_spaces(spark):
    expected = {
        " a b ": "a b",
        "": None,
        "   ": None,
        None: None,
        "\t": "\t",
        " \u00a0x\n": "\u00a0x\n",
    }
    assert apply_column_function(spark, cleaned, expected) == expected


def test_blank_strings_are_detected_and_converted_to_null(spark):
    assert apply_column_function(spark, is_blank, ["", " ", "\t", None]) == {
        "": True,
        " ": True,
        "\t": False,
        None: None,
    }
    assert apply_column_function(spark, unless_blank, [" a ", " ", None]) == {
        " a ": " a ",
        " ": None,
        None: None,
    }


def test_integer_parsing_truncates_toward_zero(any_mode):
    valid = {
        "7": 7,
        " +7 ": 7,
        "1.9": 1,
        "-1.9": -1,
        "-.5": 0,
        "3.": 3,
        "007": 7,
        str(2**63 - 1) + ".9": 2**63 - 1,
    }
    invalid = dict.fromkeys(
        [
            "1e2",
            str(2**63),
            "",
            ".",
            "-",
            "1.2.3",
            "1 2",
            "\t1",
            "1\n",
            "٣",
            "0x1",
            None,
        ]
    )
    assert (
        apply_column_function(any_mode, whole_number, valid | invalid)
        == valid | invalid
    )


def test_integer_parsing_returns_null_on_overflow(any_mode):
    expected = {str(2**31 - 1): 2**31 - 1, str(2**31): None}
    assert (
        apply_column_function(
            any_mode, lambda text: whole_number(text, "int"), expected
        )
        == expected
    )


def test_float_parsing_rejects_java_specific_literals(any_mode):
    valid = {"86.5": 86.5, " -1e2 ": -100.0, ".5": 0.5, "5.": 5.0, "1E-2": 0.01}
    invalid = dict.fromkeys(
        ["NaN", "inf", "Infinity", "1d", "1f", "0x1p3", "1,5", "e5", "", None]
    )
    assert (
        apply_column_function(any_mode, real_number, valid | invalid) == valid | invalid
    )


def test_boolean_parsing(any_mode):
    expected = {
        **dict.fromkeys(["true", "T", " Yes ", "y", "1"], True),
        **dict.fromkeys(["FALSE", "f", "no", "N", "0"], False),
        **dict.fromkeys(["on", "2", "yes please", "\ttrue", "", None]),
    }
    assert apply_column_function(any_mode, flag, expected) == expected


def test_utf8_repair_matches_python_decoder(spark):
    # Synthetic byte sequences that are deliberately invalid UTF-8.
    malformed = [
        b"\x80",
        b"\xff",
        b"\xc3",
        b"\xe2\x82",
        b"\xc0\xaf",
        b"\xe0\x9f\xbf",
        b"\xed\xa0\x80",
    ]
    out_of_range = b"\xf4\x90\x80\x80"
    fragments = [
        *malformed,
        out_of_range,
        b"$1\\",
        *map(str.encode, "a?\n\0é€\ufffd\U0001f600"),
    ]
    rng = random.Random(1)
    lines = [b"".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(500)]
    lines.append("é".encode() * 200_000 + b"\xff")
    surrogate_replacements = dict.fromkeys(range(0xDC80, 0xDD00), "?")
    expected = {
        line: line.decode(errors="surrogateescape").translate(surrogate_replacements)
        for line in lines
    }
    assert apply_column_function(spark, repaired_utf8, lines, "binary") == expected
