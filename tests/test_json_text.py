import json
import random

import pytest
from pyspark.sql import functions as F

from dialhouse.functions.json_text import (
    first_json_object,
    is_json_object,
    json_at,
    json_member_types,
    json_members,
    json_objects,
    json_value,
    string_valued_objects,
)
from tests.helpers import apply_column_function


def test_extracts_values_by_key(spark):
    expected = {
        '{"k": " a\\"\\u00e9 "}': ' a"é ',
        '{"k": 12}': "12",
        '{"k": false}': "false",
        '{"k": {"a": [1, null], "b": "é"}}': '{"a":[1,null],"b":"é"}',
        '\t{"other": {"k": 1}, "k": ""} ': "",
        **dict.fromkeys(
            ['{"k": null}', '{"K": 1}', "{}", '[{"k": 1}]', '"k"', "null", "", None]
        ),
    }
    assert (
        apply_column_function(spark, lambda text: json_value(text, "k"), expected)
        == expected
    )


def test_preserves_number_formatting_and_emoji(spark):
    literals = [
        "12345678.5",
        "12345678901234567.89",
        "1e2",
        "-0",
        "1.50",
        '{"a":[1E+400,-7,"1.0,"],"😀":"\\"😀\\\\"}',
    ]
    expected = {f'{{"n": 0.1, "k": {value} }}': value for value in literals}
    expected['{"k": ["\\ud83d\\ude00", "\\\\uD83D"]}'] = '["😀","\\\\uD83D"]'
    for content in ('{"a": "\\uD83D\\uDE00", "b": 1.50}', "😀\n\\", '"1.5"'):
        expected[json.dumps({"k": content})] = content
    assert (
        apply_column_function(spark, lambda text: json_value(text, "k"), expected)
        == expected
    )
    assert (
        apply_column_function(spark, lambda text: json_members(text)["k"], expected)
        == expected
    )
    assert (
        apply_column_function(spark, lambda text: json_at(text, "k"), expected)
        == expected
    )


def test_malformed_json_returns_null_even_if_key_precedes_error(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        '{"k": 1, "b": ',
        '{"k": 1} x',
        '{"k": 1}{"k": 2}',
        '{"k": 1},',
        '{"k": 1}]',
        "{'k': 1}",
        '{"k": NaN}',
    ]
    malformed += [
        '{"k": 1},null',
        '{"k": 1},null]',
        '{"k": 1,}',
        '{"k": 01}',
        '{"k": 1, "b": "\\x"}',
    ]
    assert apply_column_function(
        spark, lambda text: json_value(text, "k"), malformed
    ) == dict.fromkeys(malformed)


def test_object_detection_matches_python_json_parser(spark):
    # Synthetic JSON, deliberately corrupted by random edits and truncation.
    document = json.dumps(
        {"a": [1, {"b": None}, 'x"y\\'], "c": {"d": -1.5e3}, "_": True}
    )
    rng = random.Random(3)
    positions = [rng.randrange(len(document)) for _ in range(1500)]
    texts = {
        document[:pos] + rng.choice('{}[]",:\\ 0e') + document[pos + rng.randrange(2) :]
        for pos in positions
    }
    texts |= {document[:pos] for pos in range(len(document) + 1)} | {
        document[pos:] for pos in range(len(document))
    }

    def is_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    expected = {text: is_object(text) for text in texts}
    assert apply_column_function(spark, is_json_object, texts) == expected
    assert (
        apply_column_function(spark, lambda text: json_members(text).isNotNull(), texts)
        == expected
    )


def test_nested_paths_support_special_characters_in_keys(spark):
    text = json.dumps({"a:b.c": {"x-y": [{"v": "first"}, {"v": "second"}]}})
    assert apply_column_function(
        spark, lambda value: json_value(value, "a:b.c", "x-y", 0, "v"), [text]
    ) == {text: "first"}


def test_rejects_path_containing_apostrophe():
    with pytest.raises(ValueError, match="apostrophe"):
        json_at("text", "it's")


def test_parses_objects_in_mixed_type_arrays(spark):
    expected = {
        '[{"a": 1}, {}]': [{"a": "1"}, {"a": None}],
        '[7, {"a": 1}, null, "{\\"a\\": 2}", [{"a": 3}], ""]': [
            None,
            {"a": "1"},
            None,
            None,
            None,
            None,
        ],
        "[]": [],
        **dict.fromkeys(['{"a": 1}', '[{"a": 1}', None]),
    }
    assert (
        apply_column_function(
            spark, lambda text: json_objects(text, "struct<a: string>"), expected
        )
        == expected
    )


def test_json_objects_preserves_raw_values(spark):
    values = ["12345678.5", "1.50", "1e2", '{"mood":"😀","amount":0.10}']
    expected = {
        f'[{prefix}{{"answer": {{"value": {value}}}}}]': value
        for value in values
        for prefix in ("", "2.5, ")
    }
    schema = "struct<answer: struct<value: string>>"
    assert (
        apply_column_function(
            spark,
            lambda text: F.element_at(json_objects(text, schema), -1).answer.value,
            expected,
        )
        == expected
    )


def test_parses_single_object_or_first_array_element(spark):
    expected = {
        **dict.fromkeys(
            ['{"a": {"n": "x"}}', ' [{"a": {"n": "x"}}, {"a": {"n": "y"}}]'], "x"
        ),
        **dict.fromkeys(
            ['{"b": 5, "a": {"n": "x"}}', '[{"b": "text", "a": {"n": "x"}}]'], "x"
        ),
        **dict.fromkeys(
            ["[]", "null", '[null, {"a": {"n": "y"}}]', '{"a": {"n": "x"}', None]
        ),
    }
    schema = "struct<a: struct<n: string>, b: struct<n: string>>"
    assert (
        apply_column_function(
            spark, lambda text: first_json_object(text, schema)["a"]["n"], expected
        )
        == expected
    )


def test_converts_values_in_object_arrays_to_strings(spark):
    expected = {
        '[{"n": 3, "o": {"a": 1}, "z": null, "s": "é"}]': '[{"n":"3","o":"{\\"a\\":1}","z":null,"s":"é"}]',
        '[{"n": 12345678.5, "o": {"a": "😀"}}]': '[{"n":"12345678.5","o":"{\\"a\\":\\"😀\\"}"}]',
        "[ ]": "[]",
        **dict.fromkeys(['{"n": 3}', '[{"n": 3}, 4]', "[null]", "[{", "", None]),
    }
    assert apply_column_function(spark, string_valued_objects, expected) == expected


def test_member_types_classify_json_encoded_strings_as_strings(spark):
    text = '{"s": "{}", "e": "", "q": "\\"", "n": -1, "n": 2, "t": true, "f": false, "o": {}, "a": [], "z": null}'
    members = apply_column_function(spark, json_member_types, [text])[text]
    assert [(member["field_name"], member["json_type"]) for member in members] == [
        *(("s", "string"), ("e", "string"), ("q", "string"), ("n", "number")),
        *(
            ("t", "boolean"),
            ("f", "boolean"),
            ("o", "object"),
            ("a", "array"),
            ("z", "null"),
        ),
    ]


def test_json_value_can_be_selected_with_explode(spark):
    documents = spark.sql("""SELECT '{"id": "a"}' AS document, array(1, 2) AS parts""")
    assert documents.select(
        F.explode("parts"), json_value("document", "id")
    ).collect() == [(1, "a"), (2, "a")]
