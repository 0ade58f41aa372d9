"""Strict JSON parsing and compact JSON serialization.

Keys must match exactly. When extracted as a string, a JSON string yields its content and any other value
yields compact JSON, with the original number formatting preserved. Input that is not exactly one
well-formed value returns null, never a partial result.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from dialhouse.functions.logic import as_column, evaluate_once
from dialhouse.quoting import identifier

_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_COMPACT_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Assumed never to occur as a key in the input.
_SENTINEL_KEY = "end-5f0c9e71"

_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'

# Spark's parser converts every number except a plain integer to a double. To preserve such numbers, they are
# quoted as strings and delimited by this marker, which is assumed never to occur in the input.
_ESCAPE_MARKER = "5f0c9e71"
_UP_TO_LOSSY_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,\]}])"
)
_END_OF_LOSSY_NUMBER = r"\d(?<=[-+.eE].)\d*+\s*+[,\]}]"
# Prefix of the escaped surrogate pair that Spark writes for an emoji inside an object or array.
_SURROGATE = "\\uD"

# JSON type by the first character of a tagged value (see ``_tag_strings``); anything else is a number.
_TYPE_BY_START = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def to_compact_json(value: Column | str) -> Column:
    """Serialize a struct, array or map to JSON, omitting whitespace and null struct fields."""
    return F.to_json(value, _COMPACT_WRITE_OPTIONS)


def parse_json_strict(
    text: Column | str,
    sql_type: str,
    postprocess: Callable[[Column], Column] = as_column,
) -> Column:
    """Parse JSON as ``sql_type`` and apply ``postprocess``. Return null on malformed input or a schema mismatch.

    On its own, ``from_json`` ignores trailing content and returns partial results for truncated input. Wrapping
    the input in an array makes parsing all-or-nothing, and a trailing sentinel key confirms it was fully consumed.
    """

    def unwrap_if_complete(wrapper: Column) -> Column:
        return F.when(
            F.map_keys(wrapper) == F.lit(["value", _SENTINEL_KEY]),
            postprocess(wrapper["value"]),
        )

    wrapped = F.concat(F.lit('[{"value":'), text, F.lit(f',"{_SENTINEL_KEY}":null}}]'))
    return F.get(
        F.transform(
            F.from_json(
                wrapped, f"array<map<string, {sql_type}>>", _STRICT_PARSE_OPTIONS
            ),
            unwrap_if_complete,
        ),
        0,
    )


def json_fields(text: Column | str, keys: Iterable[str]) -> Column:
    """Extract ``keys`` from a JSON object as a struct of strings, in a single parse that skips all other keys."""
    keys = list(keys)

    def to_struct(values: Column) -> Column:
        return _build_struct({key: values[index] for index, key in enumerate(keys)})

    def needs_unescaping(values: Column) -> Column:
        return values.contains(_ESCAPE_MARKER) | values.contains(_SURROGATE)

    def restore_values(fields: Column) -> Column:
        values = F.array(*(fields[key] for key in keys))
        restored = evaluate_once(F.transform(values, _unescape_value), to_struct)
        return F.when(
            evaluate_once(F.array_join(values, ""), needs_unescaping), restored
        ).otherwise(fields)

    sql_type = "struct<" + ", ".join(f"{identifier(key)}: string" for key in keys) + ">"
    return parse_json_strict(_escape_json(text), sql_type, restore_values)


def json_members(text: Column | str) -> Column:
    """Parse all members of a JSON object into a map of strings."""
    return parse_json_strict(
        _escape_json(text), "map<string, string>", _unescape_map_values
    )


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one well-formed JSON object."""
    return F.isnotnull(parse_json_strict(text, "struct<_: string>"))


def json_at(text: Column | str, *steps: str | int) -> Column:
    """Extract the value at a path of keys and array indices. The caller must ensure the JSON is well formed."""
    if any("'" in step for step in steps if isinstance(step, str)):
        raise ValueError(f"a JSON path cannot name a key with an apostrophe: {steps}")
    path = "".join(
        f"[{step}]" if isinstance(step, int) else f"['{step}']" for step in steps
    )
    return evaluate_once(
        F.get_json_object(_escape_json(text), "$" + path), _unescape_value
    )


def json_value(text: Column | str, key: str, *steps: str | int) -> Column:
    """Extract the value of ``key`` from a JSON object, or a value nested under it if ``steps`` are given."""
    member = json_fields(text, [key])[key]
    return json_at(member, *steps) if steps else member


def json_objects(text: Column | str, struct_type: str) -> Column:
    """Parse a JSON array into structs with string or struct fields. Non-object elements become null."""
    objects = evaluate_once(
        _escape_json(text), lambda document: _parse_object_array(document, struct_type)
    )
    return F.transform(
        objects, lambda item: _unescape_fields(item, StructType.fromDDL(struct_type))
    )


def first_json_object(text: Column | str, struct_type: str) -> Column:
    """Parse a JSON object, or an array's first element, as a struct. Fields that don't match the schema are null."""
    is_array = F.regexp_like(text, F.lit(r"\A\s*\["))
    permissive_result = F.when(is_json_object(text), F.from_json(text, struct_type))
    single_object = F.coalesce(parse_json_strict(text, struct_type), permissive_result)
    return F.when(is_array, F.get(_parse_object_array(text, struct_type), 0)).otherwise(
        single_object
    )


def string_valued_objects(text: Column | str) -> Column:
    """Reserialize a JSON array of objects with all non-null members as strings. Return null for any other shape."""

    def serialize(objects: Column) -> Column:
        return F.when(
            F.forall(objects, F.isnotnull),
            F.to_json(F.transform(objects, _unescape_map_values)),
        )

    return parse_json_strict(
        _escape_json(text), "array<map<string, string>>", serialize
    )


def json_member_types(text: Column | str) -> Column:
    """Return an array of ``(field_name, json_type)`` structs, one per distinct key of a JSON object."""

    def describe_member(name: Column, value: Column) -> Column:
        json_type = F.when(F.isnull(value), "null")
        first_char = F.left(value, F.lit(1))
        for character, type_name in _TYPE_BY_START.items():
            json_type = json_type.when(first_char == character, type_name)
        return F.struct(
            F.substr(name, F.lit(2)).alias("field_name"),
            json_type.otherwise("number").alias("json_type"),
        )

    return evaluate_once(
        parse_json_strict(_tag_strings(text), "map<string, string>"),
        lambda members: F.transform(
            F.array_distinct(F.map_keys(members)),
            lambda name: describe_member(name, members[name]),
        ),
    )


def _build_struct(fields: Mapping[str, Column]) -> Column:
    """Build a struct with ``named_struct``, because Spark drops aliases in a lambda selected alongside a generator."""
    return F.named_struct(
        *(part for name, value in fields.items() for part in (F.lit(name), value))
    )


def _parse_object_array(text: Column | str, struct_type: str) -> Column:
    """Parse an array in one pass, falling back to per-element parsing if any value doesn't match the schema."""
    per_element_result = F.zip_with(
        parse_json_strict(text, "array<string>"),
        F.from_json(_tag_strings(text), "array<string>"),
        lambda item, tagged: F.when(
            tagged.startswith("{"), F.from_json(item, struct_type)
        ),
    )
    return F.coalesce(
        parse_json_strict(text, f"array<{struct_type}>"), per_element_result
    )


def _escape_json(text: Column | str) -> Column:
    """Add escape markers to numbers and literal backslashes so that Spark parses the JSON losslessly.

    Most documents need neither replacement, so each is guarded by a much cheaper check.
    """

    def escape(document: Column) -> Column:
        quoted = F.regexp_replace(
            document, _UP_TO_LOSSY_NUMBER, f'$1"<{_ESCAPE_MARKER}$2\\{_ESCAPE_MARKER}>"'
        )
        numbers_escaped = F.when(
            document.rlike(_END_OF_LOSSY_NUMBER), quoted
        ).otherwise(document)
        backslashes_escaped = F.regexp_replace(
            numbers_escaped, r"\\(?:\\|u005[cC])", f"$0~{_ESCAPE_MARKER}"
        )
        return F.when(document.contains("\\u"), backslashes_escaped).otherwise(
            numbers_escaped
        )

    return evaluate_once(as_column(text), escape)


def _unescape_value(value: Column) -> Column:
    """Restore the original form of a value parsed from ``_escape_json`` output.

    Inside an object or array, Spark writes an emoji as an escaped surrogate pair. These pairs are decoded by
    escaping everything else and reparsing the value as a JSON string.
    """
    escaped = F.regexp_replace(value, r'"|\\(?!uD[89A-F])', r"\\$0")
    reparsed = F.get(
        F.from_json(
            F.concat(F.lit('["'), escaped, F.lit('"]')),
            "array<string>",
            _STRICT_PARSE_OPTIONS,
        ),
        0,
    )
    marker_pattern = f'"?<{_ESCAPE_MARKER}|{_ESCAPE_MARKER}>"?|~{_ESCAPE_MARKER}'
    return (
        F.when(
            value.contains(_SURROGATE), F.regexp_replace(reparsed, marker_pattern, "")
        )
        .when(
            value.contains(_ESCAPE_MARKER), F.regexp_replace(value, marker_pattern, "")
        )
        .otherwise(value)
    )


def _unescape_fields(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return _unescape_value(value)
    fields = {
        field.name: _unescape_fields(value[field.name], field.dataType)
        for field in data_type
    }
    return F.when(value.isNotNull(), _build_struct(fields))


def _unescape_map_values(members: Column) -> Column:
    return F.transform_values(members, lambda _, value: _unescape_value(value))


def _tag_strings(text: Column | str) -> Column:
    """Prefix every JSON string with ``s`` so that a value's type can still be identified after parsing."""
    return F.regexp_replace(text, _STRING_TOKEN, '"s$1"')
