"""DuckDB reference implementations of the column functions.

Each ``crosscheck`` module defines the expected results of its package's queries as DuckDB SQL over a
snapshot's tables. This SQL is only used by tests, to validate the Spark results.
"""

SIDE_FILE = r"""(
    list_has_any(string_split(source_file, '/')[:-2], ['pre-processed', 'processing-failed', 'redacted',
        'Redacted', 'ivr', 'IVR', 'temporary', 'Temporary', '__HIVE_DEFAULT_PARTITION__'])
    OR regexp_matches(source_file, '\.(wav|WAV|mp3|MP3|flac|FLAC|parquet|PARQUET)$')
    OR string_split(source_file, '/')[-1] = '_SUCCESS')"""

PATH_DAY = ", ".join(
    rf"nullif(regexp_extract(source_file, '/(\d{{4}})/(\d\d)/(\d\d)/[^/]+\.json$', {group}), '') AS {key}"
    for group, key in ((1, "year"), (2, "month"), (3, "day"))
)


def clean(text: str) -> str:
    return f"nullif(trim({text}, ' '), '')"


def null_if_blank(text: str) -> str:
    return f"CASE WHEN trim({text}, ' ') <> '' THEN {text} END"


def _when_matches(text: str, pattern: str, value: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({text}, ' '), '{pattern}') THEN {value} END"
    )


def cast_text(text: str, sql_type: str) -> str:
    """Build SQL that casts text to a string, int, bigint, double, boolean or timestamp with time zone."""
    if sql_type in ("int", "bigint"):
        truncated = (
            f"try_cast(trunc(try_cast({text} AS decimal(38, 12))) AS {sql_type})"
        )
        return _when_matches(text, r"[+-]?(\d+\.?\d*|\.\d+)", truncated)
    if sql_type == "double":
        return _when_matches(
            text,
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
            f"try_cast({text} AS double)",
        )
    if sql_type == "boolean":
        true_case = _when_matches(text, "(?i)true|t|yes|y|1", "true")
        false_case = _when_matches(text, "(?i)false|f|no|n|0", "false")
        return f"coalesce({true_case}, {false_case})"
    return f"timezone('UTC', {utc_time(text)})" if sql_type == "timestamp_ltz" else text


def utc_time(text: str, date_alone: bool = False) -> str:
    """Build SQL that parses a timestamp string into a naive UTC timestamp."""
    time_pattern = (
        r"([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:?\d\d)?)"
        + ("?" if date_alone else "")
    )
    naive_ts = rf"try_cast(regexp_extract(trim({text}, ' '), '^.{{10}}(.{{9}}(\.\d{{1,6}})?)?') AS timestamp)"
    hhmm = rf"coalesce(try_cast(replace(regexp_extract({text}, ':.*([+-][\d:]+) *$', 1), ':', '') AS int), 0)"
    return _when_matches(
        text,
        r"\d{4}-\d\d-\d\d" + time_pattern,
        f"{naive_ts} - to_minutes({hhmm} // 100 * 60 + {hhmm} % 100)",
    )


def valid_json_or_null(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN {text} END"


def json_value(text: str, *steps: str | int) -> str:
    path = "".join(
        f"[{step}]" if isinstance(step, int) else f'."{step}"' for step in steps
    )
    return f"json_extract_string({valid_json_or_null(text)}, '${path}')"


def qualify_top_row(keys: str, order_by: str) -> str:
    """Build a QUALIFY clause that keeps the top row per key, sorted descending with nulls last."""
    order_clause = ", ".join(
        f"{column} DESC NULLS LAST" for column in order_by.split(", ")
    )
    return (
        f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_clause}) = 1"
    )
