"""Classify and parse landing file paths. Folder names are case-sensitive and match whole path segments."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Non-feed content in a landing folder: working folders, recordings, previous output and job markers.
SIDE_FOLDERS = (
    "pre-processed",
    "processing-failed",
    "redacted",
    "Redacted",
    "ivr",
    "IVR",
    "temporary",
    "Temporary",
    "__HIVE_DEFAULT_PARTITION__",
)
SIDE_EXTENSIONS = (
    ".wav",
    ".WAV",
    ".mp3",
    ".MP3",
    ".flac",
    ".FLAC",
    ".parquet",
    ".PARQUET",
)
SIDE_NAMES = ("_SUCCESS",)

# A date-partitioned path ends in /YYYY/MM/DD/name.json.
DATED_PATH = r"/(\d{4})/(\d{2})/(\d{2})/[^/]+\.json(?![\s\S])"


def _regex_alternation(words: Iterable[str]) -> str:
    return "(?:" + "|".join(map(re.escape, words)) + ")"


def side_file_pattern(more_folders: Iterable[str] = ()) -> str:
    """Build a regex that matches non-feed file paths and any path under ``more_folders``."""
    folders, extensions, names = map(
        _regex_alternation,
        ((*SIDE_FOLDERS, *more_folders), SIDE_EXTENSIONS, SIDE_NAMES),
    )
    return rf"(?s)(?:\A|/)(?:{folders}/|{names}(?!.))|{extensions}(?!.)"


def is_side_file(path: Column | str, more_folders: Iterable[str] = ()) -> Column:
    return F.regexp_like(path, F.lit(side_file_pattern(more_folders)))


def is_dated(path: Column | str) -> Column:
    """Check whether the path has a date partition. The digits need not form a valid date."""
    return F.regexp_like(path, F.lit(DATED_PATH))


def extract_date_partitions(path: Column | str) -> dict[str, Column]:
    """Extract ``year``, ``month`` and ``day`` with leading zeros, or nulls if the path has no date partition."""
    return {
        key: F.nullif(F.regexp_extract(path, DATED_PATH, group), F.lit(""))
        for group, key in enumerate(("year", "month", "day"), start=1)
    }
