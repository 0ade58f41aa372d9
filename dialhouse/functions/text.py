"""Clean strings and parse them as numbers and booleans. Trimming removes only spaces (U+0020)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialhouse.functions.logic import as_column

# Accepted boolean strings, matched case-insensitively.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

# Well-formed UTF-8 byte sequences per RFC 3629, with each character representing one byte.
_UTF8_SEQUENCES = (
    r"[\x00-\x7F]",
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
)
_UP_TO_INVALID_BYTE = r"\G((?:" + "|".join(_UTF8_SEQUENCES) + r")*+)[\x80-\xFF]"


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches a regular expression."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only spaces. Return null for null input."""
    return F.trim(text) == ""


def cleaned(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    # Avoid nullif: Spark puts it in a separate projection, which prevents nested column pruning.
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def unless_blank(text: Column | str) -> Column:
    """Return the text unchanged, or null if it is blank."""
    return F.when(F.trim(text) != "", as_column(text))


def whole_number(text: Column | str, sql_type: str = "bigint") -> Column:
    """Parse a signed decimal and truncate it toward zero. Return null for scientific notation or overflow."""
    text = F.trim(text)
    integer_part = F.substring_index(text, ".", 1).try_cast(sql_type)
    return F.when(is_full_match(text, r"[+-]?\d+(\.\d*)?"), integer_part).when(
        is_full_match(text, r"[+-]?\.\d+"), 0
    )


def real_number(text: Column | str) -> Column:
    """Parse a decimal with an optional exponent. Unlike a cast, this returns null for ``NaN``, ``inf`` and ``1d``."""
    text = F.trim(text)
    return F.when(
        is_full_match(text, r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"),
        text.try_cast("double"),
    )


def flag(text: Column | str) -> Column:
    """Parse common boolean strings, returning null for unrecognized values."""
    is_true, is_false = (
        is_full_match(F.trim(text), "(?i)" + "|".join(words))
        for words in (TRUE_WORDS, FALSE_WORDS)
    )
    return F.when(is_true, True).when(is_false, False)


def repaired_utf8(raw_bytes: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte with ``?``.

    ``make_valid_utf8`` would replace several bytes with a single three-byte replacement character, changing
    the byte length that warehouse column limits are based on.
    """
    repaired = F.regexp_replace(
        F.decode(raw_bytes, "ISO-8859-1"), _UP_TO_INVALID_BYTE, "$1?"
    )
    return F.encode(repaired, "ISO-8859-1").cast("string")
