"""Quoting helpers for embedding identifiers and paths in Spark SQL strings."""

from collections.abc import Collection


def identifier(name: str) -> str:
    """Quote a column, field or table name so that dots, colons and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str) -> str:
    """Quote a string literal, also escaping Spark's ``${variable}`` substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def is_one_of(expression: str, values: Collection[str]) -> str:
    """Build a SQL ``IN`` predicate. Unlike ``Column.isin``, it needs one JVM call for any number of values."""
    return f"{expression} IN ({', '.join(map(literal, values))})" if values else "false"
