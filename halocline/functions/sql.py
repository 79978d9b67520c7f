"""Helpers for safely quoting identifiers and escaping literals in SQL expressions."""

import re
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Escape quotes, backslashes and non-printing characters, plus "$" because Spark substitutes ${...} before parsing.
_SPECIAL = re.compile(r"['\\$\x00-\x1f]|[^\S ]")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, allowing any characters."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | datetime | None) -> str:
    """Format a Python value as a SQL literal. Naive datetimes are treated as UTC."""
    match value:
        case None:
            return "NULL"
        case str():
            return "'" + _SPECIAL.sub(lambda m: f"\\u{ord(m[0]):04x}", value) + "'"
        case datetime():
            return f"TIMESTAMP_LTZ '{value.replace(tzinfo=value.tzinfo or UTC).isoformat()}'"
        case float():
            return f"double('{float(value)!r}')"
        case int():
            return str(value)
    raise TypeError(f"Cannot write {value!r} as a SQL literal.")


def literal_list(values: Iterable) -> str:
    """Format values as comma-separated literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def is_one_of(value: str, choices: Iterable) -> str:
    """Build ``value IN (...)``, or ``false`` if ``choices`` is empty, since SQL does not allow an empty IN list."""
    literals = literal_list(choices)
    return f"({value} IN ({literals}))" if literals else "false"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert named expressions to aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
