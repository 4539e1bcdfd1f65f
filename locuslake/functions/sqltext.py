"""Quoting for SQL expressions.

Operators that touch every column of a wide table build SQL strings: these are passed to Spark in
one call, whereas each ``Column`` method makes a separate JVM round trip.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier. Source headers can contain dots, spaces and brackets."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_array(values: Iterable[str]) -> str:
    """Format ``values`` as a SQL array of string literals."""
    return f"array({', '.join(map(literal, values))})"


def column(value: Column | str) -> Column:
    """Return the column with this exact name, or pass a ``Column`` through unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value
