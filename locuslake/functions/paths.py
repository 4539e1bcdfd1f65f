"""Expressions for parsing and matching file paths."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from locuslake.functions.sqltext import column


def base_name(path: Column | str) -> Column:
    """Return the part of the path after the last ``/``."""
    return F.substring_index(column(path), "/", -1)


def decode_uri(uri: Column) -> Column:
    """Percent-decode a file URI reported by Spark, preserving literal ``+`` characters."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def key_from_filename(path: Column | str, pattern: str) -> Column:
    """Extract the first capture group of ``pattern`` from the base name, or ``""`` if no match."""
    return F.regexp_extract(base_name(path), pattern, 1)


def glob_to_regex(glob: str) -> str:
    """Convert a glob (``*``, ``?``, ``{a,b}``) to a regex portable between Python and the JVM."""

    def translate(token: str) -> str:
        if token.startswith("{") and token.endswith("}"):
            return "(?:" + "|".join(map(glob_to_regex, token[1:-1].split(","))) + ")"
        return {"*": ".*", "?": "."}.get(token, re.escape(token))

    return "".join(map(translate, re.split(r"(\{[^{}]*\}|[*?])", glob)))


def matches_glob(value: Column | str, glob: str) -> Column:
    """Check whether the whole value matches a shell-style pattern."""
    if glob == "*":
        return column(value).isNotNull()
    return column(value).rlike(rf"(?s)^{glob_to_regex(glob)}\z")


def has_suffix(path: Column | str, suffixes: Iterable[str]) -> Column:
    """Check whether the path ends with any of the given suffixes."""
    return column(path).rlike(rf"(?:{'|'.join(map(re.escape, suffixes))})\z")
