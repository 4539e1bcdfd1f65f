"""Expressions for parsing delimited multi-value fields."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from locuslake.functions.sqltext import column

# HGMD's mutation classes, in the order in which its per-gene files list them.
MUTATION_CLASSES = ("DM", "DM?", "DP", "DFP", "FP", "R")


def split_list(value: Column | str, separator: str) -> Column:
    """Split on a literal separator, preserving order, whitespace and empty tokens."""
    return F.split(column(value), re.escape(separator))


def first_token(value: Column | str, separator: str) -> Column:
    """Return the text before the first separator, or the whole string if there is no separator."""
    return F.substring_index(column(value), separator, 1)


def parse_class_lists(
    value: Column | str, tags: Sequence[str] = MUTATION_CLASSES
) -> dict[str, Column]:
    """One list per tag from a value such as ``DM[a,b]~DM?[]~DP[c]``.

    The format is positional: a segment that is empty or carries another tag gives ``[""]``, and an
    absent one gives null. The closing bracket may be missing.
    """
    segments = split_list(value, "~")
    return {
        tag: split_list(
            F.regexp_extract(
                F.get(segments, position), rf"^{re.escape(tag)}\[([^\]]*)", 1
            ),
            ",",
        )
        for position, tag in enumerate(tags)
    }
