"""Avoid evaluating expensive expressions multiple times per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_filter_pushdown(**columns: Column) -> Column:
    """Project columns so that downstream filters reuse their values instead of recomputing them.

    Spark pushes a filter below a projection by inlining the projected expressions at every
    reference. It can't do that with generator output, so this wraps them in a single-row generator.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
