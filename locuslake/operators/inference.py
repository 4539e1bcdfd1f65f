"""Infer column types from a full scan of a release, without sampling."""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.errors import SchemaError
from locuslake.functions.sqltext import literal_array, quoted
from locuslake.functions.values import infer_narrowest_type, cast_value
from locuslake.operators.unions import constant_row

# Pickle this module by value so executors can run its helper without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?"
_TIMEZONE_PATTERN = "(Z|[+-](0[0-9]|1[0-4]):[0-5][0-9])?"

# Patterns for strings that cast losslessly to each type, narrowest type first. Identifiers such as
# 007, padded numbers and integers that exceed the type's precision remain strings.
LOSSLESS_CAST_PATTERNS = {
    "int": "-?(0|[1-9][0-9]{0,9})",
    "bigint": "-?(0|[1-9][0-9]{0,18})",
    "double": r"-?(0|[1-9][0-9]{0,14})|[+-]?((0|[1-9][0-9]*)\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    "|[+-]?[0-9][eE][+-]?[0-9]+",
    "boolean": "(?i:true|false)",
    "date": _DATE_PATTERN,
    "timestamp": f"{_DATE_PATTERN}([T ]{_TIME_PATTERN}{_TIMEZONE_PATTERN})?",
}
# A column's bitmask has one bit per candidate type, plus one that is set while all values are null.
_ALL_NULL_MASK = (2 << len(LOSSLESS_CAST_PATTERNS)) - 1


def count_values_by_type(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count each string column's values by their narrowest type, in one pass over all columns.

    Returns ``column_name``, ``kind`` (null for missing values) and ``value_count``: at most eight
    rows per column, and at least one even if the table is empty.
    """
    columns_sql = ", ".join(map(quoted, names))
    placeholder_row = constant_row(
        df.sparkSession, f"array_repeat(string(NULL), {len(names)})", "0"
    )
    return (
        df.selectExpr(f"array({columns_sql}) AS cells", "1 AS weight")
        .union(placeholder_row)
        .selectExpr("weight", "posexplode_outer(cells) AS (place, cell)")
        .groupBy("place", F.expr(infer_narrowest_type("cell")).alias("kind"))
        .agg(F.sum("weight").alias("value_count"))
        .selectExpr(
            f"{literal_array(names)}[place] AS column_name", "kind", "value_count"
        )
    )


def profile_numeric_types(df: DataFrame) -> DataFrame:
    """Count missing, integer, real and text values in each string column and infer its type."""
    conditions = {
        "missing_count": "kind IS NULL",
        "integer_count": "kind IN ('int', 'bigint')",
        "real_count": "kind = 'double'",
        "text_count": "kind NOT IN ('int', 'bigint', 'double')",
    }
    inferred_type = """CASE WHEN text_count > 0 OR integer_count + real_count = 0 THEN 'string'
        WHEN real_count > 0 THEN 'double' ELSE 'bigint' END AS inferred_type"""
    sums = (
        F.expr(f"sum(IF({condition}, value_count, 0)) AS {name}")
        for name, condition in conditions.items()
    )
    type_counts = count_values_by_type(df, df.columns).groupBy("column_name").agg(*sums)
    return type_counts.selectExpr("column_name", inferred_type, *conditions)


def find_uncastable_values(
    df: DataFrame, types: Mapping[str, str], nan_marker: str | None = None
) -> DataFrame:
    """Return a row for each ``value`` that can't be cast to its column's ``wanted_type``."""

    def uncastable_value_sql(name: str) -> str:
        cast_sql = cast_value(f"string({quoted(name)})", types[name], nan_marker)
        return f"IF({cast_sql} IS NULL, string({quoted(name)}), NULL)"

    names = [name for name in df.columns if types.get(name, "string") != "string"]
    return (
        df.selectExpr(
            f"posexplode(array({', '.join(map(uncastable_value_sql, names))})) AS (place, value)"
        )
        .filter("value IS NOT NULL")
        .selectExpr(
            f"{literal_array(names)}[place] AS column_name",
            f"{literal_array(types[name] for name in names)}[place] AS wanted_type",
            "value",
        )
    )


def _can_cast(type_name: str, values: pa.Array) -> bool:
    pattern = f"^(?:{LOSSLESS_CAST_PATTERNS[type_name]})$"
    if not pc.all(pc.match_substring_regex(values, pattern)).as_py():
        return False
    try:
        if type_name in ("int", "bigint"):
            values.cast(pa.int32() if type_name == "int" else pa.int64())
        elif type_name in ("date", "timestamp"):
            pc.utf8_slice_codeunits(values, 0, 10).cast(pa.date32())
        return (
            type_name != "double"
            or pc.all(pc.is_finite(values.cast(pa.float64()))).as_py()
        )
    except pa.ArrowInvalid:
        return False


def _infer_candidate_types(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each column's type bitmask for one partition, skipping those known to be strings."""
    masks: dict[int, int] = {}
    for batch in batches:
        for index, values in enumerate(batch["texts"].flatten()):
            mask = masks.setdefault(index, _ALL_NULL_MASK)
            if mask and values.null_count < len(values):
                distinct_values = values.unique()
                candidates = (
                    item
                    for item in enumerate(LOSSLESS_CAST_PATTERNS)
                    if mask >> item[0] & 1
                )
                masks[index] = sum(
                    1 << bit
                    for bit, dtype in candidates
                    if _can_cast(dtype, distinct_values)
                )
    if masks:
        yield pa.record_batch({"place": list(masks), "state": list(masks.values())})


def infer_types(
    df: DataFrame, names: Sequence[str], fixed: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Infer the narrowest lossless type of each given string column; ``string`` if it is all null.

    Tasks run vectorized checks and return one bitmask per column, so wide tables are cheap. Columns
    in ``fixed`` keep the specified type; ``SchemaError`` is raised if a value doesn't fit it.
    """
    struct_df = df.selectExpr(f"struct({', '.join(map(quoted, names))}) AS texts")
    partition_masks = struct_df.mapInArrow(
        _infer_candidate_types, "place long, state long"
    )
    masks = dict(partition_masks.groupBy("place").agg(F.bit_and("state")).collect())

    def resolve_type(index: int, name: str) -> str:
        mask = masks.get(index, _ALL_NULL_MASK)
        candidates = [
            *(
                dtype
                for bit, dtype in enumerate(LOSSLESS_CAST_PATTERNS)
                if mask >> bit & 1
            ),
            "string",
        ]
        if not fixed or name not in fixed:
            return "string" if mask == _ALL_NULL_MASK else candidates[0]
        if fixed[name] not in candidates:
            raise SchemaError(
                f"column {name!r} is stored as {fixed[name]} but needs {candidates[0]}"
            )
        return fixed[name]

    return {name: resolve_type(index, name) for index, name in enumerate(names)}
