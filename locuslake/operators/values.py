"""Clean and cast multiple columns in a single projection."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.functions.sqltext import column, literal, quoted
from locuslake.functions.values import cast_value


def _string_columns(df: DataFrame, except_: Iterable[str] = ()) -> list[str]:
    excluded = set(except_)
    return [
        name for name, dtype in df.dtypes if dtype == "string" and name not in excluded
    ]


def _replace(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    if not expressions:
        return df
    return df.selectExpr(
        *(
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in df.columns
        )
    )


def nullify_marker(
    df: DataFrame, null_marker: str | None = None, except_: Iterable[str] = ()
) -> DataFrame:
    """Replace empty strings with null, and also ``null_marker`` in columns not in ``except_``."""
    marker_cols = set(_string_columns(df, except_)) if null_marker else set()

    def nullify(name: str) -> str:
        null_values = f"'', {literal(null_marker)}" if name in marker_cols else "''"
        return f"IF({quoted(name)} IN ({null_values}), NULL, {quoted(name)})"

    return _replace(df, {name: nullify(name) for name in _string_columns(df)})


def cast_column_types(
    df: DataFrame,
    types: Mapping[str, str],
    nan_marker: str | None = None,
    inferred: Mapping[str, str] | None = None,
) -> DataFrame:
    """Cast columns to the given types; invalid values become null regardless of ANSI mode.

    ``nan_marker`` is parsed as NaN in floating-point columns. Missing columns are ignored. Columns
    with ``inferred`` types are cast directly, since all their values have already been validated.
    """
    expressions = {}
    for name, dtype in df.dtypes:
        if inferred and inferred.get(name, dtype) != dtype:
            expressions[name] = f"try_cast({quoted(name)} AS {inferred[name]})"
        elif types.get(name, dtype) != dtype:
            string_expr = (
                quoted(name) if dtype == "string" else f"string({quoted(name)})"
            )
            expressions[name] = cast_value(string_expr, types[name], nan_marker)
    return _replace(df, expressions)


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the columns in ``schema``, filling missing columns with nulls."""
    return cast_column_types(df, schema).selectExpr(
        *(
            (
                quoted(name)
                if name in df.columns
                else f"CAST(NULL AS {dtype}) AS {quoted(name)}"
            )
            for name, dtype in schema.items()
        )
    )


def flatten_newlines(df: DataFrame) -> DataFrame:
    """Replace each line feed in string columns with a space."""
    expressions = {
        name: rf"replace({quoted(name)}, '\n', ' ')" for name in _string_columns(df)
    }
    return _replace(df, expressions)


def trim_string_columns(df: DataFrame, except_: Iterable[str] = ()) -> DataFrame:
    """Trim leading and trailing spaces from string columns not in ``except_``."""
    return _replace(
        df, {name: f"trim({quoted(name)})" for name in _string_columns(df, except_)}
    )


def fill_nulls_by_key(
    df: DataFrame, key_col: str, target_col: str, defaults: Mapping[str, object]
) -> DataFrame:
    """Fill nulls in ``target_col`` from a small map keyed by ``key_col``; keep non-null values."""
    lookup_map = F.create_map(
        *(F.lit(part) for entry in defaults.items() for part in entry)
    )
    return df.withColumn(
        target_col, F.coalesce(column(target_col), lookup_map[column(key_col)])
    )
