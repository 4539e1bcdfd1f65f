"""Helpers for adding result columns to DataFrames with arbitrary existing column names."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.functions.evaluation import prevent_filter_pushdown
from locuslake.functions.sqltext import column
from locuslake.operators.joins import lookup
from locuslake.operators.names import unique_column_name


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def row_key(key: str, text: str) -> Column:
    """Build a non-null (id, text hash) key to distinguish documents with null or duplicate ids."""
    return F.struct(
        column(key).alias("id"), F.xxhash64(text_or_empty(text)).alias("content")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def bind_column(rows: DataFrame, value: Column) -> tuple[DataFrame, Column]:
    """Evaluate ``value`` once per row. Returns the extended DataFrame and the new column."""
    name = unique_column_name(rows, "value")
    return rows.select("*", prevent_filter_pushdown(**{name: value})), F.col(name)


def lookup_as_struct(
    rows: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    join: Callable[..., DataFrame] = lookup,
) -> tuple[DataFrame, Column]:
    """Join ``key``, which may be skewed, against the first column of ``lookup_df``.

    Returns the joined DataFrame and a struct of the remaining lookup columns (null if unmatched).
    """
    key_name = unique_column_name(rows, "key")
    struct_name = unique_column_name(rows, "found")
    key_col, *value_cols = lookup_df.columns
    right_df = lookup_df.select(
        F.col(key_col).alias(key_name), F.struct(*value_cols).alias(struct_name)
    )
    joined_df = join(rows.withColumn(key_name, key), right_df, [key_name])
    return joined_df.drop(key_name), F.col(struct_name)


def with_result_columns(
    original: DataFrame, rows: DataFrame, /, **results: Column
) -> DataFrame:
    """Select ``original``'s columns from ``rows``, then ``results``, which override by name."""
    retained_cols = [
        column(name) for name in original.columns if name.lower() not in results
    ]
    return rows.select(
        *retained_cols, *(value.alias(name) for name, value in results.items())
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a result column."""
    name = unique_column_name(rows, "fields")
    struct_df = rows.withColumn(name, struct)
    fields = struct_df.schema[name].dataType.names
    return with_result_columns(
        rows, struct_df, **{field: F.col(name)[field] for field in fields}
    )


def apply_with_passthrough_columns(
    docs: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    input_cols: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Apply a transform that filters rows or modifies ``input_cols``, then restore column order.

    Other columns pass through in a struct, so the transform's output columns cannot overwrite them.
    """
    struct_name = unique_column_name(docs, "extras")
    selected_cols = [name for name in docs.columns if name in input_cols]
    passthrough_cols = [column(name) for name in docs.columns if name not in input_cols]
    result_df = transform(
        docs.select(
            *map(column, selected_cols),
            F.struct(F.lit(0), *passthrough_cols).alias(struct_name),
        )
    )
    output_cols = (
        column(name) if name in input_cols else F.col(struct_name)[name]
        for name in docs.columns
    )
    return result_df.select(*output_cols).toDF(*docs.columns)
