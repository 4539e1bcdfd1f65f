"""Deduplication and top-N selection per group, with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locuslake.functions.sqltext import quoted


def _ordering_struct(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Column:
    tiebreaker_cols = [name for name in df.columns if name not in (*keys, *order)]
    return F.struct(*map(quoted, [*order, *tiebreaker_cols]))


def _unpacked(
    selected_df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    return selected_df.selectExpr(
        *(
            quoted(name) if name in keys else f"chosen.{quoted(name)}"
            for name in columns
        )
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order`` values.

    Ties are broken by the remaining columns, so the result is independent of input row order.
    """
    latest_df = df.groupBy(*keys).agg(
        F.max(_ordering_struct(df, keys, order)).alias("chosen")
    )
    return _unpacked(latest_df, df.columns, keys)


def first_and_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like :func:`latest_per_key`, but also keep each key's earliest row if it differs."""
    sort_key = _ordering_struct(df, keys, order)
    min_max_df = df.groupBy(*keys).agg(
        F.array(F.min(sort_key), F.max(sort_key)).alias("ends")
    )
    selected_df = min_max_df.withColumn("chosen", F.explode(F.array_distinct("ends")))
    return _unpacked(selected_df, df.columns, keys)


def top_n_per_group(
    df: DataFrame, group_col: str, order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based rank in ``place``.

    Spark pushes the row number limit into each map task, so even a very large group shuffles
    only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
