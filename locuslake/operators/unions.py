"""Union DataFrames without deduplicating rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(
    dfs: Mapping[str, DataFrame], source_col: str | None
) -> DataFrame:
    """Apply :func:`union_by_name`, prepending each source's name as ``source_col`` if given."""
    if source_col is None:
        return union_by_name(dfs.values())
    return union_by_name(
        df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def constant_row(spark: SparkSession, *expressions: str) -> DataFrame:
    """Create one row of constants. Union it with weight 0 to keep empty groups in an aggregate."""
    return spark.range(0, 1, 1, 1).selectExpr(*expressions)
