"""Compute exact ranks and medians without shuffling a whole group into one task.

Rows are first aggregated to one count per distinct value. The counts are then range-partitioned
into slices of equal size; a large group spans several slices, each summed independently.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locuslake.operators.joins import SideTable
from locuslake.runtime.workspace import materialize


def cumulative_counts(df: DataFrame, group_col: str, value: str) -> DataFrame:
    """Return cumulative counts per group and distinct value, ignoring nulls in either column.

    ``equal`` counts the group's rows with this value, ``at_most`` counts those less than or equal
    to it, and ``total`` is the group's row count.
    """
    counts = (
        df.dropna(subset=[group_col, value])
        .groupBy(group_col, value)
        .agg(F.count("*").alias("equal"))
    )
    # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
    sliced_df = materialize(
        counts.repartitionByRange(group_col, value).withColumn(
            "slice", F.spark_partition_id()
        )
    )

    group_window = Window.partitionBy(group_col)
    slice_totals = (
        sliced_df.groupBy(group_col, "slice")
        .agg(F.sum("equal").alias("in_slice"))
        .withColumn(
            "through_slice", F.sum("in_slice").over(group_window.orderBy("slice"))
        )
        .withColumn("in_group", F.sum("in_slice").over(group_window))
        .filter("in_group > in_slice")
    )
    # Only a slice's first and last group can span slices: at most two rows per slice to broadcast.
    joined_df = sliced_df.join(F.broadcast(slice_totals), [group_col, "slice"], "left")

    slice_window = Window.partitionBy(group_col, "slice")
    slice_offset = F.expr("coalesce(through_slice - in_slice, 0)")
    return joined_df.select(
        group_col,
        value,
        "equal",
        (slice_offset + F.sum("equal").over(slice_window.orderBy(value))).alias(
            "at_most"
        ),
        F.coalesce("in_group", F.sum("equal").over(slice_window)).alias("total"),
    )


def exact_median(df: DataFrame, group_col: str, value: str) -> DataFrame:
    """Compute each group's exact ``median``, averaging the middle two values for even counts."""
    is_middle_value = "2 * at_most >= total AND 2 * (at_most - equal) <= total"
    middle_values = cumulative_counts(df, group_col, value).filter(is_middle_value)
    return middle_values.groupBy(group_col).agg(F.avg(value).alias("median"))


def with_cume_dist(df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
    """Add the cumulative distribution of each score column, ignoring nulls.

    ``output_cols`` maps score columns to output names. ``df`` is read twice, so materialize it
    first. Ranks are computed on distinct scores and joined back, which avoids sorting ``df``.
    """
    scores = df.unpivot([], list(output_cols), "score_name", "score")
    counts = cumulative_counts(scores, "score_name", "score")
    cume_dist = SideTable.of(
        counts.selectExpr("score_name", "score", "at_most / total AS share")
    )

    def get_score_lookup(name: str) -> SideTable:
        columns = F.col("score").alias(name), F.col("share").alias(output_cols[name])
        matches_name = F.col("score_name") == name
        return cume_dist.narrowed(
            lambda lookup_df: lookup_df.filter(matches_name).select(*columns)
        )

    for name in output_cols:
        df = get_score_lookup(name).join_to(df, [name])
    return df
