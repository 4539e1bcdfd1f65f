"""Joins that keep partitions balanced when the join keys are skewed."""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from locuslake.functions.sizes import estimate_row_bytes
from locuslake.functions.sqltext import quoted
from locuslake.operators.names import unique_column_name
from locuslake.runtime.parallel import num_shuffle_partitions
from locuslake.runtime.workspace import materialize

# Maximum size of a broadcast table, in bytes of uncompressed rows.
MAX_BROADCAST_BYTES = 32 << 20

# A key is hot if it has at least this fraction of the rows, so there are at most 500 hot keys.
HOT_KEY_SHARE = 0.002
HOT_KEY_SAMPLE = 0.01
# Keys with fewer sampled rows than this are too small to matter, regardless of their fraction.
MIN_SAMPLED_ROWS = 20
# Salts are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_TASK = 32

# Approximate maximum number of rows per join key on each side of a many-to-many join.
BLOCK_ROWS = 4_000
# Key counts are estimated from a sample with about this many rows per full block.
SAMPLED_PER_BLOCK = 40

UNHASHABLE_TYPE = re.compile(r"\bmap<|\bvariant\b(?!:)")


def _hot_key_fractions(weights: DataFrame) -> dict[int, float]:
    """Return each hot key's fraction of the total weight, given (key hash, weight) rows."""
    totals = (
        weights.toDF("key_hash", "weight")
        .rollup("key_hash")
        .agg(F.sum("weight").alias("sum"))
    )
    sorted_totals = totals.orderBy(F.desc("sum"))
    counts = dict(sorted_totals.take(1 + math.ceil(1 / HOT_KEY_SHARE)))
    total = counts.pop(None, 0)
    min_count = max(HOT_KEY_SHARE * total, MIN_SAMPLED_ROWS)
    return {key: count / total for key, count in counts.items() if count >= min_count}


def _row_hash(rows: DataFrame) -> str:
    """Build a SQL hash of only the row and its partition ID, so it is stable on task retries."""
    hashable_cols = [
        quoted(name) for name, dtype in rows.dtypes if not UNHASHABLE_TYPE.search(dtype)
    ]
    return f"xxhash64(spark_partition_id(), {', '.join(hashable_cols)})"


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    counts: str | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``rows``.

    Only the hot-key rows of ``table`` are replicated, in proportion to each key's frequency. If
    ``counts`` names a column of ``table`` with the per-key row counts of ``rows``, hot keys are
    detected from it. Otherwise ``rows`` is evaluated an extra time for sampling. The result does
    not depend on which keys are salted.
    """
    types = dict(rows.dtypes)
    typed_keys = ", ".join(f"CAST({quoted(key)} AS {types[key]})" for key in keys)
    key_hash = f"xxhash64({typed_keys})"
    if counts:
        hot_keys = _hot_key_fractions(table.selectExpr(key_hash, quoted(counts)))
    else:
        hot_keys = _hot_key_fractions(
            rows.selectExpr(key_hash, "1").sample(fraction=HOT_KEY_SAMPLE, seed=0)
        )
    if not hot_keys:
        return rows.join(table, list(keys), how)

    num_salts = SALTS_PER_TASK * num_shuffle_partitions(rows.sparkSession)
    entries = ", ".join(
        f"{key}L, {math.ceil(fraction * num_salts)}"
        for key, fraction in hot_keys.items()
    )
    salts_per_key = f"coalesce(map({entries})[{key_hash}], 1)"
    salt_expr = f"pmod({_row_hash(rows)}, {salts_per_key})"
    salt_col = unique_column_name(rows, "salt")
    salted_df = rows.selectExpr("*", f"int({salt_expr}) AS {salt_col}")
    replicated_df = table.selectExpr(
        "*", f"explode(sequence(0, {salts_per_key} - 1)) AS {salt_col}"
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


@dataclass(frozen=True)
class SideTable:
    """A materialized lookup table of known size, for joining to rows with skewed keys.

    Attributes:
        rows: The materialized DataFrame.
        size: Estimated in-memory size in bytes.
    """

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> "SideTable":
        """Materialize ``df`` to shared storage, estimating its size during the write."""
        observation = Observation()
        rows = materialize(
            df.observe(observation, F.sum(estimate_row_bytes(df.schema)).alias("bytes"))
        )
        return cls(rows, observation.get["bytes"] or 0)

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> "SideTable":
        """Apply a filter or projection that doesn't grow the table, reusing the size estimate."""
        return SideTable(transform(self.rows), self.size)

    def join_to(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        counts: str | None = None,
    ) -> DataFrame:
        """Join to ``rows`` with a broadcast join if this table is small, else a salted join."""
        if self.size <= MAX_BROADCAST_BYTES:
            return rows.join(F.broadcast(self.rows), list(keys), how)
        # Force a sort-merge join; Spark would otherwise choose based on the compressed size.
        return salted_join(rows, self.rows.hint("merge"), keys, how, counts)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    counts: str | None = None,
) -> DataFrame:
    """Join ``table`` to ``rows`` with skewed keys; see :class:`SideTable`, :func:`salted_join`."""
    return SideTable.of(table).join_to(rows, keys, how, counts)


def shuffled_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like :func:`lookup`, but never broadcast, for tables that scale with ``rows``."""
    return salted_join(rows, materialize(table).hint("merge"), keys, how)


def in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Prepare a many-to-many inner join by bounding the rows per join key on both sides.

    A hot key's rows are split into blocks of about ``BLOCK_ROWS``, and each pair of left and
    right blocks gets its own join key. Returns both DataFrames and the join columns.
    """
    left_keys = left.select(*keys, F.lit(True).alias("is_left"))
    all_keys = left_keys.union(right.select(*keys, F.lit(False)))
    fraction = min(1.0, SAMPLED_PER_BLOCK / BLOCK_ROWS)
    agg_exprs = (
        F.expr(
            f"greatest(1, ceil(count_if({condition}) / {fraction * BLOCK_ROWS}D)) AS {side}_blocks"
        )
        for side, condition in (("left", "is_left"), ("right", "NOT is_left"))
    )
    block_counts = (
        all_keys.sample(fraction=fraction, seed=0).groupBy(*keys).agg(*agg_exprs)
    )
    hot_keys = SideTable.of(block_counts.filter("left_blocks * right_blocks > 1"))
    if not hot_keys.size:
        return left, right, list(keys)

    def assign_blocks(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return hot_keys.join_to(rows, keys).selectExpr(
            *map(quoted, rows.columns),
            f"pmod({_row_hash(rows)}, coalesce({side}_blocks, 1)) AS {side}_block",
            f"explode(sequence(0, coalesce({other_side}_blocks, 1) - 1)) AS {other_side}_block",
        )

    block_keys = [*keys, "left_block", "right_block"]
    return (
        assign_blocks(left, "left", "right"),
        assign_blocks(right, "right", "left"),
        block_keys,
    )


def blocked_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform an inner join that handles key skew on both sides; see :func:`in_blocks`."""
    left, right, block_keys = in_blocks(left, right, keys)
    # Size estimates ignore rows replicated by blocks and generators, so prevent a broadcast join.
    return left.join(right.hint("merge"), block_keys).drop("left_block", "right_block")
