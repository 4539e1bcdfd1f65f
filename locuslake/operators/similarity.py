"""Exact Jaccard similarity join using prefix filtering.

Items are sorted by ascending frequency. Two sets that must share ``n`` items have their first ``k``
shared items within their first ``size - n + k`` (Wang, Li and Feng, SIGMOD 2012), so very frequent
items sort last and stay out of the prefixes.

With a small vocabulary even rare items occur in many sets, so sets are matched on item triples
instead. Items are hashed into ``m`` groups; among any ``2m + 1`` shared items three fall into one
group, so only triples within a group are needed (Wang et al., SIGMOD 2016). Because ``m`` grows
with a set's size class, the number of triples grows only linearly with set size.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.operators.joins import SideTable, blocked_join, lookup
from locuslake.runtime.workspace import materialize


def _ceil_fraction(size: str, ratio: Fraction) -> str:
    """Build a SQL expression for ``ceil(size * ratio)`` using exact integer arithmetic."""
    return f"int((({size}) * {ratio.numerator}L + {ratio.denominator - 1}) DIV {ratio.denominator})"


def _signatures(
    sets: DataFrame, threshold: Fraction, min_size: int, as_smaller: bool
) -> DataFrame:
    """Hash each set's item triples into join keys, as the smaller or larger set of a pair.

    A pair is matched in the size class of its smaller set. Each class is identified by its minimum
    size, ``base``, and covers the range ``[base, 2 * base)``.
    """
    min_match_size = "size" if as_smaller else _ceil_fraction("size", threshold)
    base_sizes = ", ".join(f"{min_size << exponent}L" for exponent in range(31))
    size_classes = f"filter(array({base_sizes}), base -> base <= size AND {min_match_size} < 2 * base)"

    overlap_ratio = threshold / (1 + threshold)
    num_groups = f"int({_ceil_fraction('2 * base', overlap_ratio)} DIV 3)"
    min_overlap = _ceil_fraction(
        f"size + greatest(base, {min_match_size})", overlap_ratio
    )
    prefix = f"slice(items, 1, size - {min_overlap} + 2 * {num_groups} + 1)"
    return (
        sets.selectExpr("*", f"explode({size_classes}) AS base")
        .selectExpr("set_id", "size", "base", f"explode({prefix}) AS item")
        .groupBy(
            "set_id",
            "size",
            "base",
            F.expr(f"pmod(xxhash64(item), {num_groups}) AS group"),
        )
        .agg(F.collect_list(F.xxhash64("item")).alias("codes"))
        .selectExpr("*", "posexplode(codes) AS (k, third)")
        .selectExpr("*", "posexplode(slice(codes, 1, k)) AS (j, second)")
        .selectExpr("*", "explode(slice(codes, 1, j)) AS first")
        .selectExpr(
            "set_id", "size", "xxhash64(base, first ^ second ^ third) AS signature"
        )
    )


def _candidate_pairs(sets: DataFrame, threshold: Fraction, min_size: int) -> DataFrame:
    """Return pairs of distinct sets that may meet the threshold, with no false negatives."""
    smaller = _signatures(sets, threshold, min_size, True).toDF(
        "set_a", "size_a", "signature"
    )
    larger = _signatures(sets, threshold, min_size, False).toDF(
        "set_b", "size_b", "signature"
    )
    return (
        blocked_join(smaller, larger, ["signature"])
        .filter("size_a < size_b OR size_a = size_b AND set_a < set_b")
        .filter(f"size_a >= {_ceil_fraction('size_b', threshold)}")
        .select("set_a", "set_b")
        .distinct()
    )


def find_similar_sets(
    df: DataFrame, owner_col: str, item_col: str, threshold: Fraction, min_size: int
) -> DataFrame:
    """Find all pairs of owners whose item sets have a Jaccard similarity of at least ``threshold``.

    Returns ``a < b`` (the owners), ``shared`` and ``similarity``. Owners with fewer than
    ``min_size`` distinct non-null items are excluded. Identical sets are deduplicated before the
    search. Each set is stored in one row, so the items must come from a bounded vocabulary.
    """
    if (
        not 0 < threshold <= 1
        or math.ceil(2 * threshold / (1 + threshold) * min_size) < 3
    ):
        raise ValueError(
            "threshold and min_size must make similar sets share three items or more"
        )

    memberships = df.select(
        F.col(owner_col).alias("owner"), F.col(item_col).alias("item")
    ).dropna()
    frequencies = memberships.groupBy("item").agg(F.count("*").alias("frequency"))
    owners = materialize(
        lookup(memberships, frequencies, ["item"], "inner")
        .groupBy("owner")
        .agg(F.expr("sort_array(collect_set(struct(frequency, item))).item AS items"))
        .filter(F.size("items") >= min_size)
    )
    sets = SideTable.of(
        owners.groupBy("items")
        .agg(F.min("owner").alias("set_id"), F.count("*").alias("owners"))
        .withColumn("size", F.size("items"))
    )
    set_ids = sets.narrowed(lambda sets_df: sets_df.select("items", "set_id"))
    set_owners = SideTable.of(
        set_ids.join_to(owners, ["items"], "inner").select("set_id", "owner")
    )

    def enrich_pairs(pairs: DataFrame, table: SideTable, value_col: str) -> DataFrame:
        for side in "ab":
            columns = f"set_id AS set_{side}", f"{value_col} AS {value_col}_{side}"
            aliased_table = SideTable(table.rows.selectExpr(*columns), table.size)
            pairs = aliased_table.join_to(pairs, [f"set_{side}"], "inner")
        return pairs

    verified_pairs = (
        enrich_pairs(_candidate_pairs(sets.rows, threshold, min_size), sets, "items")
        .selectExpr("*", "size(array_intersect(items_a, items_b)) AS shared")
        .selectExpr(
            "set_a", "set_b", "shared", "size(items_a) + size(items_b) AS sizes"
        )
        .filter(
            f"shared * {sum(threshold.as_integer_ratio())}L >= sizes * {threshold.numerator}L"
        )
    )
    self_pairs = sets.rows.filter("owners > 1").selectExpr(
        "set_id", "set_id", "size", "2 * size"
    )
    return (
        enrich_pairs(verified_pairs.union(self_pairs), set_owners, "owner")
        .filter("set_a <> set_b OR owner_a < owner_b")
        .selectExpr(
            "least(owner_a, owner_b) AS a",
            "greatest(owner_a, owner_b) AS b",
            "bigint(shared) AS shared",
            "shared / (sizes - shared) AS similarity",
        )
    )
