"""Aggregate the distinct labels (providers, cell lines, states) of each group."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.functions.sqltext import literal, literal_array, quoted

MASK_BITS = 63


@dataclass(frozen=True)
class LabelSet:
    """The distinct values of a string column per group.

    Low-cardinality sets are encoded as bitmasks, which Spark aggregates in its fixed-width hash
    table; ``collect_set`` would fall back to sort-based aggregation. Otherwise arrays are used.

    Attributes:
        name: The name of the label column.
        labels: The sorted distinct labels, or ``None`` if there are too many for a bitmask.
    """

    name: str
    labels: tuple[str, ...] | None

    @classmethod
    def of(cls, df: DataFrame, name: str) -> "LabelSet":
        """Choose the representation based on the column's cardinality."""
        distinct_rows = df.select(name).dropna().distinct().take(MASK_BITS + 1)
        labels = tuple(sorted(label for (label,) in distinct_rows))
        return cls(name, labels if 0 < len(labels) <= MASK_BITS else None)

    def collect(self, where: str = "true") -> Column:
        """Aggregate the labels of rows matching a SQL condition, ignoring nulls."""
        label_col = quoted(self.name)
        if self.labels is None:
            return F.expr(f"sort_array(collect_set(IF({where}, {label_col}, NULL)))")
        cases = (
            f"WHEN {literal(label)} THEN {1 << i}L"
            for i, label in enumerate(self.labels)
        )
        return F.expr(
            f"bit_or(IF({where}, CASE {label_col} {' '.join(cases)} ELSE 0L END, 0L))"
        )

    def members(self, set_col: str) -> Column:
        """Return the aggregated set in ``set_col`` as a sorted array of labels."""
        if self.labels is None:
            return F.col(set_col)
        labels = literal_array(self.labels)
        return F.expr(
            f"filter({labels}, (label, i) -> getbit({quoted(set_col)}, i) = 1)"
        )

    def size(self, set_col: str) -> Column:
        """Return the number of labels in the aggregated set in ``set_col``."""
        return F.size(set_col) if self.labels is None else F.bit_count(set_col)
