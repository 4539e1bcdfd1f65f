"""Map provider columns to the shared key schema."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.functions.genomic import KEY_TYPES, strip_chr
from locuslake.functions.sqltext import column, quoted
from locuslake.operators.names import rename_columns, require_columns, select_columns
from locuslake.operators.values import cast_column_types
from locuslake.runtime.parallel import underutilizes_cores

# Rows are clustered by windows of 2**22 bases, about 750 of them in a human genome.
LOCUS_WINDOW_BITS = 22


def harmonize_key(
    df: DataFrame, mapping: Mapping[str, str], keep_source: Iterable[str] = ()
) -> DataFrame:
    """Derive key columns from provider columns; ``mapping`` maps each key to its source column.

    Source columns are renamed in place, or copied if listed in ``keep_source``. In both cases the
    keys are cast to their standard types and any ``chr`` prefix is stripped from ``chromosome``.
    """
    require_columns(df, mapping.values())
    retained_cols = set(keep_source)
    copy_exprs = [
        f"{quoted(old)} AS {quoted(new)}"
        for new, old in mapping.items()
        if old in retained_cols
    ]
    renames = {old: new for new, old in mapping.items() if old not in retained_cols}
    keyed_df = rename_columns(
        df.selectExpr("*", *copy_exprs) if copy_exprs else df, renames
    )
    keyed_df = cast_column_types(keyed_df, {name: KEY_TYPES[name] for name in mapping})
    if "chromosome" in mapping:
        keyed_df = keyed_df.withColumn("chromosome", strip_chr("chromosome"))
    return keyed_df


def key_first(df: DataFrame) -> DataFrame:
    """Move the key columns to the front, in canonical order."""
    key_cols = [name for name in KEY_TYPES if name in df.columns]
    return select_columns(
        df, key_cols + [name for name in df.columns if name not in key_cols]
    )


def to_one_based(df: DataFrame, columns: Iterable[str] = ("start",)) -> DataFrame:
    """Add 1 to BED starts to convert half-open intervals to closed. Overflow yields null."""
    return df.withColumns({name: F.try_add(column(name), F.lit(1)) for name in columns})


def cluster_by_locus(df: DataFrame) -> DataFrame:
    """Cluster rows by locus window before a write partitioned by chromosome.

    Each task then writes a few files instead of one per chromosome, large chromosomes are spread
    across many tasks, and adaptive query execution splits any window that is still too large.
    """
    windowed_df = df.withColumn(
        "locus_window", F.shiftright("start", LOCUS_WINDOW_BITS)
    )
    return windowed_df.hint("rebalance", "chromosome", "locus_window").drop(
        "locus_window"
    )


def repartition_if_underutilized(
    rows: DataFrame, scan: DataFrame, by: str = "chromosome"
) -> DataFrame:
    """Repartition by locus across all cores if the source ``scan`` has too few tasks.

    Gzip shards aren't splittable, so a release of 24 shards would leave most of a cluster idle
    during voting and encoding. A scan with enough tasks isn't shuffled. The input partition ID is
    part of the partitioning key, so a dense locus is not collapsed into a single partition.
    """
    if not underutilizes_cores(scan):
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    locus_window = F.shiftright("start", LOCUS_WINDOW_BITS)
    return rows.repartition(num_cores, by, locus_window, F.spark_partition_id())
