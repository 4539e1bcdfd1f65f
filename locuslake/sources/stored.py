"""Readers for stored Parquet tables: unpartitioned, partitioned by chromosome, or merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from locuslake.functions.paths import matches_glob
from locuslake.operators.names import select_columns
from locuslake.sinks.merged import MergedTable


def read_table_schema(spark: SparkSession, path: str) -> StructType:
    """Read a table's schema, typing ``chromosome`` as string even if all its values are numeric."""
    return StructType(
        [
            (
                StructField(field.name, StringType())
                if field.name == "chromosome"
                else field
            )
            for field in spark.read.parquet(path).schema
        ]
    )


def scan_parquet(
    spark: SparkSession,
    path: str,
    chromosomes: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a whole table, one chromosome (``"X"``) or a glob of them (``"2?"``, ``"{X,Y}"``).

    Other chromosomes are skipped by partition pruning. If ``schema`` is given, no files are opened
    during planning and columns are returned in schema order. A merged table is read as of its
    last completed merge.
    """
    if schema is None and (merged_table := MergedTable.at(spark, path)):
        df = merged_table.read()
    else:
        schema = schema or read_table_schema(spark, path)
        df = select_columns(spark.read.schema(schema).parquet(path), schema.names)
    return (
        df
        if chromosomes is None
        else df.filter(matches_glob("chromosome", chromosomes))
    )


def list_partitions(
    spark: SparkSession, path: str, partition_col: str = "chromosome"
) -> DataFrame:
    """List the values of a table's non-empty partitions without reading any data columns."""
    return (
        spark.read.schema(StructType().add(partition_col, StringType()))
        .parquet(path)
        .distinct()
    )
