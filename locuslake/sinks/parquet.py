"""Parquet writers. Each returns the written table, read back from storage.

Writers only overwrite existing Parquet tables, and raise if the path contains anything else.
"""

import posixpath
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from locuslake.errors import NotATableError, TableExistsError
from locuslake.runtime import filesystem
from locuslake.runtime.parallel import map_concurrently
from locuslake.sources.stored import scan_parquet

# A task that reads one huge compressed shard rolls over to a new output file after this many rows.
MAX_ROWS_PER_FILE = 20_000_000

# Entries that Spark writes to a table's folder: data files, partitions, metadata and staging data.
TABLE_ENTRY_PATTERN = re.compile(
    r"part-.*\.parquet|\w+=.*|_SUCCESS|_temporary|_(common_)?metadata|\.spark-staging-.*|\..*\.crc"
)


def _require_replaceable(spark: SparkSession, path: str) -> None:
    for name in filesystem.list_names(spark, path):
        if not TABLE_ENTRY_PATTERN.fullmatch(name):
            raise NotATableError(
                f"{path} holds {name!r}, which isn't part of a Parquet table"
            )


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return scan_parquet(df.sparkSession, path, schema=df.schema)


def _write_files(df: DataFrame, path: str, rows_per_file: int) -> DataFrame:
    _require_replaceable(df.sparkSession, path)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path, mode="overwrite")
    return _read_back(df, path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` in parallel, overwriting any existing table."""
    return _write_files(df, path, MAX_ROWS_PER_FILE)


def write_single_file(df: DataFrame, path: str) -> DataFrame:
    """Write a single part file with no size limit, overwriting any existing table.

    Rows are computed in parallel but encoded by a single task, so use this for tables that other
    tools download in full.
    """
    return _write_files(df.repartition(1), path, rows_per_file=0)


def _write_partitions(
    df: DataFrame, path: str, by: str, overwrite_mode: str
) -> DataFrame:
    _require_replaceable(df.sparkSession, path)
    writer = df.write.options(
        partitionOverwriteMode=overwrite_mode, maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
    writer.parquet(path, mode="overwrite", partitionBy=by)
    return _read_back(df, path)


def write_partitioned(df: DataFrame, path: str, by: str = "chromosome") -> DataFrame:
    """Write ``df`` partitioned on the ``by`` column, overwriting any existing table in full.

    This doesn't shuffle, since releases are already sorted by position. Pass data that has been
    shuffled through ``cluster_by_locus`` first.
    """
    return _write_partitions(df, path, by, "static")


def overwrite_partitions(df: DataFrame, path: str, by: str = "chromosome") -> DataFrame:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    return _write_partitions(df, path, by, "dynamic")


def _require_absent(spark: SparkSession, path: str) -> None:
    names = filesystem.list_names(spark, path)
    if any(name == "_SUCCESS" or not name.startswith(("_", ".")) for name in names):
        raise TableExistsError(path)


def write_if_absent(df: DataFrame, path: str) -> DataFrame:
    """Write a new table, raising ``TableExistsError`` before reading any rows if one exists.

    The table is staged in a sibling folder and then renamed, so it appears atomically. A folder
    with no data, such as one left by an interrupted write, doesn't count as an existing table.
    """
    spark = df.sparkSession
    _require_absent(spark, path)
    parent, name = posixpath.split(path.rstrip("/"))
    staging_path = posixpath.join(parent, f"_draft-{name}-{uuid.uuid4().hex}")
    df.write.parquet(staging_path)
    _require_absent(spark, path)
    if filesystem.exists(spark, path):
        filesystem.move(spark, path, posixpath.join(staging_path, "_unfinished"))
    filesystem.move(spark, staging_path, path)
    return _read_back(df, path)


def append_idempotent(df: DataFrame, path: str, batch_id: str) -> DataFrame:
    """Append ``df`` to a table unless ``batch_id`` has already been appended.

    The full batch is written to a staging folder that readers ignore, then moved into the table.
    A retry moves any files left by an interrupted run and appends nothing else.
    """
    spark = df.sparkSession
    staging_path = posixpath.join(path, "_incoming", batch_id)
    if not filesystem.exists(spark, posixpath.join(staging_path, "_SUCCESS")):
        write_parquet(df, staging_path)
    for name in filesystem.list_names(spark, staging_path):
        if name.startswith("part-"):
            filesystem.move(
                spark, posixpath.join(staging_path, name), posixpath.join(path, name)
            )
    return _read_back(df, path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], root: str
) -> dict[str, DataFrame]:
    """Write tables concurrently, each to ``<root>/<name>``, overwriting any existing ones."""

    def write_table(name: str) -> DataFrame:
        return write_parquet(tables[name], posixpath.join(root, name))

    return dict(zip(tables, map_concurrently(spark, write_table, tables)))
