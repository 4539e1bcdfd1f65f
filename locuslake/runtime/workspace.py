"""Materialization of intermediate results on shared storage, where they survive executor loss."""

import functools
import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from locuslake.runtime import filesystem
from locuslake.runtime.parallel import map_concurrently
from locuslake.runtime.session import default_setting

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, used for intermediate data.

    If none is configured, fall back to a temporary directory in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="locuslake-"))
    return sc.getCheckpointDir()


@functools.cache
def _run_folder(spark: SparkSession, parent: str) -> str:
    return filesystem.make_temporary_folder(spark, parent, "locuslake")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return posixpath.join(
        _run_folder(spark, shared_folder(spark)), f"{prefix}-{uuid.uuid4().hex}"
    )


def table_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return the table's path under ``output``, or a scratch path if ``output`` isn't set."""
    return posixpath.join(output, name) if output else scratch_path(spark, name)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, truncating the lineage.

    Unlike a checkpoint, the table is compressed, can be pruned and gives the optimizer size stats.
    Upstream shuffle files are never read again, so Spark can clean them up immediately.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "step")
    with default_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_all(first_df: DataFrame, *other_dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent DataFrames concurrently."""
    return map_concurrently(first_df.sparkSession, materialize, [first_df, *other_dfs])
