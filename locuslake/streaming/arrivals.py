"""Streaming file sources for incoming deliveries, and a runner for ``availableNow`` queries."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from locuslake.runtime import filesystem
from locuslake.sources.deliveries import string_schema
from locuslake.sources.formats import TextFormat
from locuslake.sources.landing import FIELD_TABLES, SCHEMAS

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 1000

# By default, Spark skips files more than a week older than the newest one. Raise the limit because
# copied files often keep their original modification times.
_MAX_FILE_AGE = "36500d"


def _reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def read_landing_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a landing table as a stream, picking up part files as they are added."""
    # Use a glob so the path can also match a single file; a plain path must be a directory.
    path = posixpath.join(folder, f"{{{name}}}.parquet")
    return _reader(spark, files_per_batch).schema(SCHEMAS[name]).parquet(path)


def read_field_stream(
    spark: SparkSession,
    folder: str,
    release: str,
    text_format: TextFormat,
    headers: Sequence[str],
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a release's raw fields from text shards in ``<folder>/<release>``.

    Falls back to the release's landing table if that path doesn't exist. The stream fails if a
    shard's header differs from ``headers``.
    """
    shards_path = posixpath.join(folder, release)
    if filesystem.exists(spark, shards_path):
        reader = _reader(spark, files_per_batch).options(**text_format.csv_options())
        return reader.schema(string_schema(headers)).csv(shards_path)
    layout = FIELD_TABLES[release]
    raw_df = read_landing_stream(spark, folder, layout.table, files_per_batch)
    return layout.provider_fields(raw_df, headers)


def run_available_now(writer: DataStreamWriter, table_path: str) -> None:
    """Process all data that has arrived since the table's last run, then stop the query.

    The checkpoint is stored under ``table_path``, so it is always moved or dropped with the table.
    """
    checkpoint = posixpath.join(table_path, "_checkpoint")
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
