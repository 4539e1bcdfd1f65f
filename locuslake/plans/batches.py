"""Rerunnable batch loads of multiple files, datasets or versions, with per-item reporting."""

import logging
import posixpath
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.datasets import find_dataset, hgmd
from locuslake.datasets.spec import Dataset, Table
from locuslake.errors import LoadFailed, MissingInputError, TableExistsError
from locuslake.operators.counts import count_rows
from locuslake.operators.unions import union_by_name
from locuslake.plans.loading import (
    empty_raw_fields,
    load_dataset,
    open_dataset,
    transform_table,
)
from locuslake.runtime.parallel import map_concurrently
from locuslake.runtime.workspace import table_path
from locuslake.sinks.ledger import Ledger
from locuslake.sinks.parquet import overwrite_partitions, write_if_absent, write_parquet
from locuslake.sources.deliveries import Delivery, ArchiveFiles
from locuslake.sources.headers import SOURCE_COLUMN, header_error
from locuslake.sources.landing import open_delivery
from locuslake.sources.packed import extract_file_path

logger = logging.getLogger(__name__)


def _read_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read only a table's position columns (null if absent), which is enough for counting rows."""
    return spark.read.schema("chromosome string, start bigint").parquet(path)


def _with_literal_columns(df: DataFrame, **labels: object) -> DataFrame:
    return df.select(*(F.lit(value).alias(name) for name, value in labels.items()), "*")


def ingest_files(
    requested: DataFrame, files: DataFrame, table: Table, output: str
) -> DataFrame:
    """Ingest the requested files into one table, skipping missing and corrupt files.

    A file whose header lacks a key column or has duplicate column names is also marked as failed,
    without affecting the other files.

    Args:
        requested: The ``file_path`` of each file or archive to ingest.
        files: The available files, as ``file_path`` and ``file_bytes``.
        table: The table spec used to parse them. Each output row also gets its source ``file_path``.
        output: The folder for the table and for the report, ``<table>_report``.

    Returns:
        The report, with one row per requested file: its ``status`` (``ok``, ``missing`` or
        ``failed``), the ``row_count`` written from it, and the ``reason`` if it wasn't ingested.
    """
    spark = files.sparkSession
    requested = requested.select("file_path").distinct()
    found_files = files.join(requested, "file_path", "left_semi")
    delivery = ArchiveFiles(found_files.hint("rebalance"), [table.files])
    if table.text.header:
        error_reason = header_error(table.text, list(table.key.values())).alias(
            "reason"
        )
        headers = delivery.headers(table.text, table.files)
        header_errors = headers.select(
            extract_file_path(SOURCE_COLUMN).alias("file_path"), error_reason
        )
        delivery.set_aside(header_errors.dropna())
    try:
        fields = delivery.fields(table.text, table.files, list(table.columns))
    except MissingInputError:
        fields = empty_raw_fields(spark, table)
    rows = (
        transform_table(table, fields)
        .withColumn("file_path", extract_file_path(SOURCE_COLUMN))
        .drop(SOURCE_COLUMN)
    )
    written_rows = write_parquet(rows, posixpath.join(output, table.name))

    report_inputs = [
        requested,
        found_files.selectExpr("file_path", "true AS found"),
        *filter(None, [delivery.broken_files()]),
        written_rows.groupBy("file_path").agg(F.count("*").alias("stored_rows")),
    ]
    status_sql = "IF(found, IF(reason IS NULL, 'ok', 'failed'), 'missing')"
    report = (
        union_by_name(report_inputs)
        .groupBy("file_path")
        .agg(*(F.max(name).alias(name) for name in ("found", "reason", "stored_rows")))
        .withColumn("status", F.expr(status_sql))
        .selectExpr(
            "file_path",
            "status",
            "IF(status = 'ok', coalesce(stored_rows, 0), NULL) AS row_count",
            "IF(status = 'missing', 'no such file', reason) AS reason",
        )
    )
    return write_parquet(report, posixpath.join(output, f"{table.name}_report"))


def build_catalog(
    spark: SparkSession,
    names: Sequence[str],
    folder: str,
    output: str,
    opener: Callable[[SparkSession, str, Dataset], Delivery] = open_dataset,
) -> DataFrame:
    """Build the named datasets from an input folder. Rerun to resume an interrupted build.

    A dataset is recorded in the output folder's ledger once all its tables are written. A later run
    skips recorded datasets and overwrites any partial output of the others. ``opener`` locates a
    dataset's delivery and can be overridden for a different input folder layout.

    Returns:
        One row per table, with the run that completed it (``built_in_run``) and its ``row_count``.
    """
    datasets = {name: find_dataset(name) for name in names}
    ledger = Ledger(spark, output)
    entries = ledger.entries()
    run_id = 1 + max((entry.get("run", 0) for entry in entries), default=0)
    run_by_dataset = {
        entry["dataset"]: entry["run"] for entry in entries if "dataset" in entry
    }
    ledger.append(run=run_id, requested=list(datasets))

    for name, dataset in datasets.items():
        if name not in run_by_dataset:
            load_dataset(
                dataset, opener(spark, folder, dataset), output
            ).raise_on_failure()
            ledger.append(run=run_id, dataset=name)
            run_by_dataset[name] = run_id

    return union_by_name(
        _with_literal_columns(
            count_rows(_read_positions(spark, posixpath.join(output, table.name))),
            table_name=table.name,
            built_in_run=run_by_dataset[name],
        )
        for name, dataset in datasets.items()
        for table in dataset.tables
    )


def imported_hgmd_versions(spark: SparkSession, output: str) -> set[str]:
    """Return the versions with all three tables in ``output``. Only these are safe to read."""
    entries = Ledger(spark, output).entries()
    complete_by_version = {
        entry["version"]: entry["whole"] for entry in entries if "version" in entry
    }
    return {
        version for version, is_complete in complete_by_version.items() if is_complete
    }


def import_hgmd_version(
    archives: Delivery,
    version: str,
    output: str,
    ending: str = ".txt",
    again: bool = False,
) -> None:
    """Import one HGMD version alongside any existing versions.

    A fully imported version is skipped unless ``again`` forces a reimport, for example after a
    corrupt archive has been replaced. The version is marked incomplete until the reimport finishes.
    """
    ledger = Ledger(archives.spark, output)
    if again or version not in imported_hgmd_versions(archives.spark, output):
        ledger.append(version=version, whole=False)
        load_dataset(
            hgmd.hgmd_release(version, ending), archives, output
        ).raise_on_failure()
        ledger.append(version=version, whole=True)


def hgmd_release(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    versions: Sequence[str] = hgmd.VERSIONS,
    ending: str = ".txt",
    strict: bool = False,
) -> DataFrame:
    """Import complete HGMD versions and return row counts for each table.

    ``located_rows`` counts rows with a chromosome and a start. An incomplete version is logged,
    skipped and reported with 0 rows. With ``strict``, an incomplete version or a corrupt archive
    fails the job.
    """
    root = table_path(spark, output, hgmd.DELIVERY)
    archives = open_delivery(spark, folder, hgmd.DELIVERY, file_by_file=True)
    for version in versions:
        try:
            import_hgmd_version(archives, version, root, ending)
        except (MissingInputError, LoadFailed) as error:
            logger.error("%s was not imported: %s", version, error)
    imported = imported_hgmd_versions(spark, root)
    if strict and (set(versions) - imported or archives.broken_files() is not None):
        raise LoadFailed("a version is missing or an archive is broken")

    def summarize_table(version: str, table: Table) -> DataFrame:
        if version in imported:
            rows = _read_positions(spark, posixpath.join(root, table.name))
        else:
            rows = transform_table(table, empty_raw_fields(spark, table))
        counts = rows.selectExpr(
            "count(*) AS row_count", "count(chromosome, start) AS located_rows"
        )
        return _with_literal_columns(counts, table_name=table.name, version=version)

    return union_by_name(
        summarize_table(version, table)
        for version in versions
        for table in hgmd.hgmd_release(version).tables
    )


def publish_releases(records: DataFrame, output: str) -> DataFrame:
    """Publish each ``release_date`` as a separate table, without overwriting existing tables.

    Returns:
        One row per release, with its ``status`` (``written`` or ``refused``) and the published
        ``row_count``.
    """
    spark = records.sparkSession

    def publish_release(release_date: date) -> DataFrame:
        path = posixpath.join(output, f"release_{release_date.isoformat()}")
        try:
            write_if_absent(records.filter(F.col("release_date") == release_date), path)
            status = "written"
        except TableExistsError:
            status = "refused"
        return _with_literal_columns(
            count_rows(_read_positions(spark, path)),
            release_date=release_date,
            status=status,
        )

    # Safe to collect: there is only one date per table to publish.
    release_dates = sorted(
        day for (day,) in records.select("release_date").distinct().collect()
    )
    if not release_dates:
        return spark.createDataFrame(
            [], "release_date date, status string, row_count bigint"
        )
    return union_by_name(map_concurrently(spark, publish_release, release_dates))


def reload_chromosomes(
    release: DataFrame, path: str, chromosomes: Sequence[str]
) -> DataFrame:
    """Overwrite the given chromosome partitions with a newer release's rows and return the table.

    Each partition is fully replaced, so withdrawn rows are removed. Partitions with no rows in the
    release are left unchanged.
    """
    return overwrite_partitions(
        release.filter(F.col("chromosome").isin(list(chromosomes))), path
    )
