"""Load a delivery into Parquet tables according to its dataset spec."""

import logging
import posixpath
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.datasets.spec import Dataset, Layout, Table
from locuslake.errors import (
    LoadFailed,
    MissingInputError,
    SchemaError,
    TableExistsError,
)
from locuslake.functions.paths import base_name, matches_glob
from locuslake.functions.sqltext import quoted
from locuslake.operators.inference import infer_types
from locuslake.operators.keys import harmonize_key, repartition_if_underutilized
from locuslake.operators.unions import union_with_source
from locuslake.operators.values import cast_column_types
from locuslake.runtime import filesystem
from locuslake.runtime.parallel import map_concurrently
from locuslake.runtime.session import limit_codegen_method_size
from locuslake.runtime.workspace import scratch_path
from locuslake.sinks import parquet
from locuslake.sources.deliveries import Delivery
from locuslake.sources.files import open_files
from locuslake.sources.headers import SOURCE_COLUMN
from locuslake.sources.landing import open_delivery
from locuslake.sources.stored import list_partitions, scan_parquet
from locuslake.sources.tables import cast_fields

logger = logging.getLogger(__name__)

# Folder alongside the output tables that holds each dataset's broken-file report.
BROKEN_FILES_FOLDER = "broken_files"


@dataclass(frozen=True)
class LoadOptions:
    """User-configurable options for a single load.

    Attributes:
        single_file: Whether to write each unpartitioned table as one file or in parallel.
            Defaults to the layout in the dataset spec.
        chromosomes: Load only these chromosomes and overwrite only their partitions. The filter
            applies per row, so a misplaced record in a shard can't overwrite another partition.
        replace_all: Allow a load without ``chromosomes`` to drop existing chromosome partitions
            that are missing from the delivery.
        types: Column types, keyed by provider header, that extend or override the declared ones.
        infer_types: Infer the types of undeclared columns. If false, they remain strings, which
            saves a pass over the release.
        strict: Raise ``LoadFailed`` at the end if any file was broken or any table is missing.
    """

    single_file: bool | None = None
    chromosomes: Sequence[str] | None = None
    replace_all: bool = False
    types: Mapping[str, str] = field(default_factory=dict)
    infer_types: bool = True
    strict: bool = False


DEFAULT_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class LoadResult:
    """The outcome of a load.

    Attributes:
        tables: Each of the dataset's tables, read back from storage. Failed tables are empty.
        failures: The error message for each table that wasn't written.
        broken_files: ``file_path`` and ``reason`` of packed files that were skipped, if any.
    """

    tables: Mapping[str, DataFrame]
    failures: Mapping[str, str]
    broken_files: DataFrame | None

    def rows(self, tag: str | None = None) -> DataFrame:
        """Union all tables by column name; ``tag`` adds a column with the source table name."""
        return union_with_source(self.tables, tag)

    def raise_on_failure(self) -> None:
        """Raise ``LoadFailed`` if any table wasn't written."""
        if self.failures:
            raise LoadFailed(
                "; ".join(f"{name}: {reason}" for name, reason in self.failures.items())
            )


def transform_table(
    table: Table,
    fields: DataFrame,
    options: LoadOptions = DEFAULT_OPTIONS,
    scan: DataFrame | None = None,
) -> DataFrame:
    """Cast a batch or stream of raw fields, derive the key and apply the table's transform steps.

    ``SOURCE_COLUMN`` is preserved. If the source ``scan`` is given and has too few tasks, the rows
    are repartitioned before the steps run.
    """
    rows = cast_fields(
        fields, table.text, {**table.columns, **options.types}, options.infer_types
    )
    if table.key:
        rows = harmonize_key(rows, table.key, table.keep_source)
    if table.parsed_key:
        rows = table.parsed_key(rows)
    if scan is not None:
        rows = repartition_if_underutilized(rows, scan)
    for step in table.steps:
        rows = step(rows)
    return rows


def empty_raw_fields(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the raw schema of a table that has no input."""
    null_columns = (
        f"string(NULL) AS {quoted(name)}" for name in [*table.columns, SOURCE_COLUMN]
    )
    return spark.range(0).selectExpr(*null_columns)


def _fields(table: Table, delivery: Delivery) -> DataFrame:
    return delivery.fields(table.text, table.files, list(table.columns))


def _cast_to_stored_schema(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Cast reloaded rows to the schema of the existing partitions."""
    expected = dict(stored.dtypes)
    actual = dict(rows.dtypes)
    if expected.keys() != actual.keys():
        raise SchemaError(
            f"reload and stored table differ in {sorted(expected.keys() ^ actual)}"
        )
    mismatched = [name for name in actual if actual[name] != expected[name]]
    if not mismatched:
        return rows
    as_text = cast_column_types(rows, dict.fromkeys(mismatched, "string"))
    return cast_column_types(
        as_text, {}, inferred=infer_types(as_text, mismatched, fixed=expected)
    )


def _read_and_transform(
    table: Table, delivery: Delivery, options: LoadOptions
) -> DataFrame:
    fields = _fields(table, delivery)
    if options.infer_types and {*fields.columns} - {
        *table.columns,
        *options.types,
        SOURCE_COLUMN,
    }:
        shared_fields = delivery.shared_fields(table.text, table.files, fields)
        if shared_fields is not None:
            return transform_table(table, shared_fields, options).drop(SOURCE_COLUMN)
    scan = delivery.scan() if table.layout is Layout.BY_CHROMOSOME else None
    return transform_table(table, fields, options, scan).drop(SOURCE_COLUMN)


def _prepare_table(
    table: Table, delivery: Delivery, path: str, options: LoadOptions
) -> DataFrame:
    spark = delivery.spark
    is_reload = any(
        name.startswith("chromosome=") for name in filesystem.list_names(spark, path)
    )
    if options.chromosomes is None:
        rows = _read_and_transform(table, delivery, options)
        if is_reload and not options.replace_all:
            if (
                missing := list_partitions(spark, path)
                .subtract(rows.select("chromosome"))
                .first()
            ):
                raise TableExistsError(
                    f"the delivery lacks chromosome {missing.chromosome} of {path}; name the "
                    "chromosomes to reload, or ask to replace all"
                )
        return rows
    if table.layout is not Layout.BY_CHROMOSOME:
        raise SchemaError(f"{table.name} isn't stored by chromosome; load all of it")

    options = replace(options, infer_types=options.infer_types and not is_reload)
    rows = _read_and_transform(table, delivery, options).filter(
        F.col("chromosome").isin(*options.chromosomes)
    )
    return (
        _cast_to_stored_schema(rows, scan_parquet(spark, path)) if is_reload else rows
    )


def _write_table(
    table: Table, rows: DataFrame, path: str, options: LoadOptions
) -> DataFrame:
    if table.layout is Layout.BY_CHROMOSOME:
        if options.chromosomes is None:
            return parquet.write_partitioned(rows, path)
        return parquet.overwrite_partitions(rows, path)
    if (
        options.single_file
        or options.single_file is None
        and table.layout is Layout.SINGLE_FILE
    ):
        return parquet.write_single_file(rows, path)
    return parquet.write_parquet(rows, path)


def report_broken_files(delivery: Delivery, output: str, name: str) -> DataFrame | None:
    """Write a delivery's broken-file report alongside its tables, or clear a stale report."""
    spark = delivery.spark
    broken_files = delivery.broken_files()
    path = posixpath.join(output, BROKEN_FILES_FOLDER, name)
    if broken_files is not None:
        logger.warning("broken files were set aside; they are listed in %s", path)
        return parquet.write_parquet(broken_files, path)
    if filesystem.exists(spark, path):
        parquet.write_parquet(
            spark.createDataFrame([], "file_path string, reason string"), path
        )
    return None


def _validate_files(dataset: Dataset, delivery: Delivery) -> None:
    if dataset.is_all_or_nothing and len(dataset.tables) > 1:
        if (
            row := delivery.incomplete_volumes(dataset.members)
            .orderBy("volume")
            .first()
        ):
            raise MissingInputError(f"{row.volume} has no {', '.join(row.missing)}")
    if dataset.names_decide:
        match_count = sum(
            matches_glob(base_name(SOURCE_COLUMN), glob).cast("int")
            for glob in dataset.members
        )
        if row := delivery.file_paths().filter(match_count != 1).first():
            raise SchemaError(
                f"the name of {row[0]} must match exactly one of {dataset.members}"
            )


def load_dataset(
    dataset: Dataset,
    delivery: Delivery,
    output: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> LoadResult:
    """Write each of a dataset's tables to ``<output>/<table name>``, overwriting existing data.

    Files and headers are validated for all tables before any table is written. Raises
    ``MissingInputError`` if the files are intact but none belongs to the dataset. An empty or
    entirely broken delivery writes no tables and returns no rows.
    """
    spark = delivery.spark
    paths = {table.name: posixpath.join(output, table.name) for table in dataset.tables}
    failures: dict[str, str] = {}

    def map_tables(func: Callable[[Table], DataFrame]) -> dict[str, DataFrame]:
        def try_process_table(table: Table) -> DataFrame:
            if table.name not in failures:
                try:
                    return func(table)
                except (MissingInputError, *dataset.tolerated) as error:
                    if dataset.is_all_or_nothing and not delivery.is_empty():
                        raise
                    logger.error("%s was not written: %s", table.name, error)
                    failures[table.name] = str(error)
            return transform_table(table, empty_raw_fields(spark, table)).drop(
                SOURCE_COLUMN
            )

        return dict(
            zip(paths, map_concurrently(spark, try_process_table, dataset.tables))
        )

    broken_files = report_broken_files(delivery, output, dataset.name)
    _validate_files(dataset, delivery)
    with limit_codegen_method_size(spark):
        prepared = map_tables(
            lambda table: _prepare_table(table, delivery, paths[table.name], options)
        )
        stored = map_tables(
            lambda table: _write_table(
                table, prepared[table.name], paths[table.name], options
            )
        )
    if len(failures) == len(paths) and broken_files is None and not delivery.is_empty():
        raise MissingInputError("; ".join(sorted(failures.values())))
    result = LoadResult(stored, failures, broken_files)
    if options.strict:
        result.raise_on_failure()
        if broken_files is not None:
            raise LoadFailed(f"{broken_files.count()} broken files were left out")
    return result


def open_dataset(spark: SparkSession, folder: str, dataset: Dataset) -> Delivery:
    """Open a dataset's delivery from an input folder."""
    return open_delivery(
        spark, folder, dataset.delivery, dataset.file_by_file, dataset.members
    )


def load_files(
    spark: SparkSession,
    dataset: Dataset,
    path: str,
    output: str,
    options: LoadOptions = DEFAULT_OPTIONS,
    streamed: bool = False,
) -> LoadResult:
    """Load a dataset from a file, archive, folder or glob; see ``sources.files.open_files``."""
    by_file = dataset.file_by_file and not any(
        table.text.multiline for table in dataset.tables
    )
    delivery = open_files(spark, path, by_file, dataset.members, streamed)
    return load_dataset(dataset, delivery, output, options)


def load_release(
    spark: SparkSession,
    folder: str,
    dataset: Dataset,
    output: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> LoadResult:
    """Load a dataset from an input folder; ``output`` defaults to scratch storage."""
    output = output or scratch_path(spark, dataset.delivery)
    return load_dataset(dataset, open_dataset(spark, folder, dataset), output, options)


def read_release(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    """Read and transform a single-table dataset from an input folder without writing it."""
    (table,) = dataset.tables
    return transform_table(table, read_raw_fields(spark, folder, dataset)).drop(
        SOURCE_COLUMN
    )


def read_raw_fields(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    """Read a single-table dataset as raw string columns named after the provider's headers."""
    (table,) = dataset.tables
    return _fields(table, open_dataset(spark, folder, dataset))
