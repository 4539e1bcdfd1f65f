"""Input formats for a release, exposed to loaders through a common interface."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from locuslake.errors import LocusLakeError, MissingInputError, SchemaError
from locuslake.functions.paths import base_name, decode_uri, matches_glob
from locuslake.functions.sqltext import quoted
from locuslake.operators.joins import SideTable, lookup
from locuslake.runtime.parallel import underutilizes_cores
from locuslake.runtime.workspace import materialize
from locuslake.sources.formats import TextFormat
from locuslake.sources.headers import (
    SOURCE_COLUMN,
    parse_fields_by_header,
    parse_fields_by_position,
    header_metadata_columns,
    summarize_headers,
)
from locuslake.sources.packed import extract_file_path, unpack_lines

# Up to this line count, parallel parsing isn't worth the cost of a shuffle.
SMALL_FILE_LINE_THRESHOLD = 20_000
# Repartition in blocks of 2**8 consecutive lines to keep neighbouring positions together.
RUN_BITS = 8


def string_schema(names: Sequence[str]) -> StructType:
    """Build a schema of string columns with exactly the given names."""
    return StructType([StructField(name, StringType()) for name in names])


def _missing_input_error(files: str) -> MissingInputError:
    return MissingInputError(f"the delivery has no readable file named {files}")


class Delivery(ABC):
    """Base class for reading the files of one release."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def fields(
        self, fmt: TextFormat, files: str = "*", names: Sequence[str] = ()
    ) -> DataFrame:
        """Parse the files whose base name matches the glob ``files`` into one row per record.

        Returns the raw provider columns plus ``SOURCE_COLUMN``. ``names`` supplies the column names
        for a headerless format. Raises ``MissingInputError`` if no file matches.
        """

    def shared_fields(
        self, fmt: TextFormat, files: str, fields_df: DataFrame
    ) -> DataFrame | None:
        """Return the :meth:`fields` rows parsed on all cores, or None if that isn't worthwhile."""
        return None

    def is_empty(self) -> bool:
        """Return whether the delivery contains no files."""
        return self.file_paths().isEmpty()

    @abstractmethod
    def scan(self) -> DataFrame:
        """Return the underlying scan, which determines read parallelism."""

    @abstractmethod
    def file_paths(self) -> DataFrame:
        """Return ``SOURCE_COLUMN`` for every readable file and archive member, not deduplicated."""

    def incomplete_volumes(self, expected_globs: Sequence[str]) -> DataFrame:
        """Return each partially delivered ``volume`` (folder or archive) and its ``missing`` files."""
        archive = extract_file_path(SOURCE_COLUMN)
        folder = F.regexp_replace(SOURCE_COLUMN, "/[^/]*$", "")
        volume = F.when(archive != F.col(SOURCE_COLUMN), archive).otherwise(folder)
        missing = (
            F.when(~F.bool_or(matches_glob("name", glob)), glob)
            for glob in expected_globs
        )
        return (
            self.file_paths()
            .distinct()
            .withColumn("name", base_name(SOURCE_COLUMN))
            .groupBy(volume.alias("volume"))
            .agg(F.array_compact(F.array(*missing)).alias("missing"))
            .filter(F.size("missing").between(1, len(expected_globs) - 1))
        )

    def broken_files(self) -> DataFrame | None:
        """Return ``file_path`` and ``reason`` for quarantined files, or None if there are none."""
        return None

    @staticmethod
    def _require_any(df: DataFrame, files: str) -> DataFrame:
        if df.isEmpty():
            raise _missing_input_error(files)
        return df


class TextFiles(Delivery):
    """Plain or gzip files with a common header, streamed through Spark's CSV reader.

    Plain files of any size are split across tasks, and filters are pushed down to the parser.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark)
        self._path = path

    def fields(
        self, fmt: TextFormat, files: str = "*", names: Sequence[str] = ()
    ) -> DataFrame:
        self._require_any(
            self._reader(files).load(self._path, format="binaryFile"), files
        )
        reader = self._reader(files).options(**fmt.csv_options())
        df = reader.csv(self._path, schema=None if fmt.header else string_schema(names))
        if fmt.all_quoted and df.columns[-1].endswith("\r"):
            # The header is unquoted, so retry with automatic line ending detection.
            return self.fields(replace(fmt, all_quoted=False), files, names)
        if fmt.multiline:
            values = F.array(*map(quoted, df.columns))
            df = df.filter(F.exists(values, lambda value: value.rlike(r"^\z|\S")))
        return df.withColumn(SOURCE_COLUMN, decode_uri(F.col("_metadata.file_path")))

    def shared_fields(
        self, fmt: TextFormat, files: str, fields_df: DataFrame
    ) -> DataFrame | None:
        """Decompress a few large shards once, then repartition, materialize and parse the lines."""
        if fmt.multiline or not underutilizes_cores(self.scan()):
            return None
        schema = fields_df.drop(SOURCE_COLUMN).schema
        position = F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id().alias("row")
        )
        source = decode_uri(F.col("_metadata.file_path")).alias(SOURCE_COLUMN)
        num_partitions = self.spark.sparkContext.defaultParallelism
        lines = materialize(
            self._reader(files)
            .text(self._path)
            .filter(fmt.is_significant("value"))
            .select(source, position.alias("place"), "value")
            .repartition(num_partitions, F.shiftright("place.row", RUN_BITS))
        )
        options = {name: str(value) for name, value in fmt.csv_options().items()}
        record = F.from_csv("value", schema.toDDL(), options)
        if fmt.header:
            # Collecting one header per file is safe: there are fewer files than cores.
            first_lines = lines.groupBy(SOURCE_COLUMN).agg(
                F.min(F.struct("place", "value")).alias("line")
            )
            headers = first_lines.selectExpr("line.place.row", "line.value AS header")
            row_ids, header_names = zip(
                *headers.select("row", fmt.header_names("header")).collect()
            )
            if len(set(map(tuple, header_names))) > 1:
                raise SchemaError(f"the files at {self._path} differ in their headers")
            lines = lines.filter(~F.col("place.row").isin(*row_ids))
        return lines.select(F.inline(F.array(record)), SOURCE_COLUMN)

    def scan(self) -> DataFrame:
        return self._reader("*").text(self._path)

    def file_paths(self) -> DataFrame:
        return (
            self._reader("*")
            .load(self._path, format="binaryFile")
            .select("path")
            .toDF(SOURCE_COLUMN)
        )

    def _reader(self, files: str) -> DataFrameReader:
        return self.spark.read.options(recursiveFileLookup=True, pathGlobFilter=files)


class WholeFiles(Delivery):
    """Plain text files, one per row of ``file_path`` and ``file_bytes``.

    Suited to many small files: each is parsed using its own header, in one scan without a join.
    """

    def __init__(self, files: DataFrame) -> None:
        super().__init__(files.sparkSession)
        self._files = files

    def fields(
        self, fmt: TextFormat, files: str = "*", names: Sequence[str] = ()
    ) -> DataFrame:
        if not fmt.header:
            records = self._lines(fmt, files).selectExpr(
                SOURCE_COLUMN, "explode(lines) AS line"
            )
            return parse_fields_by_position(
                self._require_any(records, files), fmt, names
            )
        summary = summarize_headers(self.headers(fmt, files), fmt)
        if not summary.names:
            raise _missing_input_error(files)
        records = self.records(fmt, header_metadata_columns(fmt, summary), files)
        if summary.longest_file > SMALL_FILE_LINE_THRESHOLD or (
            summary.lines > SMALL_FILE_LINE_THRESHOLD
            and underutilizes_cores(self.scan())
        ):
            records = records.hint("rebalance")
        return parse_fields_by_header(records, fmt, summary)

    def scan(self) -> DataFrame:
        return self._files

    def file_paths(self) -> DataFrame:
        return self._files.select("file_path").toDF(SOURCE_COLUMN)

    def headers(self, fmt: TextFormat, files: str = "*") -> DataFrame:
        """Return the ``header``, ``header_no`` and ``line_count`` of each file."""
        return self._lines(fmt, files).selectExpr(
            SOURCE_COLUMN,
            "get(lines, 0) AS header",
            "1 AS header_no",
            "size(lines) AS line_count",
        )

    def records(
        self, fmt: TextFormat, metadata_cols: Sequence[Column], files: str = "*"
    ) -> DataFrame:
        """Return each record's ``line`` with its file's header metadata. Supports streaming."""
        return (
            self._lines(fmt, files)
            .selectExpr(SOURCE_COLUMN, "get(lines, 0) AS header", "lines")
            .select(SOURCE_COLUMN, *metadata_cols, "lines")
            .selectExpr(
                "* EXCEPT (lines)", "explode(slice(lines, 2, size(lines))) AS line"
            )
        )

    def _lines(self, fmt: TextFormat, files: str) -> DataFrame:
        return self._files.filter(matches_glob(base_name("file_path"), files)).select(
            F.col("file_path").alias(SOURCE_COLUMN),
            fmt.significant_lines("file_bytes").alias("lines"),
        )


class NumberedLines(Delivery):
    """Files stored as one row per line: ``file_path``, an increasing ``line_no`` and ``line_text``.

    If all files have the same header on the same line, their records are never shuffled.
    """

    def __init__(self, lines: DataFrame) -> None:
        super().__init__(lines.sparkSession)
        self._lines = lines.selectExpr(
            f"file_path AS {SOURCE_COLUMN}", "line_no", "line_text AS line"
        )

    def fields(
        self, fmt: TextFormat, files: str = "*", names: Sequence[str] = ()
    ) -> DataFrame:
        lines = self._significant(fmt, files)
        if not fmt.header:
            return parse_fields_by_position(self._require_any(lines, files), fmt, names)

        headers = self.headers(fmt, files)
        summary = summarize_headers(headers, fmt)
        if not summary.names:
            raise _missing_input_error(files)
        if summary.uniform and summary.line_no is not None and not fmt.verbatim:
            records = lines.filter(f"line_no > {summary.line_no}")
        else:
            metadata_df = headers.select(
                SOURCE_COLUMN, "header_no", *header_metadata_columns(fmt, summary)
            )
            records = lookup(lines, metadata_df, [SOURCE_COLUMN], "inner").filter(
                "line_no > header_no"
            )
        return parse_fields_by_header(records, fmt, summary)

    def headers(self, fmt: TextFormat, files: str = "*") -> DataFrame:
        """Return the ``header``, ``header_no`` and ``line_count`` of each file."""
        by_file = self._significant(fmt, files).groupBy(SOURCE_COLUMN)
        return by_file.agg(
            F.expr("min_by(line, line_no) AS header"),
            F.expr("min(line_no) AS header_no"),
            F.expr("count(*) AS line_count"),
        )

    def _significant(self, fmt: TextFormat, files: str) -> DataFrame:
        if fmt.multiline:
            raise LocusLakeError(
                "records that span lines must be read from plain or gzip files"
            )
        file_filter = matches_glob(base_name(SOURCE_COLUMN), files)
        return self._lines.filter(file_filter & fmt.is_significant("line"))

    def scan(self) -> DataFrame:
        return self._lines

    def file_paths(self) -> DataFrame:
        return self._lines.select(SOURCE_COLUMN)


class ArchiveFiles(NumberedLines):
    """Archives and compressed files, one per row of ``file_path`` and ``file_bytes``.

    The requested ``members`` are extracted once into a staging table. Every table in the release is
    then parsed from it, so parallelism scales with data size rather than the number of archives.
    """

    def __init__(self, files: DataFrame, members: Sequence[str] = ("*",)) -> None:
        self._files, observation = files, Observation()
        unpacked_df = unpack_lines(files, members).observe(
            observation, F.count("damage").alias("broken")
        )
        self._unpacked = materialize(unpacked_df)
        self._intact, self._broken = self._unpacked, None
        super().__init__(self._member_lines())
        if observation.get["broken"]:
            corrupt_df = self._unpacked.filter("damage IS NOT NULL")
            self.set_aside(corrupt_df.selectExpr("file_path", "damage AS reason"))

    def set_aside(self, errors_df: DataFrame) -> None:
        """Quarantine each ``file_path`` with its ``reason``, excluding all its lines from reads."""
        quarantined = SideTable.of(errors_df)
        self._broken = (
            quarantined.rows
            if self._broken is None
            else self._broken.union(quarantined.rows)
        )
        self._intact = quarantined.join_to(self._intact, ["file_path"], "left_anti")
        super().__init__(self._member_lines())

    def is_empty(self) -> bool:
        return self._files.isEmpty()

    def scan(self) -> DataFrame:
        return self._unpacked

    def broken_files(self) -> DataFrame | None:
        return self._broken

    def _member_lines(self) -> DataFrame:
        return self._intact.selectExpr(
            "member_path AS file_path", "line_no", "line_text"
        )
