"""Read and write web archives in the WACZ layout: ZIPs of stored WARC members and CDXJ indexes.

Reading has two steps. :func:`locate_records` parses ZIP directories and indexes into a filterable
DataFrame of byte ranges. :func:`read_records` distributes those ranges across tasks, so a single
archive is read in parallel without being extracted.

Spark doesn't support range reads, so tasks open archives with pyarrow. They use ``filesystem`` if
provided (e.g. to supply credentials) and otherwise infer it from the path's scheme.
"""

import gzip
import io
import itertools
import json
import posixpath
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.errors import TableExistsError
from locuslake.llm.columns import text_or_empty
from locuslake.llm.tasks import to_arrow_schema, rows_to_batches, batches_to_rows
from locuslake.llm.warc_records import URL_ESCAPES, Record, format_record, parse_records
from locuslake.llm.zip_directory import (
    DEFLATED,
    STORED,
    InvalidArchiveError,
    read_data_offset,
    list_members,
)
from locuslake.operators.joins import lookup
from locuslake.runtime.filesystem import exists, qualify_path
from locuslake.runtime.parallel import num_shuffle_partitions

WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
WARC_NAME = re.compile(r"\.warc(\.gz)?$")
INDEX_NAME = re.compile(r"\.cdxj?(\.gz)?$")
# Table stored next to the archives, listing those written by committed tasks.
MANIFEST = "_manifest"
# Split size: records that start in the same split of an archive are read by the same task.
RANGE_BYTES = 4 << 20

LOCATION_SCHEMA = (
    "archive string, url string, offset bigint, length bigint, compressed boolean"
)
RECORD_SCHEMA = (
    "record_type string, page_id bigint, url string, captured_at string, refers_to bigint, "
    "stated_digest string, payload_bytes bigint, payload binary"
)


def _resolve_filesystem(
    path: str, filesystem: FileSystem | None
) -> tuple[FileSystem, str]:
    if filesystem:
        return filesystem, re.sub(r"^\w+:(//)?", "", path)
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def _pages_to_records(
    pages: DataFrame, min_revisit_bytes: int, captured_at: str
) -> DataFrame:
    payload_size = F.octet_length("payload")
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    responses = (
        payloads.filter(payload_size >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response"), F.count("*").alias("copies"))
        .filter("copies > 1 AND response IS NOT NULL")
        .drop("copies")
    )
    is_revisit = F.expr("response IS NOT NULL AND page_id IS DISTINCT FROM response")
    return lookup(payloads, responses, ["content"]).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "page_id",
        "url",
        F.lit(captured_at).alias("captured_at"),
        F.when(is_revisit, F.col("response")).alias("refers_to"),
        F.concat(F.lit("sha1:"), F.sha1("payload")).alias("stated_digest"),
        payload_size.alias("payload_bytes"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def _pack_archive(
    sink: pa.NativeFile, records: Iterable[Record], max_bytes: int
) -> int:
    """Write records to one archive until it reaches ``max_bytes``; return the number written."""
    index_lines, offset = [], 0
    with zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED) as zip_file:
        with zip_file.open(WARC_MEMBER, "w", force_zip64=True) as member:
            for record in records:
                length = member.write(gzip.compress(format_record(record), 1, mtime=0))
                url = (record.url or "").translate(URL_ESCAPES)
                location = {
                    "filename": posixpath.basename(WARC_MEMBER),
                    "offset": offset,
                }
                entry = json.dumps({"url": url, **location, "length": length})
                index_lines.append(
                    f"{url or '-'} {re.sub('[^0-9]', '', record.captured_at)} {entry}\n"
                )
                offset += length
                if offset >= max_bytes:
                    break
        zip_file.writestr(INDEX_MEMBER, "".join(sorted(index_lines)))
    return len(index_lines)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    max_archive_bytes: int = 256 << 20,
    filesystem: FileSystem | None = None,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the highest
    ID becomes a response record and the rest become revisit records. Rows tied on that ID are all
    responses, and a null ID never ranks highest. Null HTML is written as an empty payload; a null
    ID or URL is omitted from the record.

    Each task attempt writes its own files and the manifest lists only committed attempts, so
    executor loss can't drop or duplicate records. A folder can be written only once.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    manifest_path = posixpath.join(folder, MANIFEST)
    manifest_ddl = "name string, n_records bigint"
    if exists(spark, manifest_path):
        raise TableExistsError(f"{folder} already holds archives")
    schema = to_arrow_schema(manifest_ddl)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int]]:
        records = map(Record._make, batches_to_rows(batches, "payload"))
        for first in records:
            fs, output_dir = _resolve_filesystem(folder, filesystem)
            fs.create_dir(output_dir)
            name = f"part-{uuid.uuid4().hex}.wacz"
            with fs.open_output_stream(
                posixpath.join(output_dir, name), None, 1 << 20
            ) as sink:
                count = _pack_archive(
                    sink, itertools.chain([first], records), max_archive_bytes
                )
            yield name, count

    records = _pages_to_records(
        pages, min_revisit_bytes, f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    archives = records.mapInArrow(
        lambda batches: rows_to_batches(write_partition(batches), schema), manifest_ddl
    )
    archives.write.parquet(manifest_path)
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List ``archive`` paths from the folder's manifest, falling back to all ZIP files under it."""
    manifest_path = posixpath.join(folder, MANIFEST)
    if exists(spark, manifest_path):
        path = F.concat_ws("/", F.lit(qualify_path(spark, folder)), "name")
        return spark.read.parquet(f"{manifest_path}/part-*").select(
            path.alias("archive"), "n_records"
        )
    reader = spark.read.options(pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True)
    return (
        reader.format("binaryFile").load(folder).select(F.col("path").alias("archive"))
    )


@contextmanager
def _open_archive(
    archive: str, filesystem: FileSystem | None
) -> Iterator[pa.NativeFile]:
    fs, path = _resolve_filesystem(archive, filesystem)
    try:
        with fs.open_input_file(path) as file:
            yield file
    except InvalidArchiveError as error:
        raise InvalidArchiveError(f"{archive}: {error}") from None


def _open_buffered_reader(stream: pa.NativeFile, compressed: bool) -> io.BufferedReader:
    return io.BufferedReader(
        pa.CompressedInputStream(stream, "gzip") if compressed else stream
    )


def _iter_record_locations(
    file: pa.NativeFile,
) -> Iterator[tuple[str | None, int, int, bool]]:
    members = list(list_members(file))
    warc_offsets = {
        warc: read_data_offset(file, warc)
        for warc in members
        if WARC_NAME.search(warc.name)
    }
    warcs_by_name = {posixpath.basename(member.name): member for member in warc_offsets}
    if any(member.method != STORED for member in warc_offsets):
        raise InvalidArchiveError(
            "its WARC members must be stored, not compressed by ZIP"
        )

    indexed_warcs = set()
    for index in (member for member in members if INDEX_NAME.search(member.name)):
        stream = file.get_stream(read_data_offset(file, index), index.size)
        if index.method == DEFLATED:
            stream = pa.BufferReader(
                zlib.decompress(stream.read(index.size), -zlib.MAX_WBITS)
            )
        for line in _open_buffered_reader(stream, index.name.endswith(".gz")):
            *_, json_block = line.split(b" ", 2)
            if line.startswith(b"!") or not json_block.startswith(b"{"):
                continue
            entry = json.loads(json_block)
            warc = warcs_by_name.get(posixpath.basename(entry["filename"]))
            offset = int(entry["offset"])
            length = int(entry["length"])
            if warc is None or not 0 <= offset <= offset + length <= warc.size:
                raise InvalidArchiveError(
                    f"{index.name} points outside the WARC members"
                )
            indexed_warcs.add(warc)
            yield entry.get("url"), warc_offsets[
                warc
            ] + offset, length, warc.name.endswith(".gz")
    for warc in warc_offsets.keys() - indexed_warcs:
        yield None, warc_offsets[warc], warc.size, warc.name.endswith(".gz")


def locate_records(
    archives: DataFrame, filesystem: FileSystem | None = None
) -> DataFrame:
    """Return the ``url`` and byte range of each indexed record in the given ``archive`` paths.

    An unindexed WARC member yields a single range with a null URL. Null paths are skipped and
    repeated paths are deduplicated. A corrupt archive fails the job with its path in the error.
    """
    schema = to_arrow_schema(LOCATION_SCHEMA)

    def scan_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (archive,) in batches_to_rows(batches, "archive"):
            with _open_archive(archive, filesystem) as file:
                yield from (
                    (archive, *location) for location in _iter_record_locations(file)
                )

    paths = archives.select("archive").dropna()
    partitioned = paths.repartition(
        num_shuffle_partitions(archives.sparkSession), "archive"
    ).distinct()
    return partitioned.mapInArrow(
        lambda batches: rows_to_batches(scan_archives(batches), schema), LOCATION_SCHEMA
    )


def _merge_ranges(
    ranges: Iterable[tuple[int, int, bool]],
) -> Iterator[tuple[int, int, bool]]:
    """Merge adjacent or overlapping byte ranges into single reads. The input must be sorted."""
    start = end = compressed = None
    for offset, length, is_compressed in ranges:
        if start is None or offset > end:
            if start is not None:
                yield start, end - start, compressed
            start = offset
            end = offset
            compressed = is_compressed
        end = max(end, offset + length)
    yield start, end - start, compressed


def read_records(
    locations: DataFrame, filesystem: FileSystem | None = None
) -> DataFrame:
    """Read each record in the ranges from :func:`locate_records` once; see :class:`Record`.

    Tasks stream one record at a time, so only the largest record needs to fit in memory.
    """
    schema = to_arrow_schema(RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for archive, rows in itertools.groupby(
            batches_to_rows(batches, "archive"), itemgetter(0)
        ):
            with _open_archive(archive, filesystem) as file:
                for offset, length, compressed in _merge_ranges(
                    row[1:] for row in rows
                ):
                    stream = _open_buffered_reader(
                        file.get_stream(offset, length), compressed
                    )
                    yield from map(tuple, parse_records(stream))

    # These rows are small but expensive to process, so Spark must not coalesce their partitions.
    num_partitions = num_shuffle_partitions(locations.sparkSession)
    return (
        locations.select("archive", "offset", "length", "compressed")
        .repartition(num_partitions, "archive", F.expr(f"offset DIV {RANGE_BYTES}"))
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(
            lambda batches: rows_to_batches(read_partition(batches), schema),
            RECORD_SCHEMA,
        )
    )
