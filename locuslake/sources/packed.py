"""Decompress and read gzip, block-gzip and tar files on the executors.

Spark has no tar reader, and its gzip reader can't skip a corrupt file in its entirety, so this
step runs in Python. Members are streamed in blocks and never extracted to disk: member names are
treated only as data, so they can't be used for path traversal.

The input is a DataFrame of ``file_path`` and ``file_bytes``. If ``file_bytes`` is null, the file is
streamed from its path with pyarrow.
"""

import gzip
import hashlib
import io
import re
import sys
import tarfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructType

from locuslake.functions.paths import glob_to_regex

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GZIP_EXTENSIONS = (".gz", ".bgz", ".tgz")
TAR_EXTENSIONS = (".tar", ".tar.gz", ".tgz")
BLOCK_BYTES = 4 << 20

# Errors caused by corrupt content. Storage errors are excluded so the task fails and is retried.
CORRUPT_FILE_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error, tarfile.TarError)

LINES_SCHEMA = (
    StructType()
    .add("file_path", StringType())
    .add("member_path", StringType())
    .add("line_no", LongType())
    .add("line_text", StringType())
    .add("damage", StringType())
)
MANIFEST_SCHEMA = (
    StructType()
    .add("file_path", StringType())
    .add("member_no", IntegerType())
    .add("member", StringType())
    .add("size_bytes", LongType())
    .add("line_feeds", LongType())
    .add("sha256", StringType())
    .add("broken", BooleanType())
)


def unpack_lines(
    files_df: DataFrame, member_globs: Sequence[str] = ("*",)
) -> DataFrame:
    """Read numbered lines from the files and archive members whose base names match the globs.

    Each file is decompressed once. A corrupt file produces a final row with the error in
    ``damage``, and the caller must discard that file's earlier lines. ``member_path`` is unique
    per member and ends with the member's name.
    """
    member_pattern = re.compile("|".join(map(glob_to_regex, member_globs)), re.DOTALL)
    unpack = partial(_iter_line_batches, wanted=member_pattern)
    return files_df.select("file_path", "file_bytes").mapInArrow(unpack, LINES_SCHEMA)


def extract_file_path(member_path_col: str) -> Column:
    """Extract the containing ``file_path`` from a ``member_path`` column."""
    extension_pattern = "|".join(map(re.escape, TAR_EXTENSIONS))
    return F.regexp_replace(member_path_col, rf"(?s)({extension_pattern})/\d+/.*", "$1")


def list_members(files_df: DataFrame) -> DataFrame:
    """List each archive's regular files with their size, line count and checksum.

    A corrupt archive produces a single row with ``broken`` set to true.
    """
    return files_df.select("file_path", "file_bytes").mapInArrow(
        _iter_manifest_batches, MANIFEST_SCHEMA
    )


class _StrictTarInfo(tarfile.TarInfo):
    """Raises on truncated or corrupt headers, which ``tarfile`` treats as end of archive."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except tarfile.EOFHeaderError:
            raise
        except tarfile.HeaderError as error:
            raise tarfile.ReadError(
                f"archive ends before its end marker: {error}"
            ) from error


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for values in zip(*batch.columns):
            yield [value.as_py() for value in values]


def _open(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    uri = quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    fs, fs_path = arrow_fs.FileSystem.from_uri(uri)
    return io.BufferedReader(fs.open_input_file(fs_path), BLOCK_BYTES)


def _iter_blocks(stream: BinaryIO) -> Iterator[bytes]:
    while block := stream.read(BLOCK_BYTES):
        yield block


def _members(path: str, content: bytes | None) -> Iterator[tuple[str | None, BinaryIO]]:
    """Yield ``(name, stream)`` per member, or one ``(None, stream)`` for a non-archive file."""
    with _open(path, content) as stream:
        if path.endswith(GZIP_EXTENSIONS):
            if content == b"":
                raise EOFError("compressed file is empty")
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        if path.endswith(TAR_EXTENSIONS):
            options = {"mode": "r|", "encoding": "utf-8", "errors": "replace"}
            with tarfile.open(
                fileobj=stream, tarinfo=_StrictTarInfo, **options
            ) as archive:
                for member in archive:
                    if member.isfile():
                        yield member.name.removeprefix("./"), archive.extractfile(
                            member
                        )
        else:
            yield None, stream
        # Drain the stream, since gzip only verifies its checksum at EOF.
        for _ in _iter_blocks(stream):
            pass


def _iter_line_blocks(stream: BinaryIO) -> Iterator[list[str]]:
    encoding = "utf-8-sig"
    for block in _iter_blocks(stream):
        text = (block + stream.readline()).decode(encoding, errors="replace")
        encoding = "utf-8"
        yield text.replace("\r\n", "\n").removesuffix("\n").split("\n")


def _read_file_lines(
    path: str, content: bytes | None, wanted: re.Pattern, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for member_no, (name, stream) in enumerate(_members(path, content), start=1):
        member_path = path if name is None else f"{path}/{member_no}/{name}"
        if not wanted.fullmatch(member_path.rpartition("/")[2]):
            continue
        start_line_no = 1
        for lines in _iter_line_blocks(stream):
            line_count = len(lines)
            path_arrays = [
                pa.repeat(path, line_count),
                pa.repeat(member_path, line_count),
            ]
            line_numbers = pa.array(
                range(start_line_no, start_line_no + line_count), pa.int64()
            )
            text_arrays = [
                pa.array(lines, pa.string()),
                pa.nulls(line_count, pa.string()),
            ]
            yield pa.record_batch(
                [*path_arrays, line_numbers, *text_arrays], schema=schema
            )
            start_line_no += line_count


def _iter_line_batches(
    batches: Iterable[pa.RecordBatch], wanted: re.Pattern
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(LINES_SCHEMA)
    for path, content in _iter_rows(batches):
        try:
            yield from _read_file_lines(path, content, wanted, schema)
        except CORRUPT_FILE_ERRORS as error:
            error_message = f"{type(error).__name__}: {error}"
            yield pa.RecordBatch.from_pylist(
                [{"file_path": path, "damage": error_message}], schema
            )


def _compute_file_stats(stream: BinaryIO) -> dict[str, object]:
    digest, size, line_feeds = hashlib.sha256(), 0, 0
    for block in _iter_blocks(stream):
        digest.update(block)
        size += len(block)
        line_feeds += block.count(b"\n")
    return {"size_bytes": size, "line_feeds": line_feeds, "sha256": digest.hexdigest()}


def _iter_manifest_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(MANIFEST_SCHEMA)
    for path, content in _iter_rows(batches):
        try:
            rows = [
                {
                    "member_no": member_no,
                    "member": name,
                    "broken": False,
                    **_compute_file_stats(stream),
                }
                for member_no, (name, stream) in enumerate(
                    _members(path, content), start=1
                )
            ]
        except CORRUPT_FILE_ERRORS:
            rows = [{"member_no": 0, "broken": True}]
        yield pa.RecordBatch.from_pylist(
            [{"file_path": path, **row} for row in rows], schema
        )
