"""Open a file, folder or glob on any storage system as a delivery."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from locuslake.errors import MissingInputError
from locuslake.functions.paths import has_suffix
from locuslake.sources.deliveries import Delivery, ArchiveFiles, TextFiles, WholeFiles
from locuslake.sources.packed import GZIP_EXTENSIONS, TAR_EXTENSIONS

# Archive and compression formats that Spark's built-in text readers don't recognise.
NON_NATIVE_EXTENSIONS = (*TAR_EXTENSIONS, ".bgz")


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Recursively list the files at ``paths`` as ``path``, ``length`` and lazily read ``content``."""
    try:
        return spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingInputError(f"there is nothing at {paths}") from error
        raise


def files_to_unpack(listing: DataFrame, streamed: bool = False) -> DataFrame:
    """Select ``file_path`` and ``file_bytes`` from a listing. The bytes are null if ``streamed``."""
    content = "binary(NULL)" if streamed else "content"
    return listing.selectExpr("path AS file_path", f"{content} AS file_bytes")


def open_files(
    spark: SparkSession,
    path: str,
    file_by_file: bool = False,
    members: Sequence[str] = ("*",),
    streamed: bool = False,
) -> Delivery:
    """Open a file, a folder (recursively) or a glob. File size doesn't affect the choice of reader.

    Args:
        spark: The Spark session.
        path: Input file, folder or glob.
        file_by_file: Parse each file using its own header and quarantine corrupt files. Otherwise
            the files are treated as shards of one table and read directly with Spark's CSV reader,
            unless it doesn't support their archive or compression format.
        members: Globs for the base names of the files and archive members to read.
        streamed: Stream archives and individually parsed files with pyarrow inside tasks, instead
            of loading each as a single Spark value, which is limited to 2 GB. This requires pyarrow
            to have its own access to the storage.
    """
    listing = list_files(spark, path)
    extensions = NON_NATIVE_EXTENSIONS + (GZIP_EXTENSIONS if file_by_file else ())
    if (
        streamed
        and file_by_file
        or not listing.filter(has_suffix("path", extensions)).isEmpty()
    ):
        return ArchiveFiles(files_to_unpack(listing, streamed), members)
    return (
        WholeFiles(files_to_unpack(listing)) if file_by_file else TextFiles(spark, path)
    )
