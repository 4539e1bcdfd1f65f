"""Read a delivery's delimited text files into typed DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from locuslake.functions.paths import base_name
from locuslake.operators.inference import infer_types
from locuslake.operators.values import (
    cast_column_types,
    nullify_marker,
    trim_string_columns,
)
from locuslake.sources.deliveries import Delivery
from locuslake.sources.files import open_files
from locuslake.sources.formats import TextFormat
from locuslake.sources.headers import SOURCE_COLUMN


def clean_fields(df: DataFrame, text: TextFormat) -> DataFrame:
    """Trim padding and convert missing values to null, as specified by the text format."""
    if text.trim:
        df = trim_string_columns(df, except_=[SOURCE_COLUMN])
    if text.verbatim:
        return df
    return nullify_marker(df, text.null_marker, except_=text.marker_exempt)


def cast_fields(
    raw_df: DataFrame, text: TextFormat, types: Mapping[str, str], infer: bool = True
) -> DataFrame:
    """Clean raw string columns and cast them to their types.

    Columns not declared in ``types`` remain strings unless ``infer`` is set, in which case they are
    cast to the narrowest type that fits all their values. Inference costs an extra pass.
    """
    cleaned_df = clean_fields(raw_df, text)
    undeclared = [
        name
        for name in cleaned_df.columns
        if name not in types and name != SOURCE_COLUMN
    ]
    needs_inference = infer and undeclared and not text.verbatim
    inferred_types = infer_types(cleaned_df, undeclared) if needs_inference else None
    return cast_column_types(cleaned_df, types, text.nan_marker, inferred_types)


def with_source_file(df: DataFrame, name: str) -> DataFrame:
    """Add a column with the base name of each row's source file, without URL encoding."""
    return df.withColumn(name, base_name(SOURCE_COLUMN))


def read_text(
    delivery: Delivery,
    text: TextFormat,
    types: Mapping[str, str] | None = None,
    files: str = "*",
    infer: bool = False,
) -> DataFrame:
    """Read a delivery's matching files into a typed DataFrame that includes ``SOURCE_COLUMN``."""
    types = types or {}
    return cast_fields(delivery.fields(text, files, list(types)), text, types, infer)


def scan_delimited(
    spark: SparkSession,
    path: str,
    text: TextFormat,
    types: Mapping[str, str] | None = None,
    *,
    files: str = "*",
    infer: bool = True,
    file_by_file: bool = False,
    source_file: str | None = None,
) -> DataFrame:
    """Read plain, compressed or tar-archived delimited text into a single typed DataFrame.

    Args:
        spark: The Spark session.
        path: A file, directory or glob.
        text: The text format of the files.
        types: Declared column types. For a headerless format, must list all columns in file order.
        files: Only files and archive members whose base name matches this glob are read.
        infer: Whether to infer the types of undeclared columns instead of leaving them as strings.
        file_by_file: Resolve columns from each file's own header and skip corrupt files. Ignored
            for multiline formats, which always use the CSV reader.
        source_file: If set, the name of a column to add with each row's source file name.
    """
    read_per_file = (file_by_file or text.verbatim) and not text.multiline
    delivery = open_files(spark, path, read_per_file, [files])
    df = read_text(delivery, text, types, files, infer)
    return (with_source_file(df, source_file) if source_file else df).drop(
        SOURCE_COLUMN
    )
