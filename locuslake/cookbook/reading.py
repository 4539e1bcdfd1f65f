"""Examples of reading each text dialect and file layout. Source column names are preserved."""

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from locuslake.functions.genomic import KEY_TYPES
from locuslake.functions.paths import key_from_filename
from locuslake.operators.values import conform_to_schema
from locuslake.runtime import filesystem
from locuslake.sources.formats import TextFormat, resolve_separator
from locuslake.sources.headers import SOURCE_COLUMN
from locuslake.sources.landing import open_delivery
from locuslake.sources.tables import read_text, scan_delimited, with_source_file


def _read(
    spark: SparkSession,
    folder: str,
    release: str,
    text: TextFormat,
    types: Mapping[str, str] | None = None,
    files: str = "*",
    infer: bool = False,
    file_by_file: bool = False,
) -> DataFrame:
    """Read a release's files with ``scan_delimited``, falling back to its landing data."""
    path = posixpath.join(folder, release)
    if filesystem.exists(spark, path):
        options = {"files": files, "infer": infer, "file_by_file": file_by_file}
        return scan_delimited(spark, path, text, types, **options)
    delivery = open_delivery(spark, folder, release, members=[files])
    return read_text(delivery, text, types, files, infer).drop(SOURCE_COLUMN)


def classifications_with_inferred_types(spark: SparkSession, folder: str) -> DataFrame:
    """Read the default dialect, inferring the narrowest type that fits each column's values."""
    return _read(spark, folder, "intervar", TextFormat(), infer=True)


def comma_separated_census(
    spark: SparkSession, folder: str, separator: str = "Comma"
) -> DataFrame:
    """Read with a user-supplied separator name; separators inside quoted fields are preserved."""
    text_format = TextFormat(resolve_separator(separator))
    return _read(
        spark, folder, "cosmic_gene_census", text_format, {"Entrez GeneId": "bigint"}
    )


def disease_genes_with_null_marker(spark: SparkSession, folder: str) -> DataFrame:
    """Read with a null marker: a field equal to ``.`` becomes null in any column."""
    return _read(spark, folder, "morbid_genes", TextFormat(",", null_marker="."))


def assays_with_nan_marker(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``NA`` as NaN to distinguish failed measurements from missing ones."""
    text_format = TextFormat(",", nan_marker="NA")
    return _read(
        spark, folder, "clinmave", text_format, {"Functional score": "double"}, "*.csv"
    )


def headerless_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read headerless files, naming columns by position and treating the first line as data."""
    types = dict.fromkeys([*KEY_TYPES, "score"], "string")
    return _read(spark, folder, "mutformer", TextFormat(header=False), types)


def splice_scores_with_declared_types(spark: SparkSession, folder: str) -> DataFrame:
    """Read with an explicit schema to skip inference; values that fail to cast become null."""
    types = {**KEY_TYPES, "score": "double"}
    return _read(spark, folder, "cadd_splice", TextFormat(header=False), types)


def scores_without_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Skip all comment lines and use each file's first non-comment line as its header."""
    df = _read(
        spark,
        folder,
        "alphamissense_scores",
        TextFormat(comment="#"),
        file_by_file=True,
    )
    gene_cols = ["transcript_id", "mean_am_pathogenicity"]
    variant_cols = ["uniprot_id", "protein_variant", "am_pathogenicity", "am_class"]
    return conform_to_schema(
        df, dict.fromkeys([*gene_cols, *variant_cols, *df.columns], "string")
    )


def verbatim_gene_names(spark: SparkSession, folder: str) -> DataFrame:
    """Read fields verbatim, preserving quotes and keeping empty fields as empty strings."""
    return _read(spark, folder, "hgnc", TextFormat(quoting=False, verbatim=True))


def panels_with_stray_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Read with quoting disabled so an unbalanced quote cannot consume subsequent fields."""
    return _read(spark, folder, "panelapp_folder", TextFormat(quoting=False))


def panels_without_padding(spark: SparkSession, folder: str) -> DataFrame:
    """Trim leading and trailing spaces; fields containing only spaces become null."""
    return _read(spark, folder, "panelapp_folder", TextFormat(quoting=False, trim=True))


def submissions_with_line_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Read multiline records, which end only at a newline outside quotes."""
    return _read(spark, folder, "gencc", TextFormat(multiline=True, all_quoted=True))


def compressed_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Read gzip and block gzip files, detected by extension, and skip corrupt files."""
    return _read(spark, folder, "green_db", TextFormat(), file_by_file=True)


def archived_mutations(
    spark: SparkSession, folder: str, version: str = "HGMD2023Q3"
) -> DataFrame:
    """Read the tar archive members that match a file name pattern."""
    return _read(spark, folder, "hgmd", TextFormat(), files=f"*_{version}_variant.txt")


def annotations_from_many_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files matching a glob, across all volumes of the release, into one table."""
    return _read(spark, folder, "annovar_genome", TextFormat(), files="*chr*")


def evidence_from_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read shards without concatenating them first, excluding each shard's header row."""
    return _read(spark, folder, "autopvs1", TextFormat())


def records_per_shard(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by source file to show how evenly a release is sharded."""
    df = read_text(open_delivery(spark, folder, "autopvs1"), TextFormat())
    return with_source_file(df, "file_name").groupBy("file_name").count()


def files_matched_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Union files with different headers by column name and tag each row with its source file."""
    df = read_text(
        open_delivery(spark, folder, "olida", file_by_file=True), TextFormat()
    )
    tagged_df = with_source_file(df, "file_name")
    return tagged_df.select(
        "file_name", "Entry Id", "Disease Name", "Final Score", "Gene Name"
    )


def residues_per_protein(spark: SparkSession, folder: str) -> DataFrame:
    """Count residues per protein, extracting the UniProt id from the file name."""
    df = read_text(
        open_delivery(spark, folder, "esm_scores", file_by_file=True), TextFormat(",")
    )
    return df.groupBy(
        key_from_filename(SOURCE_COLUMN, r"(.*)_LLR\.csv").alias("uniprot_id")
    ).count()
