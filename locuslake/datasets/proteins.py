"""Dataset definitions for protein and amino-acid substitution scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.datasets.spec import Dataset, Table, typed_columns
from locuslake.functions.evaluation import prevent_filter_pushdown
from locuslake.functions.paths import key_from_filename
from locuslake.functions.values import cast_value
from locuslake.sources.deliveries import WholeFiles
from locuslake.sources.formats import TextFormat
from locuslake.sources.headers import SOURCE_COLUMN

# One-letter codes of the twenty standard amino acids, and U for selenocysteine.
AMINO_ACIDS = tuple("ACDEFGHIKLMNPQRSTVWYU")

ESM_FORMAT = TextFormat(",", null_marker=".")
ESM_COLUMNS = {"residue": "string", **typed_columns("double", *AMINO_ACIDS)}


def uniprot_id_from_filename() -> Column:
    """Extract ``uniprot_id`` from each row's source file name."""
    return key_from_filename(SOURCE_COLUMN, r"^(.*?)(?:_LLR\.csv)?\z").alias(
        "uniprot_id"
    )


def _with_uniprot_id(df: DataFrame) -> DataFrame:
    return df.select(uniprot_id_from_filename(), "*")


def esm_scores() -> Dataset:
    """ESM substitution scores: one file per protein, unioned by column name."""
    table = Table("esm_scores", ESM_FORMAT, ESM_COLUMNS, steps=[_with_uniprot_id])
    return Dataset.of(table, file_by_file=True)


def unpivot_substitution_scores(files_df: DataFrame) -> DataFrame:
    """Unpivot ESM files to ``uniprot_id``, ``residue``, ``new_amino_acid`` and ``score``.

    Column names come from each file's own header, so no separate header scan is needed and
    ``files_df`` can be a streaming DataFrame. Lines are rebalanced before each is exploded into
    twenty rows, so a very long protein doesn't cause task skew.
    """
    header_names = ESM_FORMAT.split_fields("header").alias("names")
    records_df = (
        WholeFiles(files_df).records(ESM_FORMAT, [header_names]).hint("rebalance")
    )
    parsed_columns = prevent_filter_pushdown(
        uniprot_id=uniprot_id_from_filename(), cells=ESM_FORMAT.split_fields("line")
    )
    residue_sql = "get(cells, int(array_position(names, 'residue')) - 1)"
    score = prevent_filter_pushdown(score=F.expr(cast_value("cell", "double")))
    return (
        records_df.select("names", parsed_columns)
        .selectExpr(
            "*",
            f"nullif(nullif({residue_sql}, ''), '{ESM_FORMAT.null_marker}') AS residue",
        )
        .selectExpr("*", "inline(arrays_zip(names, cells)) AS (new_amino_acid, cell)")
        .filter("length(new_amino_acid) = 1")
        .select("uniprot_id", "residue", "new_amino_acid", score)
        .filter("score IS NOT NULL")
    )


def alphamissense_scores() -> Dataset:
    """AlphaMissense gene-level table and two amino-acid substitution tables."""
    substitution_columns = {
        "protein_variant": "string",
        "am_pathogenicity": "double",
        "am_class": "string",
    }
    columns_by_stem = {
        "AlphaMissense_gene_hg38": {
            "transcript_id": "string",
            "mean_am_pathogenicity": "double",
        },
        "AlphaMissense_aa_substitutions": {
            "uniprot_id": "string",
            **substitution_columns,
        },
        "AlphaMissense_isoforms_aa_substitutions": {
            "transcript_id": "string",
            **substitution_columns,
        },
    }
    tables = [
        Table(stem, TextFormat(comment="#"), columns, files=f"{stem}.tsv*")
        for stem, columns in columns_by_stem.items()
    ]
    return Dataset("alphamissense_scores", tables)
