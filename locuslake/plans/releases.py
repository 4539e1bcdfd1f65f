"""Ingestion jobs that each load a provider release from an input folder and return the stored rows.

The ``datasets`` package defines each job's transformations. All jobs accept the same options:
``output``, the root folder for output tables (scratch storage by default), and the fields of
``LoadOptions``, such as ``single_file=True`` or ``chromosomes=["X", "Y"]``.

Stored tables keep the provider's cleaned column names, such as ``GERP++_RS``. In the returned
DataFrame, columns that would need quoting in SQL are renamed to plain identifiers.
"""

import posixpath
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.datasets import genes, hgmd, phenotypes, proteins, regions, variants
from locuslake.datasets.spec import Dataset
from locuslake.errors import LoadFailed, MissingInputError
from locuslake.operators.counts import log_rows_per_chromosome
from locuslake.operators.inference import infer_types
from locuslake.operators.names import rename_columns, select_columns
from locuslake.operators.unions import union_by_name, union_with_source
from locuslake.operators.values import cast_column_types, conform_to_schema
from locuslake.plans.loading import LoadOptions, load_release, report_broken_files
from locuslake.runtime import filesystem
from locuslake.runtime.parallel import map_concurrently
from locuslake.runtime.workspace import table_path
from locuslake.sinks.parquet import write_parquet, write_single_file
from locuslake.sources.formats import TextFormat, resolve_separator
from locuslake.sources.headers import SOURCE_COLUMN
from locuslake.sources.landing import build_file_delivery, landed_files
from locuslake.sources.tables import clean_fields

COLUMN_RENAMES = {
    "hg19_pos[1-based]": "hg19_pos",
    "GERP++_RS": "GERP_RS",
    "fathmm-XF_coding_score": "fathmm_XF_coding_score",
    "P[HI]": "P_HI",
    "Expression_[tissue]_": "Expression_tissue",
    "Pathogenic_(count__all)": "Pathogenic_count_all",
    "#tax_id": "tax_id",
    "DM?": "DM_uncertain",
    "read depth": "read_depth",
    "allele fraction": "allele_fraction",
}


def _load(
    spark: SparkSession,
    folder: str,
    dataset: Dataset,
    tag: str | None = None,
    output: str | None = None,
    **options: Any,
) -> DataFrame:
    loaded = load_release(spark, folder, dataset, output, LoadOptions(**options))
    return rename_columns(loaded.rows(tag), COLUMN_RENAMES)


def dbnsfp_consensus(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Count the damaging predictor verdicts for each variant on a canonical transcript."""
    return _load(spark, folder, variants.dbnsfp_consensus(), **options)


def dbnsfp_variant(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load the full predictor release without filtering or consensus voting."""
    return _load(spark, folder, variants.dbnsfp_variant(), **options)


def clinvar(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load clinical assertions on the primary chromosomes."""
    return _load(spark, folder, variants.clinvar(), **options)


def intervar(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load automated variant classifications on the primary chromosomes."""
    return _load(spark, folder, variants.intervar(), **options)


def gnomad(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load the gnomAD population frequency release."""
    return _load(spark, folder, variants.gnomad(), **options)


def allofus_regeneron(
    spark: SparkSession, folder: str, cohort: str = "", **options: Any
) -> DataFrame:
    """Load the All of Us and Regeneron frequency releases, or the files for a given ``cohort``."""
    if cohort and not filesystem.exists(
        spark, posixpath.join(folder, "allofus_regeneron")
    ):
        raise MissingInputError(
            "a cohort can be stated only for files; landed rows carry their own"
        )
    return _load(spark, folder, variants.allofus_regeneron(cohort), **options)


def annovar_genome(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load genome-wide gene-region annotations and log row counts per chromosome."""
    stored = _load(spark, folder, variants.annovar_genome(), **options)
    log_rows_per_chromosome("annovar_genome", stored)
    return stored


def cadd_splice(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load splice scores from headerless per-chromosome files."""
    return _load(spark, folder, variants.cadd_splice(), **options)


def mutformer(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load missense scores from the MutFormer protein language model."""
    return _load(spark, folder, variants.mutformer(), **options)


def remm(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load per-position regulatory scores."""
    return _load(spark, folder, variants.remm(), **options)


def clinmave(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load per-gene functional assay files into one table."""
    return _load(spark, folder, variants.clinmave(), **options)


def cosmic_noncoding(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load somatic non-coding mutations."""
    return _load(spark, folder, variants.cosmic_noncoding(), **options)


def autopvs1(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Combine AutoPVS1 loss-of-function evidence shards and log row counts per chromosome."""
    stored = _load(spark, folder, variants.autopvs1(), **options)
    log_rows_per_chromosome("autopvs1", stored)
    return stored


def alphamissense_hg38(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load missense pathogenicity scores for canonical transcripts."""
    return _load(spark, folder, variants.alphamissense_hg38(), **options)


def alphamissense_isoforms(
    spark: SparkSession, folder: str, **options: Any
) -> DataFrame:
    """Load missense pathogenicity scores for all isoforms."""
    return _load(spark, folder, variants.alphamissense_isoforms(), **options)


def primateai_3d(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load structure-based missense scores."""
    return _load(spark, folder, variants.primateai_3d(), **options)


def promoterai(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load promoter variant scores."""
    return _load(spark, folder, variants.promoterai(), **options)


def encode_hmm(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Convert the chromatin state files of nine cell lines to 1-based interval tables."""
    return _load(spark, folder, regions.encode_hmm(), "table_name", **options)


def encode_dnase(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Convert open-chromatin clusters to a 1-based interval table."""
    return _load(spark, folder, regions.encode_dnase(), **options)


def green_db(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load regulatory regions from gzip and block-gzip files, quarantining corrupt files."""
    return _load(spark, folder, regions.green_db(), **options)


def panelapp(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load archives of gene panels into one table."""
    return _load(spark, folder, regions.panelapp(), **options)


def panelapp_folder(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load a folder of gene panels, treating quotes as literal characters."""
    return _load(spark, folder, regions.panelapp_folder(), **options)


def hgmd_variant(
    spark: SparkSession,
    folder: str,
    version: str = hgmd.CURRENT_VERSION,
    ending: str = ".txt",
    **options: Any,
) -> DataFrame:
    """Load mutations from the archives of the given HGMD version."""
    return _load(spark, folder, hgmd.hgmd_variant(version, ending), **options)


def hgmd_gene_lite(
    spark: SparkSession,
    folder: str,
    version: str = hgmd.CURRENT_VERSION,
    ending: str = ".txt",
    **options: Any,
) -> DataFrame:
    """Load each gene's mutation classes from the given HGMD version."""
    return _load(spark, folder, hgmd.hgmd_gene_lite(version, ending), **options)


def hgmd_gene_sorted(
    spark: SparkSession,
    folder: str,
    version: str = hgmd.CURRENT_VERSION,
    ending: str = ".txt",
    **options: Any,
) -> DataFrame:
    """Load each gene's phenotypes by mutation class from the given HGMD version."""
    return _load(spark, folder, hgmd.hgmd_gene_sorted(version, ending), **options)


def dbnsfp_gene(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load the gene table of the predictor release."""
    return _load(spark, folder, genes.dbnsfp_gene(), **options)


def cosmic_gene_census(
    spark: SparkSession, folder: str, separator: str = "comma", **options: Any
) -> DataFrame:
    """Load the cancer gene census."""
    return _load(spark, folder, genes.cosmic_gene_census(separator), **options)


def gene_info(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load the all-organism gene catalogue, filtered to human genes."""
    return _load(spark, folder, genes.gene_info(), **options)


def gene2refseq(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load the genomic coordinates of RefSeq transcripts."""
    return _load(spark, folder, genes.gene2refseq(), **options)


def hgnc(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load the approved gene names."""
    return _load(spark, folder, genes.hgnc(), **options)


def midb(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load gene-disease associations and modes of inheritance."""
    return _load(spark, folder, genes.midb(), **options)


def morbid_genes(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load the list of disease genes."""
    return _load(spark, folder, genes.morbid_genes(), **options)


def rvis(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load gene intolerance scores."""
    return _load(spark, folder, genes.rvis(), **options)


def gencc(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load gene-disease validity submissions with multiline quoted fields."""
    return _load(spark, folder, genes.gencc(), **options)


def esm_scores(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Combine per-protein score files, adding any amino acid columns missing from the input."""
    stored = _load(spark, folder, proteins.esm_scores(), **options)
    return conform_to_schema(stored, {"uniprot_id": "string", **proteins.ESM_COLUMNS})


def alphamissense_scores(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load the gene-level and the two protein-level missense score tables."""
    stored = _load(
        spark, folder, proteins.alphamissense_scores(), "table_name", **options
    )
    id_cols = ["transcript_id", "uniprot_id", "protein_variant"]
    score_cols = ["mean_am_pathogenicity", "am_pathogenicity", "am_class"]
    return stored.select("table_name", *id_cols, *score_cols)


def hpo_annotations(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load disease-to-phenotype annotations verbatim from the release archives."""
    return _load(spark, folder, phenotypes.hpo_annotations(), **options)


def hpo_tables(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load the gene, disease and ontology tables of a phenotype release."""
    return _load(spark, folder, phenotypes.hpo_tables(), "table_name", **options)


def olida(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Load the seven tables of an oligogenic disease release."""
    stored = _load(spark, folder, phenotypes.olida(), "table_name", **options)
    location_cols = ["chromosome", "start", "start_raw", "reference", "alternate"]
    return select_columns(
        stored, [*stored.drop(*location_cols).columns, *location_cols]
    )


def generic_table(
    spark: SparkSession, folder: str, output: str | None = None, **options: Any
) -> DataFrame:
    """Convert each ``generic/<separator>/`` landing folder to a separate table.

    The schema is derived from the files. Types are inferred across all folders, so identical
    records produce the same values regardless of separator. Returns all tables unioned by column
    name, with each row's source folder name in the ``separator`` column.
    """
    files = landed_files(spark, folder, "generic").selectExpr(
        "*", "split_part(file_path, '/', 2) AS separator"
    )
    # Collects only one row per folder to the driver, regardless of file count.
    separators = sorted(
        row.separator for row in files.select("separator").distinct().collect()
    )
    if not separators:
        return files.select("separator")
    root = table_path(spark, output, "generic")
    load_options = LoadOptions(**options)
    write = write_single_file if load_options.single_file else write_parquet

    def table_name(separator: str) -> str:
        return f"by_{quote(separator, safe='')}"

    def read_raw_table(separator: str) -> DataFrame:
        text_format = TextFormat(resolve_separator(separator))
        delivery = build_file_delivery(files.filter(F.col("separator") == separator))
        if (
            report_broken_files(delivery, root, table_name(separator))
            and load_options.strict
        ):
            raise LoadFailed(f"generic/{separator} has broken files")
        return clean_fields(delivery.fields(text_format), text_format).drop(
            SOURCE_COLUMN
        )

    raw_tables = dict(
        zip(separators, map_concurrently(spark, read_raw_table, separators))
    )
    combined = union_by_name(raw_tables.values())
    untyped_cols = [name for name in combined.columns if name not in load_options.types]
    inferred = (
        infer_types(combined, untyped_cols)
        if load_options.infer_types and untyped_cols
        else None
    )

    def cast_and_write(separator: str) -> DataFrame:
        rows = cast_column_types(
            raw_tables[separator], load_options.types, inferred=inferred
        )
        return rename_columns(
            write(rows, posixpath.join(root, table_name(separator))), COLUMN_RENAMES
        )

    tables = map_concurrently(spark, cast_and_write, separators)
    return union_with_source(dict(zip(separators, tables)), "separator")
