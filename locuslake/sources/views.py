"""Typed views over the landing tables, used as inputs to the analyses.

Each view uses the canonical key columns and converts missing or unparseable values to null. Views
are plain projections, so Spark prunes any columns that a job doesn't use.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.functions.genomic import HUMAN_TAXON, SPAN_KEY, VARIANT_KEY
from locuslake.functions.sqltext import literal
from locuslake.operators.keys import harmonize_key, to_one_based
from locuslake.operators.unions import union_by_name
from locuslake.operators.values import cast_column_types, nullify_marker
from locuslake.sources.landing import landing_table

GNOMAD = "gnomad"
PREDICTOR_SCORES = (
    "revel_score",
    "cadd_phred",
    "gerp_rs",
    "phylop_score",
    "fathmm_xf_coding_score",
)

VARIANT_KEY_MAPPING = dict(
    zip(VARIANT_KEY, ("chrom", "pos", "ref_allele", "alt_allele"))
)
SPAN_KEY_MAPPING = dict(
    zip(SPAN_KEY, ("chrom", "start_pos", "end_pos", "ref_allele", "alt_allele"))
)
BED_KEY_MAPPING = {"chromosome": "chrom", "start": "chrom_start", "end": "chrom_end"}

_NOT_A_COMMENT = "startswith(chrom, '#') IS NOT TRUE"
_COHORT_NULL_MARKER = f"IF(cohort = '{GNOMAD}', '.', '')"


def _normalize_and_cast(
    raw_df: DataFrame, marker: str | None, key: Mapping[str, str], **types: str
) -> DataFrame:
    return cast_column_types(harmonize_key(nullify_marker(raw_df, marker), key), types)


def read_predictor_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read dbNSFP coding substitutions with their scores and per-transcript lists."""
    raw_df = landing_table(spark, folder, "dbnsfp_variants")
    return _normalize_and_cast(
        raw_df, ".", VARIANT_KEY_MAPPING, **dict.fromkeys(PREDICTOR_SCORES, "double")
    )


def normalize_clinical_records(raw_df: DataFrame) -> DataFrame:
    """Normalize a batch or stream of raw ClinVar records to the canonical variant key."""
    return _normalize_and_cast(raw_df, None, VARIANT_KEY_MAPPING)


def clinical_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read ClinVar records from all releases, including corrections and duplicates."""
    return normalize_clinical_records(landing_table(spark, folder, "clinvar_records"))


def frequencies(
    spark: SparkSession, folder: str, cohort: str | None = None
) -> DataFrame:
    """Read allele counts and frequencies for one or all cohorts.

    Only gnomAD uses ``.`` as a null marker.
    """
    raw_df = landing_table(spark, folder, "allele_frequencies")
    if cohort:
        raw_df = raw_df.filter(f"cohort = {literal(cohort)}")
    columns = [*SPAN_KEY_MAPPING.values(), "ac", "an", "af"]
    nullif_exprs = (
        f"nullif({name}, {_COHORT_NULL_MARKER}) AS {name}" for name in columns
    )
    df = raw_df.selectExpr("cohort", *nullif_exprs)
    return _normalize_and_cast(
        df, None, SPAN_KEY_MAPPING, ac="bigint", an="bigint", af="double"
    )


def read_missense_rows(
    spark: SparkSession, folder: str, file_set: str = "hg38"
) -> DataFrame:
    """Read AlphaMissense scores for canonical transcripts (``hg38``) or all ``isoforms``."""
    raw_df = landing_table(spark, folder, "missense_scores")
    df = raw_df.filter(f"file_set = {literal(file_set)} AND {_NOT_A_COMMENT}")
    return _normalize_and_cast(df, None, VARIANT_KEY_MAPPING, am_pathogenicity="double")


def indel_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Read insertions and deletions as reported by laboratories."""
    return _normalize_and_cast(
        landing_table(spark, folder, "indel_calls"), ".", VARIANT_KEY_MAPPING
    )


def read_sequence_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Read reference genome chunks (``start``, ``bases``), which may overlap or leave gaps."""
    raw_df = landing_table(spark, folder, "reference_sequence")
    return _normalize_and_cast(
        raw_df, None, {"chromosome": "chrom", "start": "seq_start"}
    ).dropna()


def _select_key_fields(
    raw_df: DataFrame,
    source: str,
    marker: str = "''",
    key_mapping: Mapping[str, str] = VARIANT_KEY_MAPPING,
) -> DataFrame:
    """Select one table's key columns for :func:`read_source_keys`.

    ``source`` and ``marker`` are SQL expressions.
    """
    raw_exprs = {name: key_mapping.get(name, "string(NULL)") for name in SPAN_KEY}
    return raw_df.selectExpr(
        f"{source} AS source",
        f"{'end' in key_mapping} AS has_end",
        *(f"nullif({expr}, {marker}) AS `{name}`" for name, expr in raw_exprs.items()),
        *(f"{expr} AS raw_{name}" for name, expr in raw_exprs.items()),
    )


def read_source_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Read the key columns of every row across all variant sources.

    ``source`` is the provider or cohort, ``has_end`` indicates whether it supplies an ``end``, and
    the ``raw_`` columns hold the key values before normalization.
    """
    missense_df = landing_table(spark, folder, "missense_scores").filter(_NOT_A_COMMENT)
    frequencies_df = landing_table(spark, folder, "allele_frequencies")
    key_dfs = [
        _select_key_fields(
            landing_table(spark, folder, "dbnsfp_variants"), "'dbnsfp'", marker="'.'"
        ),
        _select_key_fields(
            landing_table(spark, folder, "clinvar_records"), "'clinvar'"
        ),
        _select_key_fields(missense_df, "'missense'"),
        _select_key_fields(
            frequencies_df, "cohort", _COHORT_NULL_MARKER, SPAN_KEY_MAPPING
        ),
    ]
    return _normalize_and_cast(
        union_by_name(key_dfs), None, dict(zip(SPAN_KEY, SPAN_KEY))
    )


def _normalize_intervals(raw_df: DataFrame, marker: str | None) -> DataFrame:
    df = _normalize_and_cast(
        raw_df.filter("chrom_start < chrom_end"), marker, BED_KEY_MAPPING
    )
    return to_one_based(df.filter("chromosome IS NOT NULL"))


def chromatin_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Read non-empty chromatin state segments as closed 1-based intervals."""
    return _normalize_intervals(landing_table(spark, folder, "chromatin_segments"), ".")


def read_open_chromatin(spark: SparkSession, folder: str) -> DataFrame:
    """Read non-empty DNase clusters as closed 1-based intervals."""
    return _normalize_intervals(landing_table(spark, folder, "dnase_clusters"), None)


def read_all_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Read genes for all organisms, one row per gene."""
    return _normalize_and_cast(
        landing_table(spark, folder, "gene_records"), "-", {"chromosome": "chrom"}
    )


def read_human_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Read human genes, one row per gene."""
    return read_all_genes(spark, folder).filter(F.col("taxon") == HUMAN_TAXON)


def read_primary_placements(spark: SparkSession, folder: str) -> DataFrame:
    """Read transcripts for all organisms with their primary assembly ``start`` and ``end``."""
    raw_df = landing_table(spark, folder, "refseq_mappings").filter(
        "assembly = 'Primary Assembly'"
    )
    df = nullify_marker(raw_df, "-", except_=["orientation"])
    return harmonize_key(df, {"start": "start_pos", "end": "end_pos"})


def phenotype_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Read the phenotype ontology, one row per term."""
    return landing_table(spark, folder, "phenotype_terms")


def read_gene_phenotypes(spark: SparkSession, folder: str) -> DataFrame:
    """Read gene-phenotype associations, one row per gene, term and disease."""
    return nullify_marker(landing_table(spark, folder, "gene_phenotypes"), "-")
