"""Examples of transformations that rename, select, clean or filter."""

from pyspark.sql import DataFrame, SparkSession

from locuslake.cookbook import reading
from locuslake.datasets.genes import CENSUS_MISSING_IDS, dbnsfp_gene, gene2refseq
from locuslake.functions.genomic import HUMAN_TAXON
from locuslake.operators import filters, keys, names, values
from locuslake.operators.consensus import NON_VOTING_PREDICTORS, PREDICTOR_TAG
from locuslake.plans.loading import read_raw_fields
from locuslake.sources.headers import SOURCE_COLUMN
from locuslake.sources.landing import landing_table
from locuslake.sources.views import BED_KEY_MAPPING, VARIANT_KEY_MAPPING


def renamed_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Rename columns, allowing case-only changes and ignoring missing columns."""
    mapping = {"SYMBOL": "symbol", "Feature": "transcript_id", "HGVSc": "coding_change"}
    return names.rename_columns(reading.evidence_from_shards(spark, folder), mapping)


def mutations_without_version_tag(
    spark: SparkSession, folder: str, version: str = "HGMD2023Q3"
) -> DataFrame:
    """Rename version-tagged columns so their names are consistent across versions."""
    return names.rename_versioned(
        reading.archived_mutations(spark, folder, version), version
    )


def names_with_runs_collapsed(spark: SparkSession, folder: str) -> DataFrame:
    """Sanitize column names: ``Tumour Types (Somatic)`` becomes ``Tumour_Types_Somatic_``."""
    return names.sanitize_collapse(reading.comma_separated_census(spark, folder))


def names_with_each_character_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """Sanitize column names: ``Pathogenic (count, all)`` becomes ``Pathogenic_(count__all)``."""
    return names.sanitize_each(reading.disease_genes_with_null_marker(spark, folder))


def names_with_brackets(spark: SparkSession, folder: str) -> DataFrame:
    """Sanitize column names: ``P(HI)`` becomes ``P[HI]``, and trailing spaces are trimmed."""
    df = values.nullify_marker(
        read_raw_fields(spark, folder, dbnsfp_gene()).drop(SOURCE_COLUMN)
    )
    return names.sanitize_brackets(
        values.cast_column_types(df, {"P(HI)": "double"}), trim=True
    )


def names_without_dots(spark: SparkSession, folder: str) -> DataFrame:
    """``protein_accession.version`` becomes ``protein_accession_version``."""
    df = names.select_by_pattern(
        read_raw_fields(spark, folder, gene2refseq()), ".version"
    )
    return names.sanitize_dots(df)


def census_symbols_and_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Select columns in the given order; names with spaces need no quoting."""
    census_df = reading.comma_separated_census(spark, folder)
    return names.select_columns(census_df, ["Tier", "Gene Symbol"])


def evidence_without_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Drop columns case-sensitively, so dropping ``SYMBOL`` keeps the renamed ``symbol``."""
    return names.drop_columns(
        renamed_evidence(spark, folder), ["SYMBOL", "transcript_id"]
    )


def voting_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select predictor columns by substring match, excluding non-voting predictors."""
    raw_df = landing_table(spark, folder, "dbnsfp_variants")
    return names.select_by_pattern(raw_df, PREDICTOR_TAG, exclude=NON_VOTING_PREDICTORS)


def numbers_beside_their_text(spark: SparkSession, folder: str) -> DataFrame:
    """Compare raw and cast values of positions (``12.0``, ``unplaced``) and scores (``n/a``)."""
    raw_df = landing_table(spark, folder, "allele_frequencies")
    comparison_df = raw_df.selectExpr(
        "start_pos", "start_pos AS start", "af AS af_text", "af"
    )
    return values.cast_column_types(comparison_df, {"start": "bigint", "af": "double"})


def placements_with_minus_strands(spark: SparkSession, folder: str) -> DataFrame:
    """Replace ``-`` with null, except in ``orientation``, where it denotes the minus strand."""
    raw_df = landing_table(spark, folder, "refseq_mappings")
    mappings_df = raw_df.select("gene_id", "rna_accession", "start_pos", "orientation")
    return values.nullify_marker(mappings_df, "-", except_=["orientation"])


def census_with_known_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Fill null gene ids from a lookup without overwriting the provider's values."""
    census_df = reading.comma_separated_census(spark, folder).select(
        "Gene Symbol", "Entrez GeneId"
    )
    return values.fill_nulls_by_key(
        census_df, "Gene Symbol", "Entrez GeneId", CENSUS_MISSING_IDS
    )


def notes_on_one_line(spark: SparkSession, folder: str) -> DataFrame:
    """Replace line feeds with spaces so each row can be exported as one line."""
    submissions_df = reading.submissions_with_line_breaks(spark, folder)
    return values.flatten_newlines(submissions_df.select("uuid", "notes"))


def keys_beside_their_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the common join key, keeping the provider's source columns."""
    key_cols = list(VARIANT_KEY_MAPPING.values())
    df = landing_table(spark, folder, "clinvar_records").select(key_cols)
    return keys.harmonize_key(
        values.nullify_marker(df), VARIANT_KEY_MAPPING, keep_source=key_cols
    )


def closed_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Convert BED intervals to 1-based closed intervals: ``[0, 10)`` becomes ``[1, 10]``."""
    raw_df = landing_table(spark, folder, "chromatin_segments").select(
        *BED_KEY_MAPPING.values()
    )
    return keys.to_one_based(keys.harmonize_key(raw_df, BED_KEY_MAPPING))


def intervals_on_primary_chromosomes(spark: SparkSession, folder: str) -> DataFrame:
    """Drop rows whose chromosome is mitochondrial, another non-primary contig, or null."""
    return filters.filter_primary_chromosomes(closed_intervals(spark, folder))


def human_placements(spark: SparkSession, folder: str) -> DataFrame:
    """Filter an all-organism release to human rows; the predicate is pushed down to the scan."""
    mappings_df = landing_table(spark, folder, "refseq_mappings")
    return filters.filter_equals(mappings_df, "taxon", HUMAN_TAXON)


def variants_with_canonical_transcript(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to rows with a canonical transcript, which are the input to the consensus."""
    raw_df = landing_table(spark, folder, "dbnsfp_variants")
    variants_df = raw_df.select(*VARIANT_KEY_MAPPING.values(), "vep_canonical")
    return filters.filter_canonical(variants_df, "vep_canonical")
