"""Examples of column expressions that parse a field or aggregate across columns."""

from pyspark.sql import DataFrame, SparkSession

from locuslake.cookbook.reading import evidence_from_shards
from locuslake.datasets.hgmd import GENE_FIELD, hgmd_gene_sorted
from locuslake.functions import genomic, lists, votes
from locuslake.functions.genomic import VARIANT_KEY
from locuslake.operators import consensus
from locuslake.operators.values import nullify_marker
from locuslake.plans.loading import read_raw_fields
from locuslake.plans.predictors import predictor_verdicts
from locuslake.sources import views
from locuslake.sources.landing import landing_table


def chromosome_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by cohort, raw chromosome name and normalized chromosome name."""
    raw_df = landing_table(spark, folder, "allele_frequencies")
    return raw_df.groupBy(
        "cohort", "chrom", genomic.strip_chr("chrom").alias("chromosome")
    ).count()


def condition_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Split a ``|``-delimited list of conditions into an array."""
    records_df = views.clinical_records(spark, folder)
    return records_df.select(
        "record_id", lists.split_list("clndn", "|").alias("conditions")
    )


def _read_hgmd_genes(spark: SparkSession, folder: str) -> DataFrame:
    return nullify_marker(read_raw_fields(spark, folder, hgmd_gene_sorted()), ".")


def gene_ids_and_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Parse a gene key such as ``12_ABC`` into a gene id and symbol."""
    genes_df = _read_hgmd_genes(spark, folder).select(GENE_FIELD).toDF("gene_key")
    return genes_df.withColumns(genomic.parse_gene_key("gene_key"))


def phenotypes_by_mutation_class(spark: SparkSession, folder: str) -> DataFrame:
    """Parse a value such as ``DM[a,b]~DM?[]`` into one phenotype array per mutation class."""
    phenotypes_df = _read_hgmd_genes(spark, folder).select("Phenotypes")
    return phenotypes_df.withColumns(lists.parse_class_lists("Phenotypes"))


def keys_from_variant_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Parse a variant id such as ``7-12-A-G`` into the four key columns."""
    ids_df = nullify_marker(evidence_from_shards(spark, folder).select("vcf_id"), ".")
    return ids_df.withColumns(genomic.parse_variant_id("vcf_id"))


def scores_per_variant(spark: SparkSession, folder: str) -> DataFrame:
    """Count the non-null values across each variant's five numeric scores."""
    score_count = votes.count_non_null_across(views.PREDICTOR_SCORES).alias(
        "score_count"
    )
    return views.read_predictor_rows(spark, folder).select(*VARIANT_KEY, score_count)


def verdicts_per_side(spark: SparkSession, folder: str) -> DataFrame:
    """Count the damaging and benign predictor votes for each variant."""
    verdicts_df = predictor_verdicts(spark, folder)
    predictor_cols = verdicts_df.drop(*VARIANT_KEY).columns
    return verdicts_df.select(
        *VARIANT_KEY,
        votes.count_matches_across(predictor_cols, votes.DAMAGE).alias("damaging"),
        votes.count_matches_across(predictor_cols, votes.NON_DAMAGE).alias("benign"),
    )


def overall_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Label each variant by the majority vote of the predictors."""
    vote_counts_df = verdicts_per_side(spark, folder)
    return vote_counts_df.withColumn("verdict", votes.vote_label("damaging", "benign"))


def allele_count_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Format the allele count (AC) and allele number (AN) as a ratio label."""
    label = votes.ratio_label("ac", "an").alias("seen_of_tested")
    return views.frequencies(spark, folder).select("cohort", *VARIANT_KEY, label)


def _get_verdict_with_calls(
    spark: SparkSession, folder: str, predictor: str
) -> DataFrame:
    df = views.read_predictor_rows(spark, folder).select(
        *VARIANT_KEY, "vep_canonical", predictor
    )
    return consensus.with_verdicts(df, {predictor: "verdict"})


def sift_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Derive a verdict from SIFT letter codes, keeping the canonical flags and raw calls."""
    return _get_verdict_with_calls(spark, folder, "sift_pred")


def aloft_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Derive a verdict from ALoFT text labels, keeping the canonical flags and raw calls."""
    return _get_verdict_with_calls(spark, folder, "aloft_pred")


def consensus_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by ``DamagePredCount``."""
    consensus_df = consensus.damage_consensus(views.read_predictor_rows(spark, folder))
    return consensus_df.groupBy("DamagePredCount").count()
