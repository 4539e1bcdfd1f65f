"""Annotation jobs that combine data from multiple providers on the variant key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.datasets.proteins import unpivot_substitution_scores
from locuslake.functions.genomic import VARIANT_KEY, is_anchored_indel
from locuslake.functions.lists import split_list
from locuslake.operators.alleles import with_dashed_alleles
from locuslake.operators.consensus import with_verdict_counts
from locuslake.operators.filters import (
    filter_canonical,
    filter_complete_keys,
    filter_primary_chromosomes,
)
from locuslake.operators.joins import lookup
from locuslake.operators.keys import cluster_by_locus
from locuslake.operators.labels import LabelSet
from locuslake.operators.unions import union_by_name
from locuslake.plans.clinical import filter_latest_release
from locuslake.runtime.workspace import table_path
from locuslake.sinks.parquet import write_partitioned
from locuslake.sources import views
from locuslake.sources.landing import landed_files

RARE_FREQUENCY = 0.0001


def max_frequency_per_variant(frequencies: DataFrame, name: str) -> DataFrame:
    """Return the maximum non-null allele frequency per complete variant key, as ``name``."""
    valid_frequencies = filter_complete_keys(frequencies).filter("af IS NOT NULL")
    return valid_frequencies.groupBy(*VARIANT_KEY).agg(F.max("af").alias(name))


def annotate_variants(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one wide row per variant with its scores, frequency and clinical significance.

    The sources are unioned and aggregated once instead of being joined one by one. This takes a
    single shuffle, and duplicate keys are partially aggregated before it rather than fanning out.
    """
    clinical = filter_latest_release(views.clinical_records(spark, folder)).select(
        *VARIANT_KEY,
        "variation_id",
        F.explode_outer(F.array_remove(split_list("clnsig", "|"), "")).alias(
            "significance"
        ),
    )
    significances = LabelSet.of(clinical, "significance")
    gnomad = views.frequencies(spark, folder, views.GNOMAD)
    combined = union_by_name(
        [
            views.read_predictor_rows(spark, folder).select(
                *VARIANT_KEY, "cadd_phred", "revel_score"
            ),
            gnomad.selectExpr(*VARIANT_KEY, "af AS gnomad_af"),
            views.read_missense_rows(spark, folder).select(
                *VARIANT_KEY, "am_pathogenicity"
            ),
            clinical,
        ]
    )
    numeric_columns = ("cadd_phred", "revel_score", "gnomad_af", "am_pathogenicity")
    annotated = (
        filter_complete_keys(filter_primary_chromosomes(combined))
        .groupBy(*VARIANT_KEY)
        .agg(
            *(F.max(name).alias(name) for name in numeric_columns),
            F.min("variation_id").alias("variation_id"),
            significances.collect().alias("clin_sig"),
        )
    )
    rows = cluster_by_locus(annotated).withColumn(
        "clin_sig", significances.members("clin_sig")
    )
    return write_partitioned(rows, table_path(spark, output, "annotated_variants"))


def harmonize_indels(spark: SparkSession, folder: str) -> DataFrame:
    """Convert clinical indels to the frequency tables' dash notation and look up their gnomAD AF."""
    is_indel = F.length("reference") != F.length("alternate")
    indels = (
        filter_complete_keys(views.clinical_records(spark, folder))
        .filter(is_anchored_indel())
        .select(*VARIANT_KEY)
        .distinct()
    )
    dashed_key = ["chromosome", "dashed_start", "dashed_reference", "dashed_alternate"]
    # Drop substitutions before the shuffle: they make up most of a frequency table and can't match.
    candidates = views.frequencies(spark, folder, views.GNOMAD).filter(
        is_indel | F.expr("'-' IN (reference, alternate)")
    )
    frequencies = max_frequency_per_variant(candidates, "gnomad_af").toDF(
        *dashed_key, "gnomad_af"
    )
    return lookup(with_dashed_alleles(indels), frequencies, dashed_key).select(
        *VARIANT_KEY, "dashed_start", "dashed_end", *dashed_key[2:], "gnomad_af"
    )


def pooled_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Pool the cohorts' allele counts into one frequency per variant.

    Each cohort contributes only its valid row with the highest allele number (``an``), so
    duplicates aren't counted twice.
    """
    valid_counts = filter_complete_keys(views.frequencies(spark, folder)).filter(
        "an > 0 AND ac BETWEEN 0 AND an"
    )
    return (
        valid_counts.groupBy(*VARIANT_KEY, "cohort")
        .agg(F.expr("max(struct(an, ac)) AS used"))
        .groupBy(*VARIANT_KEY)
        .agg(
            F.expr("int(count(*)) AS cohort_count"),
            F.expr("sum(used.ac) AS ac"),
            F.expr("sum(used.an) AS an"),
            F.expr("sum(used.ac) / sum(used.an) AS af"),
            F.expr("min(struct(-used.ac / used.an, cohort)).cohort AS top_cohort"),
        )
    )


def rare_damaging_variants(
    spark: SparkSession, folder: str, max_frequency: float = RARE_FREQUENCY
) -> DataFrame:
    """Return rare variants in disease genes where at least half the predictor calls are damaging."""
    disease_genes = (
        views.read_gene_phenotypes(spark, folder)
        .filter("gene_symbol IS NOT NULL")
        .groupBy(F.col("gene_symbol").alias("genename"))
        .agg(F.count_distinct("disease_id").alias("disease_count"))
    )
    rows = filter_complete_keys(
        filter_primary_chromosomes(views.read_predictor_rows(spark, folder))
    )
    # Filter to disease genes first so that verdicts are only counted for the remaining rows.
    disease_gene_variants = lookup(
        filter_canonical(rows), disease_genes, ["genename"], "inner"
    )
    output_columns = [*VARIANT_KEY, "genename", "damage_count", "verdict_count"]
    damaging = (
        with_verdict_counts(disease_gene_variants)
        .filter("verdict_count > 0 AND 2 * damage_count >= verdict_count")
        .select(*output_columns, "disease_count")
        .distinct()
    )
    frequencies = max_frequency_per_variant(views.frequencies(spark, folder), "max_af")
    return (
        damaging.join(frequencies, list(VARIANT_KEY), "left")
        .filter(F.col("max_af").isNull() | (F.col("max_af") < max_frequency))
        .select(*output_columns, "max_af", "disease_count")
    )


def protein_score_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join protein-level scores to genomic variants on protein and amino-acid change."""
    join_keys = ["uniprot_id", "protein_variant"]
    scores = (
        unpivot_substitution_scores(landed_files(spark, folder, "esm_scores"))
        .filter("residue IS NOT NULL")
        .withColumn(
            "protein_variant", F.expr("concat(replace(residue, ' '), new_amino_acid)")
        )
        .groupBy(*join_keys)
        .agg(F.min("score").alias("esm_score"))
    )
    columns = [*VARIANT_KEY, *join_keys, "am_pathogenicity"]
    variants = views.read_missense_rows(spark, folder).select(columns)
    return lookup(variants, scores, join_keys, "inner").select(*columns, "esm_score")
