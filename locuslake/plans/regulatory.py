"""Regulatory analyses of variants and genes: chromatin states, open chromatin and enhancers."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from locuslake.datasets.variants import cosmic_noncoding, remm
from locuslake.functions.genomic import HUMAN_TAXON, INTERVAL_KEY, SPAN_KEY
from locuslake.operators.filters import filter_complete_keys
from locuslake.operators.intervals import (
    nearest_site_intervals,
    clamp_to_site_range,
    estimate_bin_bits,
    label_regions,
    merge_intervals,
    overlap_join,
)
from locuslake.operators.joins import lookup
from locuslake.operators.labels import LabelSet
from locuslake.plans.loading import read_release
from locuslake.runtime.workspace import materialize_all
from locuslake.sources import views

IS_ENHANCER = "contains(state_name, 'Enhancer')"
TRACK = ("file_name", "state_name")

# Nearly every base can have a score, so the variant-to-score join uses small bins of 2**4 bases.
POSITION_BIN_BITS = 4


def _population_variants(spark: SparkSession, folder: str) -> DataFrame:
    rows = filter_complete_keys(views.frequencies(spark, folder))
    return rows.filter("start BETWEEN 1 AND `end`").select(*SPAN_KEY).distinct()


def variant_chromatin_states(spark: SparkSession, folder: str) -> DataFrame:
    """Annotate each population variant with overlapping chromatin states and cell line counts."""
    # After merging, a base is in at most one segment per cell line and state.
    filled = views.chromatin_segments(spark, folder).fillna("", "state_name")
    merged = merge_intervals(filled, TRACK).replace("", None, "state_name")
    variants, segments = materialize_all(_population_variants(spark, folder), merged)
    files = LabelSet.of(segments, "file_name")
    states = LabelSet.of(segments, "state_name")
    return (
        overlap_join(variants, segments, keep_left=True)
        .groupBy(*SPAN_KEY)
        .agg(
            files.collect().alias("files"),
            files.collect(where=IS_ENHANCER).alias("enhancer_files"),
            states.collect().alias("states"),
        )
        .select(
            *SPAN_KEY,
            files.size("files").alias("file_count"),
            files.size("enhancer_files").alias("enhancer_count"),
            states.members("states").alias("states"),
        )
    )


def variant_position_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate regulatory scores over each variant's span, including all deleted bases."""
    scores = (
        read_release(spark, folder, remm())
        .groupBy("chromosome", "start")
        .agg(F.max("probability").alias("probability"))
        .dropna()
    )
    variants, positions = materialize_all(_population_variants(spark, folder), scores)
    return (
        overlap_join(
            variants, positions.withColumn("end", F.col("start")), POSITION_BIN_BITS
        )
        .groupBy(*SPAN_KEY)
        .agg(
            F.count("*").alias("scored_positions"),
            F.max("probability").alias("max_probability"),
            F.avg("probability").alias("mean_probability"),
        )
    )


def dnase_state_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bases that overlap open chromatin per cell line and chromatin state.

    Both sides are merged into disjoint regions first, so summing overlaps does not double count.
    """
    segments = views.chromatin_segments(spark, folder).filter("state_name IS NOT NULL")
    observation = Observation()
    regions, open_regions = materialize_all(
        merge_intervals(segments, TRACK).observe(observation, estimate_bin_bits()),
        merge_intervals(views.read_open_chromatin(spark, folder)),
    )
    overlap_length = "least(`end`, right_end) - greatest(start, right_start) + 1"
    return (
        overlap_join(regions, open_regions, observation.get["bin_bits"], keep_left=True)
        .groupBy(*TRACK)
        .agg(
            F.expr("sum(IF(right_start IS NULL, `end` - start + 1, 0)) AS state_bases"),
            F.expr(f"sum(IF(right_start IS NULL, 0, {overlap_length})) AS open_bases"),
        )
        .selectExpr("*", "open_bases / state_bases AS open_share")
    )


def merged_enhancers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge enhancers across cell lines, counting the supporting segments and files per region."""
    segments_by_start = (
        views.chromatin_segments(spark, folder)
        .filter(IS_ENHANCER)
        .groupBy("chromosome", "start", "file_name")
        .agg(F.max("end").alias("end"), F.count_distinct("end").alias("segments"))
    )
    return (
        label_regions(segments_by_start)
        .groupBy("chromosome", F.col("region_start").alias("start"))
        .agg(
            F.max("end").alias("end"),
            F.sum("segments").alias("segment_count"),
            F.count_distinct("file_name").cast("int").alias("file_count"),
        )
    )


def open_chromatin_mutations(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct somatic mutations and mutated samples per open-chromatin region.

    A region with distinct mutations in many samples is a candidate cancer regulatory element.
    """
    mutations = (
        read_release(spark, folder, cosmic_noncoding())
        .filter("chromosome IS NOT NULL AND start BETWEEN 1 AND `end`")
        .select(*INTERVAL_KEY, "GENOMIC_MUTATION_ID", "SAMPLE_NAME")
    )
    open_regions = merge_intervals(views.read_open_chromatin(spark, folder))
    return (
        overlap_join(*materialize_all(mutations, open_regions))
        .groupBy(
            "chromosome",
            F.col("right_start").alias("start"),
            F.col("right_end").alias("end"),
        )
        .agg(
            F.count_distinct("GENOMIC_MUTATION_ID").alias("mutation_count"),
            F.count_distinct("SAMPLE_NAME").alias("sample_count"),
        )
    )


def _transcription_start_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Return human transcription start sites (``tss``), keeping the lowest gene ID per site."""
    tss_expr = "CASE orientation WHEN '+' THEN start WHEN '-' THEN `end` END AS tss"
    placements = views.read_primary_placements(spark, folder).filter(
        F.col("taxon") == HUMAN_TAXON
    )
    gene_chroms = (
        views.read_all_genes(spark, folder).select("gene_id", "chromosome").dropna()
    )
    return (
        lookup(
            placements.selectExpr("gene_id", tss_expr).dropna(),
            gene_chroms,
            ["gene_id"],
            "inner",
        )
        .groupBy("chromosome", "tss")
        .agg(F.min("gene_id").alias("gene_id"))
    )


def nearest_gene(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each open-chromatin cluster to the gene with the nearest transcription start site."""
    clusters, tss_intervals = materialize_all(
        views.read_open_chromatin(spark, folder).select(*INTERVAL_KEY).distinct(),
        nearest_site_intervals(_transcription_start_sites(spark, folder), "tss"),
    )
    clamped = clamp_to_site_range(
        clusters.selectExpr("*", "struct(*) AS cluster"), tss_intervals, "tss"
    )
    distance_expr = "greatest(0, cluster.start - tss, tss - cluster.`end`)"
    candidate_expr = (
        f"IF(tss IS NULL, NULL, struct({distance_expr} AS distance, gene_id, tss))"
    )
    return (
        overlap_join(clamped, tss_intervals, bin_bits=12, keep_left=True)
        .groupBy("cluster")
        .agg(F.expr(f"min({candidate_expr}) AS nearest"))
        .select("cluster.*", "nearest.gene_id", "nearest.tss", "nearest.distance")
    )
