"""Predictor release analyses: verdicts, quality metrics, and per-gene and genome-wide scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.datasets.variants import clinmave
from locuslake.functions.genomic import VARIANT_KEY
from locuslake.functions.sqltext import literal_array
from locuslake.functions.votes import DAMAGE
from locuslake.operators import consensus
from locuslake.operators.filters import filter_canonical, filter_complete_keys
from locuslake.operators.joins import lookup
from locuslake.operators.latest import top_n_per_group
from locuslake.operators.ranks import exact_median, with_cume_dist
from locuslake.operators.unions import constant_row
from locuslake.operators.values import cast_column_types, nullify_marker
from locuslake.plans.clinical import pathogenicity_labels
from locuslake.plans.loading import read_release
from locuslake.runtime.workspace import materialize
from locuslake.sources import views

PERCENTS = (1, 5, 25, 50, 75, 95, 99)
# percentile_approx accuracy: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def max_scores_per_variant(rows: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Return the maximum of each score per variant, dropping rows with an incomplete key."""
    max_exprs = (F.max(name).alias(name) for name in score_cols)
    return filter_complete_keys(rows).groupBy(*VARIANT_KEY).agg(*max_exprs)


def _read_canonical_gene_rows(spark: SparkSession, folder: str) -> DataFrame:
    canonical = filter_canonical(views.read_predictor_rows(spark, folder))
    return filter_complete_keys(canonical).filter("genename IS NOT NULL")


def canonical_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per variant and canonical transcript, with transcript-level scores."""
    list_cols = ["ensembl_transcriptid", "sift_score", "provean_score", "sift_pred"]
    rows = consensus.explode_canonical_transcripts(
        views.read_predictor_rows(spark, folder), list_cols
    )
    selected = rows.select(*VARIANT_KEY, "genename", "transcript_no", *list_cols)
    cleaned = nullify_marker(selected, ".", except_=VARIANT_KEY)
    typed = cast_column_types(
        cleaned, {"sift_score": "double", "provean_score": "double"}
    )
    return typed.withColumnRenamed("ensembl_transcriptid", "transcript_id")


def predictor_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-predictor verdicts underlying each variant's consensus count."""
    rows = views.read_predictor_rows(spark, folder)
    predictors = consensus.predictor_columns(rows)
    output_cols = {
        name: name.removesuffix(consensus.PREDICTOR_TAG) for name in predictors
    }
    return consensus.with_verdicts(rows, output_cols).select(
        *VARIANT_KEY, *output_cols.values()
    )


def _count_call_patterns(
    rows: DataFrame, predictors: Sequence[str], *by: str
) -> DataFrame:
    """Count ``rows`` per ``by`` key and ``calls``, an array of nullable is-damaging predictor flags.

    Twelve predictors give at most 3**12 patterns regardless of row count, so downstream
    aggregations are cheap. A zero-weight placeholder row ensures the result is never empty.
    """
    verdicts = consensus.with_verdicts(rows, dict(zip(predictors, predictors)))
    calls_sql = ", ".join(f"{name} = '{DAMAGE}'" for name in predictors)
    null_calls_sql = f"array_repeat(boolean(NULL), {len(predictors)})"
    placeholder_row = constant_row(
        rows.sparkSession, *["NULL"] * len(by), null_calls_sql, "0"
    )
    grouped = verdicts.selectExpr(*by, f"array({calls_sql}) AS calls").groupBy(
        *by, "calls"
    )
    return grouped.agg(F.count("*").alias("weight")).union(placeholder_row)


def _conditional_weight_sums(**conditions: str) -> list[Column]:
    return [
        F.expr(f"sum(IF({cond}, weight, 0)) AS {name}")
        for name, cond in conditions.items()
    ]


def predictor_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise predictor agreement to identify redundant votes in the consensus."""
    rows = filter_canonical(views.read_predictor_rows(spark, folder))
    predictors = sorted(consensus.predictor_columns(rows))
    count_exprs = _conditional_weight_sums(
        both_count="(call_a = call_b) IS NOT NULL",
        agree_count="call_a = call_b",
        both_damaging="call_a AND call_b",
    )
    return (
        _count_call_patterns(rows, predictors)
        # A non-outer explode would push an empty-array filter to the scan, recomputing every vote.
        .selectExpr("*", "posexplode_outer(calls) AS (b, call_b)")
        .selectExpr("*", "posexplode(slice(calls, 1, b)) AS (a, call_a)")
        .groupBy("a", "b")
        .agg(*count_exprs)
        .selectExpr(
            f"{literal_array(predictors)}[a] AS predictor_a",
            f"{literal_array(predictors)}[b] AS predictor_b",
            "* EXCEPT (a, b)",
            "try_divide(agree_count, both_count) AS agreement",
        )
    )


def predictor_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each predictor and the consensus against the latest clinical assertions."""
    rows = filter_complete_keys(
        filter_canonical(views.read_predictor_rows(spark, folder))
    )
    predictors = consensus.predictor_columns(rows)
    labels = pathogenicity_labels(views.clinical_records(spark, folder))
    predictions = rows.select(
        *VARIANT_KEY, consensus.CANONICAL_FLAGS_COLUMN, *predictors
    )
    labeled = lookup(predictions, labels, VARIANT_KEY, "inner")

    vote_count = "size(array_compact(calls))"
    damaging_count = "size(filter(calls, call -> call))"
    majority_vote = f"IF({vote_count} > 0, 2 * {damaging_count} >= {vote_count}, NULL)"
    count_exprs = _conditional_weight_sums(
        tp="call AND label = 1",
        fp="call AND label = 0",
        fn="NOT call AND label = 1",
        tn="NOT call AND label = 0",
    )
    return (
        _count_call_patterns(labeled, predictors, "label")
        .selectExpr(
            "*", f"posexplode(array_append(calls, {majority_vote})) AS (place, call)"
        )
        .groupBy("place")
        .agg(*count_exprs)
        .selectExpr(
            f"{literal_array([*predictors, 'consensus'])}[place] AS predictor",
            "* EXCEPT (place)",
            "try_divide(tp, tp + fn) AS sensitivity",
            "try_divide(tn, tn + fp) AS specificity",
        )
    )


def gene_damage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize predicted damage and exact median CADD for each gene's possible coding variants."""
    variants = materialize(
        consensus.with_verdict_counts(_read_canonical_gene_rows(spark, folder))
        .groupBy("genename", *VARIANT_KEY)
        .agg(
            F.expr("max(try_divide(damage_count, verdict_count)) AS share"),
            F.expr("max(cadd_phred) AS cadd_phred"),
        )
        .drop(*VARIANT_KEY)
    )
    summary = variants.groupBy("genename").agg(
        F.expr("count(*) AS variant_count"),
        F.expr("count(share) AS voted_count"),
        F.expr("count_if(share >= 0.5) AS damaging_count"),
        F.expr("avg(share) AS mean_share"),
    )
    medians = exact_median(variants, "genename", "cadd_phred")
    return summary.join(medians, "genename", "left").withColumnRenamed(
        "median", "median_cadd"
    )


def top_variants_per_gene(
    spark: SparkSession, folder: str, count: int = 5
) -> DataFrame:
    """Return the top ``count`` variants per gene by CADD score."""
    scored = (
        _read_canonical_gene_rows(spark, folder)
        .groupBy("genename", *VARIANT_KEY)
        .agg(F.max("cadd_phred").alias("cadd_phred"))
        .filter("cadd_phred IS NOT NULL")
    )
    top_variants = top_n_per_group(
        scored, "genename", [F.desc("cadd_phred"), *VARIANT_KEY], count
    )
    return top_variants.select("genename", "place", *VARIANT_KEY, "cadd_phred")


def rank_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize CADD and REVEL scores to their cumulative distribution across variants."""
    rank_cols = {"cadd_phred": "cadd_rank", "revel_score": "revel_rank"}
    variants = materialize(
        max_scores_per_variant(
            views.read_predictor_rows(spark, folder), list(rank_cols)
        )
    )
    output_cols = (
        name for score_and_rank in rank_cols.items() for name in score_and_rank
    )
    return with_cume_dist(variants, rank_cols).select(*VARIANT_KEY, *output_cols)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each score's genome-wide quantiles in a single pass, for choosing thresholds."""
    quantiles_sql = ", ".join(str(percent / 100) for percent in PERCENTS)
    summary_exprs = (
        f"""struct('{name}' AS score_name, count({name}) AS value_count,
            percentile_approx({name}, array({quantiles_sql}), {QUANTILE_ACCURACY}) AS estimates)"""
        for name in views.PREDICTOR_SCORES
    )
    return (
        views.read_predictor_rows(spark, folder)
        .agg(F.expr(f"array({', '.join(summary_exprs)}) AS summaries"))
        .selectExpr("inline(summaries)")
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .selectExpr(
            "score_name",
            f"array{PERCENTS}[place] AS percent",
            "value_count",
            "estimate",
        )
    )


def assay_concordance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson correlation between CADD and functional assay scores per gene.

    Assays are independent of the clinical assertions on which many predictors were trained.
    """
    assay_scores = (
        filter_complete_keys(read_release(spark, folder, clinmave()))
        .filter(
            "gene_name <> '' AND Functional_score IS NOT NULL AND NOT isnan(Functional_score)"
        )
        .groupBy("gene_name", *VARIANT_KEY)
        .agg(F.avg("Functional_score").alias("function"))
    )
    cadd_scores = (
        views.read_predictor_rows(spark, folder)
        .select(*VARIANT_KEY, "cadd_phred")
        .dropna()
    )
    stddev_product = F.stddev_pop("function") * F.stddev_pop("score")
    correlation = F.try_divide(F.covar_pop("function", "score"), stddev_product)
    return (
        lookup(cadd_scores, assay_scores, VARIANT_KEY, "inner")
        .groupBy("gene_name", *VARIANT_KEY, "function")
        .agg(F.max("cadd_phred").alias("score"))
        .groupBy("gene_name")
        .agg(F.count("*").alias("variant_count"), correlation.alias("correlation"))
    )
