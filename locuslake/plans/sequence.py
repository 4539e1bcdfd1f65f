"""Reference allele validation and indel left-alignment against the reference genome."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.functions.evaluation import prevent_filter_pushdown
from locuslake.functions.genomic import VARIANT_KEY
from locuslake.operators.alleles import common_prefix_length
from locuslake.operators.filters import filter_complete_keys
from locuslake.operators.joins import lookup
from locuslake.operators.sequence import (
    UNKNOWN_BASE,
    build_genome_tiles,
    shift_left,
    with_reference_bases,
)
from locuslake.operators.unions import union_by_name
from locuslake.runtime.workspace import materialize
from locuslake.sources import views

BASES_PATTERN = r"^[ACGTacgt]+\z"
ALIGNED_COLUMNS = ("aligned_start", "aligned_reference", "aligned_alternate")


def reference_allele_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's variant keys whose reference allele doesn't match the genome.

    Each row includes the genome's allele. ``problem`` is ``no_sequence`` if a base is unknown,
    ``swapped`` if the genome matches the alternate allele, and otherwise ``mismatch``.
    """
    key_counts_df = materialize(
        filter_complete_keys(views.read_source_keys(spark, folder))
        .filter(F.col("reference").rlike(BASES_PATTERN))
        .groupBy("source", *VARIANT_KEY)
        .agg(F.count("*").alias("row_count"))
    )
    genome_df = build_genome_tiles(views.read_sequence_chunks(spark, folder))
    has_unknown_base = f"contains(bases, '{UNKNOWN_BASE}')"
    return (
        with_reference_bases(key_counts_df, genome_df, "start", "length(reference)")
        .filter("bases <> upper(reference)")
        .selectExpr(
            "source",
            *VARIANT_KEY,
            f"IF({has_unknown_base}, NULL, bases) AS genome_allele",
            f"""CASE WHEN {has_unknown_base} THEN 'no_sequence'
                WHEN bases = upper(alternate) THEN 'swapped' ELSE 'mismatch' END AS problem""",
            "row_count",
        )
    )


def _reported_indels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct variant keys whose alleles differ in length.

    ``old`` and ``new`` hold the normalized alleles: uppercase, with ``-`` as an empty string.
    """

    def normalize_allele(column: str) -> Column:
        uppercased = F.when(F.col(column).rlike(BASES_PATTERN), F.upper(column))
        return uppercased.when(F.col(column) == "-", "")

    source_views = (views.clinical_records, views.frequencies, views.indel_calls)
    keys_df = union_by_name(
        view(spark, folder).select(*VARIANT_KEY) for view in source_views
    )
    return (
        filter_complete_keys(keys_df)
        .select(
            "*",
            prevent_filter_pushdown(
                old=normalize_allele("reference"), new=normalize_allele("alternate")
            ),
        )
        .filter("length(old) <> length(new)")
        .distinct()
    )


def left_align_indels(spark: SparkSession, folder: str) -> DataFrame:
    """Left-align indels so that equivalent representations share a key.

    Only rows with ``status`` ``ok`` are aligned. The others overlap unknown bases
    (``no_sequence``), don't match the genome (``mismatch``) or also substitute bases (``complex``).
    Empty aligned alleles are written as ``-``, and insertions are anchored at the preceding base.
    """
    genome_df = build_genome_tiles(views.read_sequence_chunks(spark, folder))
    indels_df = materialize(_reported_indels(spark, folder))
    is_deletion = "length(old) > length(new)"
    status_expr = f"""CASE WHEN contains(bases, '{UNKNOWN_BASE}') THEN 'no_sequence'
        WHEN NOT startswith(bases, old) THEN 'mismatch'
        WHEN NOT endswith(long, substr(short, prefix + 1)) THEN 'complex' ELSE 'ok' END AS status"""
    classified_df = materialize(
        with_reference_bases(indels_df, genome_df, "start", "greatest(length(old), 1)")
        .selectExpr(
            "*",
            f"IF({is_deletion}, old, new) AS long",
            f"IF({is_deletion}, new, old) AS short",
        )
        .select(
            "*",
            prevent_filter_pushdown(
                prefix=F.expr(common_prefix_length("long", "short"))
            ),
        )
        .selectExpr(
            *VARIANT_KEY,
            status_expr,
            f"{is_deletion} AS deletes",
            "try_add(start, IF(old = '', 1, prefix)) AS position",
            "substr(long, prefix + 1, length(long) - length(short)) AS change",
        )
    )
    aligned_df = shift_left(
        classified_df.filter("status = 'ok'"), genome_df
    ).selectExpr(
        *VARIANT_KEY,
        "status",
        "IF(deletes, position, position - 1) AS aligned_start",
        "IF(deletes, change, '-') AS aligned_reference",
        "IF(deletes, '-', change) AS aligned_alternate",
    )
    aligned_key = ["chromosome", *ALIGNED_COLUMNS]
    key_counts_df = aligned_df.groupBy(aligned_key).agg(
        F.count("*").alias("spelling_count")
    )
    result_df = union_by_name(
        [
            lookup(aligned_df, key_counts_df, aligned_key),
            classified_df.filter("status <> 'ok'"),
        ]
    )
    return result_df.select(*VARIANT_KEY, "status", *ALIGNED_COLUMNS, "spelling_count")
