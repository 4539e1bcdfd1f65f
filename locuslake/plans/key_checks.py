"""Data quality checks on the shared variant key, within and across sources."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.functions.genomic import (
    SPAN_KEY,
    VARIANT_KEY,
    is_acgt_sequence,
    on_primary_chromosome,
)
from locuslake.functions.sqltext import literal_array
from locuslake.operators.filters import filter_complete_keys, filter_primary_chromosomes
from locuslake.operators.joins import lookup
from locuslake.operators.keys import harmonize_key
from locuslake.operators.labels import LabelSet
from locuslake.operators.values import nullify_marker
from locuslake.runtime.workspace import table_path
from locuslake.sinks.parquet import write_partitioned
from locuslake.sources import views
from locuslake.sources.landing import landing_table

BASES = ("A", "C", "G", "T")
PURINES = ("A", "G")

# HyperLogLog sketches with 2**14 registers have a standard error of about 0.8%.
SKETCH_BITS = 14


def key_status() -> Column:
    """Return the first key rule that a ``views.read_source_keys`` row violates, or ``ok``."""

    def violates(rule: Column) -> Column:
        return ~rule.eqNullSafe(True)

    def is_allele(name: str) -> Column:
        return (F.col(name) == "-") | is_acgt_sequence(name)

    return (
        F.when(violates(on_primary_chromosome()), "bad_chromosome")
        .when(violates(F.expr("start >= 1")), "bad_start")
        .when(violates(F.expr("NOT has_end OR `end` >= start")), "bad_end")
        .when(violates(is_allele("reference") & is_allele("alternate")), "bad_allele")
        .when(F.expr("reference = alternate"), "no_change")
        .otherwise("ok")
    )


def key_contract_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate every variant source against the key contract and count its rows by status.

    Writes both partitions of ``audited_keys`` in one pass: ``outcome=accepted`` holds the keys of
    valid rows, and ``outcome=quarantine`` holds the raw key fields of invalid rows.
    """
    audited = views.read_source_keys(spark, folder).withColumn("status", key_status())
    rows = audited.selectExpr(
        "source",
        "status",
        *(f"IF(status = 'ok', `{name}`, NULL) AS `{name}`" for name in SPAN_KEY),
        *(f"IF(status = 'ok', NULL, raw_{name}) AS raw_{name}" for name in SPAN_KEY),
        "IF(status = 'ok', 'accepted', 'quarantine') AS outcome",
    )
    stored = write_partitioned(
        rows, table_path(spark, output, "audited_keys"), by="outcome"
    )
    return stored.groupBy("source", "status").agg(F.count("*").alias("row_count"))


def duplicate_variant_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Predictor keys that occur more than once and would multiply rows in a join.

    ``version_count`` tells plain copies (1) from conflicts. The repeated keys are found from the
    key columns alone. Their rows are then compared by a SHA-256 of the other fields, so no shuffle
    carries a whole wide row.
    """
    raw_variants = landing_table(spark, folder, "dbnsfp_variants")
    key_fields = list(views.VARIANT_KEY_MAPPING.values())
    payload = ", ".join(name for name in raw_variants.columns if name not in key_fields)
    hashed = raw_variants.selectExpr(
        *key_fields,
        "genename",
        f"unhex(sha2(to_json(array({payload})), 256)) AS version",
    )
    keyed = filter_complete_keys(
        harmonize_key(nullify_marker(hashed, "."), views.VARIANT_KEY_MAPPING)
    )
    key_counts = keyed.groupBy(*VARIANT_KEY).agg(F.count("*").alias("row_count"))
    return (
        lookup(
            keyed,
            key_counts.filter("row_count > 1"),
            VARIANT_KEY,
            "inner",
            counts="row_count",
        )
        .distinct()
        .groupBy(*VARIANT_KEY, "row_count")
        .agg(
            F.count("*").alias("version_count"),
            F.sort_array(F.collect_set("genename")).alias("genes"),
        )
    )


def reference_base_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find positions with conflicting reference bases, a sign of a wrong assembly or an offset."""
    keys = views.read_source_keys(spark, folder)
    sources = LabelSet.of(keys, "source")
    is_single_base = F.col("reference").isin(*BASES, *map(str.lower, BASES))
    base_counts = ", ".join(
        f"count_if(reference IN ('{base}', '{base.lower()}'))" for base in BASES
    )
    bases = literal_array(BASES)
    return (
        filter_primary_chromosomes(keys)
        .filter(is_single_base & (F.col("start") >= 1))
        .groupBy("chromosome", "start")
        .agg(
            F.expr(f"array({base_counts}) AS tallies"),
            sources.collect().alias("sources"),
            F.count("*").alias("row_count"),
        )
        .filter("array_max(tallies) < row_count")
        .select(
            "chromosome",
            "start",
            F.expr(f"filter({bases}, (base, i) -> tallies[i] > 0) AS bases"),
            sources.members("sources").alias("sources"),
            "row_count",
            F.expr(
                f"{bases}[array_position(tallies, array_max(tallies)) - 1] AS majority_base"
            ),
        )
    )


def provider_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count variants by the exact combination of sources that contain them."""
    keys = views.read_source_keys(spark, folder)
    sources = LabelSet.of(keys, "source")
    return (
        filter_complete_keys(keys)
        .groupBy(*VARIANT_KEY)
        .agg(sources.collect().alias("held_by"))
        .groupBy("held_by")
        .agg(F.count("*").alias("variant_count"))
        .select(
            F.array_join(sources.members("held_by"), "+").alias("sources"),
            sources.size("held_by").alias("source_count"),
            "variant_count",
        )
    )


def transition_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each source's transition/transversion (Ti/Tv) ratio over distinct substitutions.

    The ratio is about 2 for observed human variants and 0.5 for all possible substitutions. Drift
    between releases suggests swapped columns or variant calling errors.
    """
    keys = views.read_source_keys(spark, folder)
    sources = LabelSet.of(keys, "source")
    ref, alt = F.col("reference"), F.col("alternate")
    return (
        filter_complete_keys(filter_primary_chromosomes(keys))
        .filter(ref.isin(*BASES) & alt.isin(*BASES) & (ref != alt))
        .groupBy(*VARIANT_KEY)
        .agg(sources.collect().alias("held_by"))
        .groupBy(
            "held_by", (ref.isin(*PURINES) == alt.isin(*PURINES)).alias("is_transition")
        )
        .count()
        .withColumn("source", F.explode(sources.members("held_by")))
        .groupBy("source")
        .agg(
            F.expr("sum(IF(is_transition, count, 0)) AS transitions"),
            F.expr("sum(IF(is_transition, 0, count)) AS transversions"),
        )
        .withColumn("ratio", F.try_divide("transitions", "transversions"))
    )


def approx_distinct_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct variant counts per source and chromosome, with totals labeled ``all``.

    HyperLogLog sketches avoid shuffling the keys. Each row is added to one sketch, and totals are
    computed by merging sketches.
    """
    keys = filter_complete_keys(
        filter_primary_chromosomes(views.read_source_keys(spark, folder))
    )
    sketches = keys.groupBy("source", "chromosome").agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(F.xxhash64(*VARIANT_KEY), SKETCH_BITS).alias("sketch"),
    )
    totals = sketches.cube("source", "chromosome").agg(
        F.sum("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"),
    )
    return totals.fillna("all", ["source", "chromosome"]).selectExpr(
        "source",
        "chromosome",
        "row_count",
        "least(estimate, row_count) AS distinct_variants",
    )
