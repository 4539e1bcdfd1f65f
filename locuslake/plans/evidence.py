"""Compare variant classifications across sources, versions and changes at the same residue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.datasets import hgmd
from locuslake.datasets.spec import Dataset
from locuslake.datasets.variants import intervar
from locuslake.functions.genomic import VARIANT_KEY, is_anchored_indel
from locuslake.functions.lists import first_token
from locuslake.operators.alleles import with_dashed_alleles
from locuslake.operators.filters import filter_complete_keys, filter_primary_chromosomes
from locuslake.operators.joins import lookup
from locuslake.operators.unions import union_with_source
from locuslake.plans.clinical import (
    BENIGN,
    PATHOGENIC,
    filter_latest_release,
    pathogenicity_labels,
)
from locuslake.plans.loading import LoadOptions, load_release, read_release
from locuslake.runtime.workspace import materialize, table_path
from locuslake.sinks.parquet import write_parquet
from locuslake.sources import views

# Pathogenic and benign class labels, as spelled by ClinVar, InterVar and HGMD.
PATHOGENIC_CLASSES = (*PATHOGENIC, "Likely pathogenic", "DM")
BENIGN_CLASSES = (*BENIGN, "Likely benign")


def _classes(where: str) -> Column:
    return F.expr(f"sort_array(collect_set(IF({where}, variant_class, NULL)))")


def hgmd_version_diff(
    spark: SparkSession,
    folder: str,
    older: str = hgmd.VERSIONS[-2],
    newer: str = hgmd.CURRENT_VERSION,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the mutations added, withdrawn or reclassified between two HGMD versions.

    Both versions are loaded in one pass over the archives, and corrupt archives are reported as in
    any other load. A mutation's location comes from its first record (sorted nulls last) in the
    latest version that contains it.
    """
    old_table, new_table = (
        hgmd.hgmd_variant(version).tables[0] for version in (older, newer)
    )
    dataset = Dataset(
        hgmd.DELIVERY,
        [old_table] if older == newer else [old_table, new_table],
        file_by_file=True,
    )
    records = load_release(
        spark, folder, dataset, output, LoadOptions(strict=strict)
    ).rows("version")
    in_old, in_new = (f"version = '{table.name}'" for table in (old_table, new_table))
    location_columns = [*VARIANT_KEY, "symbol"]
    nulls_last = ", ".join(f"{name} IS NULL, {name}" for name in location_columns)
    change_sql = """CASE WHEN old_classes IS NULL THEN 'added' WHEN new_classes IS NULL THEN 'withdrawn'
        WHEN old_classes <> new_classes THEN 'reclassified' END AS change"""
    changes = (
        records.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.when(F.expr(f"any({in_old})"), _classes(in_old)).alias("old_classes"),
            F.when(F.expr(f"any({in_new})"), _classes(in_new)).alias("new_classes"),
            F.expr(f"min(struct({in_old}, {nulls_last})) AS first"),
        )
        .selectExpr(
            "id",
            change_sql,
            "old_classes",
            "new_classes",
            *(f"first.{name}" for name in location_columns),
        )
        .filter("change IS NOT NULL")
    )
    return write_parquet(changes, table_path(spark, output, f"hgmd_{older}_to_{newer}"))


def _clinical_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest release's primary significances.

    Indels are converted to dash notation to match the other sources.
    """
    records = filter_complete_keys(
        filter_latest_release(views.clinical_records(spark, folder))
    )
    classes = records.select(
        *VARIANT_KEY, first_token("clnsig", "|").alias("variant_class")
    )
    dashed_indels = with_dashed_alleles(classes.filter(is_anchored_indel())).select(
        "chromosome",
        "dashed_start",
        "dashed_reference",
        "dashed_alternate",
        "variant_class",
    )
    return classes.filter(~is_anchored_indel()).union(dashed_indels)


def classification_concordance(spark: SparkSession, folder: str) -> DataFrame:
    """Report concordance for variants classified by at least two of ClinVar, HGMD and InterVar.

    The ``verdict`` is ``conflict`` if a variant is classified as both pathogenic and benign, even
    within one source. The sources are unioned and aggregated once instead of being joined.
    """
    hgmd_records = load_release(spark, folder, hgmd.hgmd_variant()).rows()
    intervar_records = read_release(spark, folder, intervar())
    sources = {
        "clinvar": _clinical_classes(spark, folder),
        "hgmd": hgmd_records.select(*VARIANT_KEY, "variant_class"),
        "intervar": intervar_records.selectExpr(
            *VARIANT_KEY, "InterVar_automated AS variant_class"
        ),
    }
    class_columns = [f"{source}_classes" for source in sources]

    def count_sources_with(classes: tuple[str, ...]) -> Column:
        return sum(
            F.arrays_overlap(name, F.lit(list(classes))).cast("int")
            for name in class_columns
        )

    verdict_sql = """CASE WHEN pathogenic_sources * benign_sources > 0 THEN 'conflict'
        WHEN pathogenic_sources > 0 THEN 'pathogenic' WHEN benign_sources > 0 THEN 'benign'
        ELSE 'uncertain' END"""
    return (
        filter_complete_keys(
            filter_primary_chromosomes(union_with_source(sources, "source"))
        )
        .filter("variant_class NOT IN ('', '.')")
        .groupBy(*VARIANT_KEY)
        .agg(
            *(
                _classes(f"source = '{source}'").alias(f"{source}_classes")
                for source in sources
            )
        )
        .filter(sum((F.size(name) > 0).cast("int") for name in class_columns) >= 2)
        .withColumn("pathogenic_sources", count_sources_with(PATHOGENIC_CLASSES))
        .withColumn("benign_sources", count_sources_with(BENIGN_CLASSES))
        .withColumn("verdict", F.expr(verdict_sql))
    )


def pathogenic_residue_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return missense changes at a residue where another variant is known to be pathogenic.

    The ``evidence`` is ``same_change`` if such a variant causes the same amino-acid change, and
    ``same_residue`` otherwise. To avoid a pairwise self-join, pathogenic variants are counted once
    per residue, and each variant's own contribution is then subtracted from those counts.
    """
    residue_key = ["uniprot_id", "residue"]
    change_key = ["uniprot_id", "protein_variant"]
    pathogenic = pathogenicity_labels(views.clinical_records(spark, folder)).filter(
        "label = 1"
    )
    changes_per_variant = (
        filter_complete_keys(views.read_missense_rows(spark, folder))
        .filter("uniprot_id IS NOT NULL")
        .filter(F.col("protein_variant").rlike(r"^[A-Z][0-9]+[A-Z]\z"))
        .withColumn(
            "residue", F.expr("left(protein_variant, length(protein_variant) - 1)")
        )
        .groupBy(*VARIANT_KEY, *residue_key)
        .agg(F.sort_array(F.collect_set("protein_variant")).alias("made"))
    )
    variants = materialize(
        lookup(changes_per_variant, pathogenic, VARIANT_KEY).withColumn(
            "own", F.expr("nvl(label, 0)")
        )
    )
    # Count variants by their set of amino-acid changes; a residue has at most 26 distinct changes.
    pathogenic_counts = (
        variants.filter("own = 1")
        .groupBy(*residue_key, "made")
        .count()
        .groupBy(*residue_key)
        .agg(F.collect_list(F.struct("made", "count")).alias("kinds"))
    )
    exclude_self_sql = (
        "named_struct('made', k.made, 'count', k.count - IF(k.made = made, own, 0))"
    )
    other_counts_sql = (
        f"filter(transform(kinds, k -> {exclude_self_sql}), k -> k.count > 0)"
    )

    def count_other_variants_sql(predicate: str) -> str:
        return f"aggregate(others, 0L, (n, k) -> n + IF(exists(k.made, c -> {predicate}), k.count, 0))"

    return (
        lookup(variants, pathogenic_counts, residue_key, "inner")
        .selectExpr(
            "*", f"{other_counts_sql} AS others", "explode(made) AS protein_variant"
        )
        .filter("size(others) > 0")
        .withColumn(
            "same_change_count", F.expr(count_other_variants_sql("c = protein_variant"))
        )
        .selectExpr(
            *VARIANT_KEY,
            *change_key,
            "IF(same_change_count > 0, 'same_change', 'same_residue') AS evidence",
            "same_change_count",
            f"{count_other_variants_sql('c <> protein_variant')} AS other_change_count",
            "sort_array(array_distinct(flatten(others.made))) AS pathogenic_changes",
            "own = 1 AS known_pathogenic",
        )
    )
