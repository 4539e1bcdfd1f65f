"""Gene-level tables and resolution of provider gene names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.datasets import find_dataset
from locuslake.functions.evaluation import prevent_filter_pushdown
from locuslake.functions.genomic import normalize_gene_name
from locuslake.functions.lists import split_list
from locuslake.functions.sqltext import literal_array
from locuslake.operators.graphs import connected_components
from locuslake.operators.joins import lookup
from locuslake.operators.unions import union_by_name
from locuslake.plans.loading import read_release
from locuslake.runtime.parallel import map_concurrently
from locuslake.runtime.workspace import table_path
from locuslake.sinks.parquet import write_parquet
from locuslake.sources import views

# GenCC classifications that support a gene-disease association, strongest first.
SUPPORTING_VALIDITY = ("Definitive", "Strong", "Moderate", "Supportive", "Limited")


def gene_names(genes: DataFrame) -> DataFrame:
    """Return each gene's normalized symbol and aliases, flagging the symbol with ``is_symbol``."""
    names = F.concat(
        F.array("symbol"), F.coalesce(split_list("synonyms", "|"), F.array())
    )
    return (
        genes.select("gene_id", F.posexplode(names).alias("place", "written"))
        .select("*", prevent_filter_pushdown(name=normalize_gene_name("written")))
        .filter("name IS NOT NULL")
        .selectExpr("gene_id", "name", "place = 0 AS is_symbol")
    )


def resolve_gene_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the predictor release's gene names, including outdated ones, to human gene IDs.

    Symbol matches take precedence over alias matches. Ambiguous names get a null ``gene_id``.
    """
    candidates = (
        gene_names(views.read_human_genes(spark, folder))
        .distinct()
        .groupBy("name")
        .agg(
            F.expr("IF(any(is_symbol), 'symbol', 'alias') AS matched_by"),
            F.expr("IF(any(is_symbol), count_if(is_symbol), count(*)) AS candidates"),
            F.expr("max_by(gene_id, is_symbol) AS candidate"),
        )
    )
    predictor_genes = (
        views.read_predictor_rows(spark, folder)
        .filter("genename IS NOT NULL")
        .groupBy("genename")
        .agg(F.count("*").alias("row_count"))
        .withColumn("name", normalize_gene_name("genename"))
    )
    return predictor_genes.join(candidates, "name", "left").selectExpr(
        "genename",
        "row_count",
        "coalesce(matched_by, 'none') AS matched_by",
        "coalesce(candidates, 0) AS candidate_count",
        "IF(candidates = 1, candidate, NULL) AS gene_id",
    )


def gene_annotation_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one row per human gene with its span, transcript and phenotype counts, and RVIS.

    Each provider is aggregated to one row per gene first to avoid join fan-out.
    """
    transcripts = (
        views.read_primary_placements(spark, folder)
        .groupBy("gene_id")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.count_distinct("rna_accession").alias("transcript_count"),
        )
    )
    phenotypes = (
        views.read_gene_phenotypes(spark, folder)
        .groupBy("gene_id")
        .agg(
            F.count_distinct("term_id").alias("term_count"),
            F.count_distinct("disease_id").alias("disease_count"),
        )
    )
    intolerance = (
        read_release(spark, folder, find_dataset("rvis"))
        .groupBy(F.col("GENE").alias("symbol"))
        .agg(F.min("RVIS").alias("rvis"))
    )
    genes = views.read_human_genes(spark, folder).select(
        "gene_id", "symbol", "chromosome"
    )
    count_columns = ["transcript_count", "term_count", "disease_count"]
    annotations = (
        lookup(genes, intolerance, ["symbol"])
        .join(transcripts, "gene_id", "left")
        .join(phenotypes, "gene_id", "left")
        .fillna(0, count_columns)
        .select(*genes.columns, "start", "end", *count_columns, "rvis")
    )
    return write_parquet(annotations, table_path(spark, output, "gene_annotations"))


def gene_disease_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Combine disease evidence from five curated providers into one row per gene symbol.

    ``validity`` is the strongest supporting GenCC classification, and ``other_verdicts`` lists the
    submitted classifications that don't support an association, such as ``Refuted``. A provider's
    columns are null for genes it doesn't list.
    """
    validities = literal_array(SUPPORTING_VALIDITY)
    strongest_rank = (
        f"min(nullif(array_position({validities}, classification_title), 0))"
    )
    non_supporting = (
        f"sort_array(array_except(collect_set(classification_title), {validities}))"
    )
    # Maps each provider to its gene symbol column, followed by its aggregate expressions.
    agg_specs = {
        "gencc": (
            "gene_symbol",
            f"get({validities}, int({strongest_rank}) - 1) AS validity",
            f"{non_supporting} AS other_verdicts",
        ),
        "midb": ("gene", "count(DISTINCT disease) AS inherited_diseases"),
        "morbid_genes": ("Gene_Symbol", "max(Morbid_Score) AS morbid_score"),
        "panelapp_folder": ("Gene_Symbol", "count(DISTINCT file_name) AS panel_count"),
        "cosmic_gene_census": ("Gene_Symbol", "min(Tier) AS cancer_tier"),
    }

    def aggregate_provider(provider: str) -> DataFrame:
        gene_column, *agg_exprs = agg_specs[provider]
        records = read_release(spark, folder, find_dataset(provider))
        by_gene = records.groupBy(normalize_gene_name(gene_column).alias("symbol"))
        return by_gene.agg(*map(F.expr, agg_exprs))

    evidence = union_by_name(map_concurrently(spark, aggregate_provider, agg_specs))
    evidence_aggs = (
        F.max(name).alias(name) for name in evidence.columns if name != "symbol"
    )
    by_symbol = evidence.filter("symbol IS NOT NULL").groupBy("symbol")
    return by_symbol.agg(F.count("*").alias("provider_count"), *evidence_aggs)


def gene_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group human genes connected by shared names; names are unsafe join keys within a group.

    Each gene is linked only to the lowest gene ID for each of its names. This yields the same
    connected components as linking every pair of genes that share a name.
    """
    genes = views.read_human_genes(spark, folder)
    names = gene_names(genes).drop("is_symbol")
    shared_names = (
        names.groupBy("name")
        .agg(F.min("gene_id").alias("a"), F.max("gene_id").alias("last"))
        .filter("a < last")
        .drop("last")
    )
    edges = lookup(names, shared_names, ["name"], "inner").withColumnRenamed(
        "gene_id", "b"
    )
    components = connected_components(edges)
    groups = components.groupBy("component").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    gene_groups = lookup(components, groups, ["component"]).withColumnRenamed(
        "node", "gene_id"
    )
    return genes.join(gene_groups, "gene_id", "left").selectExpr(
        "gene_id",
        "coalesce(first, gene_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )
