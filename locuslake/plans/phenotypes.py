"""Phenotype ontology traversal and phenotype-based gene similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.functions.lists import split_list
from locuslake.operators.graphs import shortest_paths
from locuslake.operators.joins import lookup
from locuslake.operators.similarity import find_similar_sets
from locuslake.runtime.parallel import num_shuffle_partitions
from locuslake.runtime.workspace import materialize
from locuslake.sources import views

MIN_SIMILARITY = Fraction(1, 2)
MIN_TERMS = 5


def term_ancestors(terms: DataFrame) -> DataFrame:
    """Pair each term with itself and all its ancestors, with the shortest-path distance to each.

    Parent IDs missing from ``terms`` are ignored, and cycles are handled safely.
    """
    parents = terms.select(
        F.col("term_id").alias("source"),
        F.explode(split_list("parent_ids", "|")).alias("target"),
    )
    edges = parents.join(terms.selectExpr("term_id AS target"), "target", "left_semi")
    self_pairs = terms.selectExpr("term_id", "term_id AS ancestor_id", "0 AS distance")
    return self_pairs.union(shortest_paths(edges))


def phenotype_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ontology's transitive closure, so searching a term also finds its descendants."""
    return term_ancestors(views.phenotype_terms(spark, folder))


def phenotype_information_content(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate gene annotations to ancestor terms and compute each term's information content.

    Terms with fewer annotated genes have higher information content.
    """
    terms = views.phenotype_terms(spark, folder)
    annotations = (
        views.read_gene_phenotypes(spark, folder)
        .select("gene_id", "term_id")
        .distinct()
    )
    # Add a synthetic root with a null ID; its gene count is the total number of annotated genes.
    ancestors = term_ancestors(terms).union(
        terms.selectExpr("term_id", "string(NULL)", "1")
    )

    # A gene has at most one row per term. Partitioning by gene lets the aggregation deduplicate
    # the many ancestors its terms share without another shuffle.
    by_gene = annotations.repartition(num_shuffle_partitions(spark), "gene_id")
    propagated = (
        lookup(by_gene, ancestors, ["term_id"], "inner")
        .groupBy("gene_id", F.col("ancestor_id").alias("term_id"))
        .agg(F.expr("min(distance) = 0 AS is_direct"))
    )
    gene_counts = materialize(
        propagated.groupBy("term_id").agg(
            F.count_if("is_direct").alias("direct_genes"),
            F.count("*").alias("total_genes"),
        )
    )
    annotated_gene_count = gene_counts.agg(F.max("total_genes")).scalar()
    return (
        terms.select("term_id")
        .join(gene_counts, "term_id", "left")
        .withColumn(
            "information_content", F.ln(annotated_gene_count / F.col("total_genes"))
        )
        .fillna(0, ["direct_genes", "total_genes"])
    )


def similar_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Find gene pairs with phenotype Jaccard similarity >= 0.5 as candidates for the same panel."""
    annotations = views.read_gene_phenotypes(spark, folder)
    pairs = find_similar_sets(
        annotations, "gene_id", "term_id", MIN_SIMILARITY, MIN_TERMS
    )
    return pairs.toDF("gene_a", "gene_b", "shared_terms", "similarity")
