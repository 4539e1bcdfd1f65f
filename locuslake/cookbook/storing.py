"""Examples of writing tables and verifying the output."""

from pyspark.sql import DataFrame, SparkSession

from locuslake.functions.genomic import INTERVAL_KEY, VARIANT_KEY
from locuslake.operators import counts
from locuslake.operators.unions import union_with_source
from locuslake.runtime.workspace import table_path
from locuslake.sinks import parquet
from locuslake.sources import views
from locuslake.sources.stored import list_partitions


def stored_annotations(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a table the default way: in parallel, overwriting any existing table."""
    df = views.read_gene_phenotypes(spark, folder).select(
        "gene_id", "term_id", "disease_id"
    )
    return parquet.write_parquet(df, table_path(spark, output, "gene_terms"))


def stored_row_count(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a table and count its rows; the count reads only the Parquet footers."""
    return counts.count_rows(stored_annotations(spark, folder, output))


def genes_in_one_file(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a small table as a single file for other tools to download."""
    genes_df = views.read_human_genes(spark, folder).select(
        "gene_id", "symbol", "chromosome"
    )
    return parquet.write_single_file(
        genes_df, table_path(spark, output, "gene_symbols")
    )


def clusters_by_chromosome(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a table partitioned by chromosome to enable partition pruning."""
    clusters_df = views.read_open_chromatin(spark, folder).select(*INTERVAL_KEY)
    return parquet.write_partitioned(clusters_df, table_path(spark, output, "clusters"))


def chromosomes_in_the_layout(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a partitioned table and list its chromosome partitions."""
    path = table_path(spark, output, "segments")
    parquet.write_partitioned(
        views.chromatin_segments(spark, folder).select(*INTERVAL_KEY), path
    )
    return list_partitions(spark, path)


def chromosomes_in_the_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct chromosomes and contigs in a release."""
    return counts.distinct_values(
        views.read_predictor_rows(spark, folder), "chromosome"
    )


def missense_bundle(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one table per file set of a release, named after the set, and return their union."""
    columns = [*VARIANT_KEY, "am_pathogenicity"]
    tables = {
        f"missense_{file_set}": views.read_missense_rows(
            spark, folder, file_set
        ).select(columns)
        for file_set in ("hg38", "isoforms")
    }
    written_tables = parquet.write_tables(
        spark, tables, table_path(spark, output, "missense")
    )
    return union_with_source(written_tables, "table_name")
