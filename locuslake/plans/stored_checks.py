"""Post-load data quality checks on stored tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locuslake.datasets import genes, variants
from locuslake.datasets.spec import Dataset
from locuslake.functions.genomic import SPAN_KEY
from locuslake.functions.paths import key_from_filename
from locuslake.operators import counts
from locuslake.operators.filters import filter_not_null
from locuslake.operators.keys import repartition_if_underutilized
from locuslake.operators.unions import union_by_name
from locuslake.plans.loading import load_release, open_dataset, transform_table
from locuslake.runtime.parallel import map_concurrently
from locuslake.runtime.workspace import table_path
from locuslake.sinks.parquet import write_partitioned
from locuslake.sources import views
from locuslake.sources.headers import SOURCE_COLUMN
from locuslake.sources.stored import scan_parquet

# Captures the chromosome in a shard's file name, between the first "chr" and the next dot.
FILENAME_CHROMOSOME_PATTERN = r"chr([^.]*)\."


def count_by_chromosome(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the three largest tables partitioned by chromosome and count rows per partition.

    A primary chromosome with no rows gets a count of 0, which makes missing shards visible.
    """

    def load_and_count(dataset: Dataset) -> DataFrame:
        load_result = load_release(spark, folder, dataset.by_chromosome(), output)
        ((table_name, stored_df),) = load_result.tables.items()
        return counts.count_by_chromosome(stored_df).select(
            F.lit(table_name).alias("table_name"), "*"
        )

    datasets = [
        variants.dbnsfp_variant(),
        variants.gnomad(),
        variants.alphamissense_hg38(),
    ]
    partition_counts_df = union_by_name(
        map_concurrently(spark, load_and_count, datasets)
    )
    table_total = F.sum("row_count").over(Window.partitionBy("table_name"))
    return partition_counts_df.withColumn("table_rows", table_total)


def compare_partition_counts(df: DataFrame, partition_column: str) -> DataFrame:
    """Compare row counts by partition value with row counts by the ``chromosome`` column."""
    grouped = df.groupBy(
        F.col(partition_column).alias("filed"), F.col("chromosome").alias("own")
    )
    unpivot_expr = """stack(2,
        filed, count, 0L, IF(own <=> filed, 0L, count),
        own, 0L, count, 0L) AS (chromosome, filed_rows, own_rows, misplaced_rows)"""
    status_expr = """CASE WHEN own_rows = 0 THEN 'layout_only'
        WHEN filed_rows = 0 THEN 'data_only' ELSE 'both' END"""
    return (
        grouped.count()
        .selectExpr(unpivot_expr)
        .filter("chromosome IS NOT NULL")
        .groupBy("chromosome")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("filed_rows", "own_rows", "misplaced_rows")
            )
        )
        .withColumn("status", F.expr(status_expr))
    )


def partition_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write shards partitioned by the chromosome in their file names and check it against the rows.

    Misplaced rows are those that a reader would miss when pruning by file name.
    """

    def audit_dataset(dataset: Dataset) -> DataFrame:
        (table,) = dataset.tables
        source = open_dataset(spark, folder, dataset)
        df = transform_table(
            table, source.fields(table.text, table.files, list(table.columns))
        )
        keyed_df = df.withColumn(
            "filed_under", key_from_filename(SOURCE_COLUMN, FILENAME_CHROMOSOME_PATTERN)
        )
        path = table_path(spark, output, f"{table.name}_as_filed")
        repartitioned_df = repartition_if_underutilized(
            keyed_df.drop(SOURCE_COLUMN), source.scan(), by="filed_under"
        )
        stored_df = write_partitioned(repartitioned_df, path, by="filed_under")
        return compare_partition_counts(stored_df, "filed_under").select(
            F.lit(table.name).alias("dataset"), "*"
        )

    sharded_datasets = [variants.annovar_genome(), variants.cadd_splice()]
    return union_by_name(map_concurrently(spark, audit_dataset, sharded_datasets))


def chosen_chromosomes(
    spark: SparkSession, folder: str, output: str | None = None, chromosomes: str = "2?"
) -> DataFrame:
    """Write population frequencies by chromosome and read back the partitions matching a glob."""
    frequencies_df = views.frequencies(spark, folder, views.GNOMAD).select(
        *SPAN_KEY, "af"
    )
    path = table_path(spark, output, "gnomad_af")
    write_partitioned(
        repartition_if_underutilized(frequencies_df, scan=frequencies_df), path
    )
    return scan_parquet(spark, path, chromosomes, frequencies_df.schema)


def preview_frequencies(spark: SparkSession, folder: str, rows: int = 5) -> DataFrame:
    """Return the first population frequency rows in key order, to spot-check a new load."""
    columns = [*SPAN_KEY, "af"]
    frequencies_df = views.frequencies(spark, folder, views.GNOMAD).select(columns)
    return counts.preview(frequencies_df, rows, order_by=columns)


def genes_with_aliases(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the human gene table and read back the genes that have aliases."""
    stored_df = load_release(spark, folder, genes.gene_info(), output).rows()
    gene_names_df = stored_df.selectExpr(
        "GeneID AS gene_id", "Symbol AS symbol", "alias"
    )
    return filter_not_null(gene_names_df, "alias")
