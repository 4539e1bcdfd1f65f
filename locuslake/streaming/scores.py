"""Streaming jobs that append scores as new files arrive.

Both jobs are stateless and use Spark's file sink, whose metadata log gives exactly-once output for
each input file across restarts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from locuslake.datasets.proteins import unpivot_substitution_scores
from locuslake.datasets.variants import DBNSFP_COLUMNS, dbnsfp_consensus
from locuslake.functions.genomic import VARIANT_KEY
from locuslake.plans.loading import LoadOptions, open_dataset, transform_table
from locuslake.runtime.workspace import table_path
from locuslake.sources.stored import scan_parquet
from locuslake.streaming.arrivals import (
    FILES_PER_BATCH,
    run_available_now,
    read_field_stream,
    read_landing_stream,
)


def stream_consensus(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    headers: Sequence[str] = tuple(DBNSFP_COLUMNS),
) -> DataFrame:
    """Append the damage consensus for new predictor shards and return the full table."""
    dataset = dbnsfp_consensus()
    (table,) = dataset.tables
    raw_df = read_field_stream(
        spark, folder, dataset.delivery, table.text, headers, files_per_batch
    )
    source_scan = open_dataset(spark, folder, dataset).scan()
    transformed_df = transform_table(
        table, raw_df, LoadOptions(infer_types=False), scan=source_scan
    )
    consensus_df = transformed_df.select(*VARIANT_KEY, "genename", "DamagePredCount")

    path = table_path(spark, output, "damage_consensus")
    writer = consensus_df.writeStream.format("parquet").partitionBy("chromosome")
    run_available_now(writer.option("path", path), path)
    return scan_parquet(spark, path, schema=consensus_df.schema)


def stream_protein_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append substitution scores from new per-protein files and return the full table."""
    files_df = read_landing_stream(spark, folder, "release_files", files_per_batch)
    scores_df = unpivot_substitution_scores(files_df.filter("dataset = 'esm_scores'"))

    path = table_path(spark, output, "protein_substitutions")
    run_available_now(
        scores_df.writeStream.format("parquet").option("path", path), path
    )
    return scan_parquet(spark, path, schema=scores_df.schema)
