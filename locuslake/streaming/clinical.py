"""Streaming jobs for incoming clinical records.

Records can arrive months late or be redelivered, so no watermark is safe and Spark's state store
would grow without bound. State is kept in the stored tables instead.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from locuslake.functions.genomic import VARIANT_KEY
from locuslake.functions.lists import first_token
from locuslake.operators.joins import SideTable
from locuslake.plans.annotation import max_frequency_per_variant
from locuslake.plans.clinical import RECORD_ORDER_COLUMNS
from locuslake.runtime import filesystem
from locuslake.runtime.workspace import table_path
from locuslake.sinks.ledger import Ledger
from locuslake.sinks.merged import MergedTable
from locuslake.sinks.parquet import write_parquet
from locuslake.sources import views
from locuslake.sources.stored import scan_parquet
from locuslake.streaming.arrivals import (
    FILES_PER_BATCH,
    run_available_now,
    read_landing_stream,
)

ANNOTATED_FIELDS = ("record_id", "variation_id", "release_date", *VARIANT_KEY, "clnsig")


def _read_clinical_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    raw_df = read_landing_stream(spark, folder, "clinvar_records", files_per_batch)
    return views.normalize_clinical_records(raw_df)


def append_annotated(
    records_df: DataFrame, frequencies_df: DataFrame, path: str
) -> DataFrame:
    """Append a stream's deduplicated records with their ``gnomad_af`` and return the full table.

    Records with the same ``record_id`` are duplicates. Each micro-batch writes only unseen records
    to its own partition. Replaying a batch after a restart overwrites that partition, so the write
    is idempotent.

    Duplicates share a release date and received date. A ledger tracks which of these date pairs
    each partition contains, so a batch only reads the partitions and rows that match its own dates.
    """
    spark = records_df.sparkSession
    day_key = F.concat_ws("/", "release_date", F.col("received_at").cast("date"))
    records_df = records_df.select(*ANNOTATED_FIELDS, day_key.alias("day"))
    frequency_lookup = SideTable.of(
        max_frequency_per_variant(frequencies_df, "gnomad_af")
    )
    schema = StructType([*records_df.schema, frequency_lookup.rows.schema["gnomad_af"]])
    ledger = Ledger(spark, path)
    days_by_partition = {
        entry["folder"]: set(entry["days"]) for entry in ledger.entries()
    }

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_partition = f"batch={batch_id}"
        new_df = batch_df.distinct()
        days = sorted(day for (day,) in batch_df.select("day").distinct().collect())
        overlapping = {
            name
            for name, stored_days in days_by_partition.items()
            if not stored_days.isdisjoint(days)
        }
        if paths := [
            posixpath.join(path, name) for name in overlapping - {batch_partition}
        ]:
            existing_df = batch_df.sparkSession.read.schema(schema).parquet(*paths)
            new_df = new_df.join(
                existing_df.filter(F.col("day").isin(days)), "record_id", "left_anti"
            )
        annotated_df = frequency_lookup.join_to(new_df, VARIANT_KEY).select(
            schema.names
        )
        sorted_df = annotated_df.sortWithinPartitions("day")
        sorted_df.write.parquet(posixpath.join(path, batch_partition), mode="overwrite")
        ledger.append(folder=batch_partition, days=days)
        days_by_partition[batch_partition] = set(days)

    run_available_now(records_df.writeStream.foreachBatch(append_batch), path)
    return spark.read.schema(schema).parquet(path).drop("batch", "day")


def _find_reclassified(state_df: DataFrame) -> DataFrame:
    assertion = F.struct(*RECORD_ORDER_COLUMNS, "significance")
    return (
        state_df.groupBy("variation_id")
        .agg(F.min(assertion).alias("first"), F.max(assertion).alias("last"))
        .filter("first.significance <> last.significance")
        .selectExpr(
            "variation_id",
            "first.significance AS first_sig",
            "first.release_date AS first_release",
            "last.significance AS current_sig",
            "last.release_date AS current_release",
        )
    )


def stream_reclassifications(records_df: DataFrame, path: str) -> DataFrame:
    """Maintain a table at ``path`` of variations whose earliest and latest significance differ.

    Each micro-batch is merged into ``<path>_state``, which holds at most two records per variation,
    and the output is rebuilt from that state. Replaying a batch after a restart is idempotent.
    """
    spark = records_df.sparkSession
    state_path = f"{path}_state"
    assertions_df = records_df.filter("clnsig IS NOT NULL").select(
        "variation_id",
        *RECORD_ORDER_COLUMNS,
        first_token("clnsig", "|").alias("significance"),
    )
    state_table = MergedTable(
        spark,
        state_path,
        assertions_df.schema,
        ["variation_id"],
        RECORD_ORDER_COLUMNS,
        keep_first=True,
    )

    def merge_and_publish(batch_df: DataFrame, batch_id: int) -> None:
        state_table.merge(str(batch_id), batch_df)
        write_parquet(_find_reclassified(state_table.read()), path)

    run_available_now(
        assertions_df.writeStream.foreachBatch(merge_and_publish), state_path
    )
    result_df = _find_reclassified(state_table.read())
    if not filesystem.exists(spark, path):
        return write_parquet(result_df, path)
    return scan_parquet(spark, path, schema=result_df.schema)


def stream_clinvar_annotated(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate incoming clinical records and annotate them with their population frequency."""
    return append_annotated(
        _read_clinical_stream(spark, folder, files_per_batch),
        views.frequencies(spark, folder, views.GNOMAD),
        table_path(spark, output, "clinvar_annotated"),
    )


def stream_clinvar_reclassified(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track variations whose latest clinical significance differs from their earliest."""
    records_df = _read_clinical_stream(spark, folder, files_per_batch)
    return stream_reclassifications(
        records_df, table_path(spark, output, "clinvar_reclassified")
    )
