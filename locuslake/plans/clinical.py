"""Clinical assertions over time: release diffs, current state and validity periods.

A release can contain several records for one variation. They are deduplicated by keeping the most
recently received record, with ties broken by the highest record id.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locuslake.functions.genomic import VARIANT_KEY
from locuslake.functions.lists import first_token, split_list
from locuslake.operators.filters import filter_complete_keys
from locuslake.operators.latest import latest_per_key
from locuslake.runtime.workspace import scratch_path, table_path
from locuslake.sinks.merged import MergedTable
from locuslake.sinks.parquet import write_parquet, write_partitioned
from locuslake.sources import views

# Primary clinical significance values that count as a pathogenic or benign classification.
PATHOGENIC = ("Pathogenic", "Likely_pathogenic", "Pathogenic/Likely_pathogenic")
BENIGN = ("Benign", "Likely_benign", "Benign/Likely_benign")

# Sort order of a variation's records, independent of the order in which they arrive.
RECORD_ORDER_COLUMNS = ("release_date", "received_at", "record_id")


def filter_latest_release(records: DataFrame) -> DataFrame:
    """Return the records of the latest release."""
    return records.filter(
        F.col("release_date") == records.agg(F.max("release_date")).scalar()
    )


def pathogenicity_labels(records: DataFrame) -> DataFrame:
    """Label the latest release's variants as pathogenic (1) or benign (0), excluding conflicts."""
    primary_significance = first_token("clnsig", "|")
    label = F.when(primary_significance.isin(*PATHOGENIC), 1).when(
        primary_significance.isin(*BENIGN), 0
    )
    return (
        filter_complete_keys(filter_latest_release(records))
        .select(*VARIANT_KEY, label.alias("call"))
        .filter("call IS NOT NULL")
        .groupBy(*VARIANT_KEY)
        .agg(F.min("call").alias("label"), F.max("call").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def latest_records_per_release(records: DataFrame) -> DataFrame:
    """Return each variation's latest record per release, with the previous and next release dates.

    There is one row per variation and release, so windows partitioned by variation stay small.
    """
    release_dates = records.select("release_date").distinct()
    calendar = release_dates.agg(F.sort_array(F.collect_set("release_date")))
    return (
        latest_per_key(
            records, ["variation_id", "release_date"], RECORD_ORDER_COLUMNS[1:]
        )
        .withColumn("calendar", calendar.scalar())
        .selectExpr("*", "int(array_position(calendar, release_date)) AS release_no")
        .selectExpr(
            "* EXCEPT (calendar)",
            "get(calendar, release_no - 2) AS previous_release",
            "get(calendar, release_no) AS next_release",
        )
    )


def release_changes(records: DataFrame) -> DataFrame:
    """Return the variations added, removed, moved or reclassified between consecutive releases."""
    variation_window = Window.partitionBy("variation_id").orderBy("release_date")
    state = F.struct("release_date", F.struct(*VARIANT_KEY).alias("locus"), "clnsig")
    change_sql = """CASE
        WHEN previous_release IS NULL THEN NULL
        WHEN NOT (old.release_date <=> previous_release) THEN 'added'
        WHEN NOT (old.locus <=> new.locus) THEN 'moved'
        WHEN NOT (old.clnsig <=> new.clnsig) THEN 'reclassified' END"""
    removal_sql = "IF(next_release <=> next_seen, NULL, 'removed')"
    old_clnsig_sql = "IF(old.release_date = previous_release, old.clnsig, NULL)"
    return (
        latest_records_per_release(
            records.select(
                "variation_id", *RECORD_ORDER_COLUMNS, *VARIANT_KEY, "clnsig"
            )
        )
        .withColumn("new", state)
        .withColumn("old", F.lag("new").over(variation_window))
        .withColumn("next_seen", F.lead("release_date").over(variation_window))
        .selectExpr(
            "variation_id",
            f"""stack(2,
                release_date, {change_sql}, {old_clnsig_sql}, clnsig,
                next_release, {removal_sql}, clnsig, string(NULL)
            ) AS (release_date, change, old_clnsig, new_clnsig)""",
        )
        .filter("change IS NOT NULL")
        .select("release_date", "variation_id", "change", "old_clnsig", "new_clnsig")
    )


def significance_periods(records: DataFrame) -> DataFrame:
    """Collapse a variation's consecutive releases with the same significance into one period."""
    significance_window = Window.partitionBy("variation_id", "clnsig").orderBy(
        "release_no"
    )
    return (
        latest_records_per_release(
            records.select("variation_id", *RECORD_ORDER_COLUMNS, "clnsig")
        )
        # Gaps and islands: release number minus row number is constant across consecutive releases.
        .withColumn(
            "run", F.col("release_no") - F.row_number().over(significance_window)
        )
        .groupBy("variation_id", "clnsig", "run")
        .agg(
            F.min("release_date").alias("valid_from"),
            F.max_by("next_release", "release_no").alias("valid_to"),
            F.count("*").cast("int").alias("release_count"),
        )
        .select("variation_id", "valid_from", "valid_to", "clnsig", "release_count")
    )


def upsert_by_month(records: DataFrame, path: str) -> DataFrame:
    """Upsert records into the table of current assertions at ``path``, in monthly batches.

    A batch is identified by its month and an order-independent hash of its records, so it is
    skipped only if an earlier run merged identical records.
    """
    spark = records.sparkSession
    records = records.select(
        "variation_id", *RECORD_ORDER_COLUMNS, *VARIANT_KEY, "clnsig"
    )
    table = MergedTable(
        spark, path, records.schema, ["variation_id"], RECORD_ORDER_COLUMNS
    )

    records_with_month = records.withColumn(
        "month", F.trunc(F.col("received_at").cast("date"), "month")
    )
    # Safe to collect: the aggregate has one row per calendar month.
    content_hash = F.sum(F.xxhash64(*records.columns).cast("decimal(38)"))
    monthly_hashes = records_with_month.groupBy("month").agg(content_hash).collect()
    batches = {f"{month:%Y-%m}/{digest}": month for month, digest in monthly_hashes}
    pending_ids = sorted(batches.keys() - table.merged_batches())
    if pending_ids:
        # Partition the input by month once to avoid a full scan for every batch.
        pending_records = records_with_month.filter(
            F.col("month").isin([batches[batch_id] for batch_id in pending_ids])
        )
        staged = write_partitioned(
            pending_records, scratch_path(spark, "months"), by="month"
        )
        for batch_id in pending_ids:
            table.merge(
                batch_id,
                staged.filter(F.col("month") == batches[batch_id]).drop("month"),
            )
    return table.read()


def clinvar_release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """List the changes in each ClinVar release, so that earlier reports can be reviewed."""
    return release_changes(views.clinical_records(spark, folder))


def clinvar_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each variation's significance as validity periods; ``valid_to`` is exclusive."""
    periods = significance_periods(views.clinical_records(spark, folder))
    return write_parquet(periods, table_path(spark, output, "clinvar_history"))


def clinvar_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert each variation's current assertion. Late data never overwrites a newer release."""
    path = table_path(spark, output, "clinvar_current")
    current = upsert_by_month(views.clinical_records(spark, folder), path)
    significances = split_list("clnsig", "|").alias("clin_sig")
    return current.select(
        "variation_id", "record_id", "release_date", *VARIANT_KEY, significances
    )
