"""Ingest provider files into the field-level landing tables that the analyses read."""

import posixpath
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.datasets.spec import Dataset, Table
from locuslake.errors import LocusLakeError
from locuslake.functions.paths import base_name
from locuslake.functions.sqltext import column
from locuslake.operators.names import require_columns
from locuslake.operators.values import conform_to_schema
from locuslake.sinks.parquet import append_idempotent
from locuslake.sources.deliveries import Delivery
from locuslake.sources.headers import SOURCE_COLUMN
from locuslake.sources.landing import FIELD_TABLES, FieldTable, landing_types

# The two tables of a phenotype release that the analyses use.
PHENOTYPE_TABLES = {
    "HPO_genes_to_phenotype": FieldTable(
        "gene_phenotypes",
        {"ncbi_gene_id": "gene_id", "hpo_id": "term_id", "hpo_name": "term_name"},
    ),
    "HPO_ontology": FieldTable(
        "phenotype_terms", {"hpo_id": "term_id", "hpo_name": "term_name"}
    ),
}


def _with_clinical_metadata(records: DataFrame, release_date: date) -> DataFrame:
    """Add ``release_date``, ``received_at`` and a ``record_id`` hash shared by exact duplicates."""
    dated_records = records.withColumn("release_date", F.lit(release_date))
    received_at = (
        f"timestamp_ntz '{datetime.now(UTC):%Y-%m-%d %H:%M:%S}' AS received_at"
    )
    return dated_records.selectExpr(
        "*", "xxhash64(to_json(struct(*))) AS record_id", received_at
    )


def _build_landing_rows(
    table: Table, layout: FieldTable, delivery: Delivery, release_date: date
) -> DataFrame:
    fields = delivery.fields(table.text, table.files, list(table.columns))
    require_columns(fields, table.key.values())
    known_headers = [header for header in table.columns if header in fields.columns]
    columns = [
        column(header).alias(layout.column_of(header)) for header in known_headers
    ]
    if layout.tags:
        tag = table.name if table.name in layout.tags else layout.tags[0]
        columns.append(F.lit(tag).alias(layout.tag_column))
    elif layout.tag_column:
        columns.append(base_name(SOURCE_COLUMN).alias(layout.tag_column))

    rows = fields.select(columns)
    if layout.table == "clinvar_records":
        rows = _with_clinical_metadata(rows, release_date)
    return conform_to_schema(rows, landing_types(layout.table))


def land_release(
    dataset: Dataset, delivery: Delivery, folder: str, release_date: date
) -> None:
    """Append a release's raw records to the landing tables in an input folder.

    The append is idempotent: a release that was already ingested is skipped. Clinical releases are
    meant to accumulate; for any other provider, ingest one release per input folder.
    """
    layouts = {
        table.name: FIELD_TABLES.get(dataset.delivery)
        or PHENOTYPE_TABLES.get(table.name)
        for table in dataset.tables
    }
    if not any(layouts.values()):
        delivery_dir = posixpath.join(folder, dataset.delivery)
        raise LocusLakeError(
            f"{dataset.delivery} needs no landing; put its files in {delivery_dir}"
        )
    for table in dataset.tables:
        if layout := layouts[table.name]:
            rows = _build_landing_rows(table, layout, delivery, release_date)
            path = posixpath.join(folder, f"{layout.table}.parquet")
            append_idempotent(rows, path, f"{table.name}-{release_date}")
