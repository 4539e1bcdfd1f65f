"""Tests that streams and merges match the batch result on split, replayed or interrupted input."""

import os
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from locuslake.datasets.variants import DBNSFP_COLUMNS
from locuslake.plans import clinical, clinical_sql
from locuslake.sinks import merged
from locuslake.sinks.ledger import Ledger
from locuslake.sinks.merged import MergedTable
from locuslake.sources.stored import scan_parquet
from locuslake.streaming.clinical import (
    stream_clinvar_annotated,
    stream_clinvar_reclassified,
)
from locuslake.streaming.scores import stream_consensus, stream_protein_files
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    get_parquet_mtimes,
    make_tsv,
    write_files,
)
from tests.odd_tables import write_landing_table


def read_landing_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    (commits_dir,) = output_dir.glob("*/_checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_consensus_stream_reads_text_shards(spark, tmp_path):
    def make_shard(position):
        fields = {
            "#chr": "chr2",
            "pos(1-based)": position,
            "VEP_canonical": "YES",
            "LRT_pred": "D",
        }
        record = dict.fromkeys(DBNSFP_COLUMNS, ".") | fields
        return make_tsv("¦".join(record), "¦".join(record.values()))

    for position in ("5", "6"):
        write_files(tmp_path / "dbnsfp", {f"{position}.tsv": make_shard(position)})
        output_df = stream_consensus(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows(output_df, [("2", start, None, None, None, "1_1") for start in (5, 6)])


def test_interrupted_upsert_resumes_from_uncommitted_month(
    spark, odd_folder, tmp_path, monkeypatch
):
    attempts, original_append = [], Ledger.append

    def interrupt_once_in_december(ledger, **entry):
        attempts.append(entry["batch"][:7])
        if attempts == ["2024-11", "2024-12"]:
            raise KeyboardInterrupt
        original_append(ledger, **entry)

    monkeypatch.setattr(Ledger, "append", interrupt_once_in_december)
    with pytest.raises(KeyboardInterrupt):
        clinical.clinvar_upsert(spark, odd_folder, str(tmp_path))
    for _ in range(2):
        result_df = clinical.clinvar_upsert(spark, odd_folder, str(tmp_path))
        assert_matches_sql(result_df, odd_folder, clinical_sql.CLINVAR_UPSERT)
    assert attempts == ["2024-11", "2024-12", "2024-12", "2025-01"]


def make_clinical_record(record_id, variation_id, day=1, clnsig="Benign"):
    time_fields = {
        "release_date": date(2024, 1, 1),
        "received_at": datetime(2024, 1, day),
    }
    return {
        "record_id": record_id,
        "variation_id": variation_id,
        "clnsig": clnsig,
        **time_fields,
    }


def test_upsert_distinguishes_batches_with_same_month_and_size(spark, tmp_path):
    for i, variation_id in enumerate([10, 20, 10]):
        folder = tmp_path / str(i)
        write_landing_table(
            folder,
            "clinvar_records",
            [make_clinical_record(variation_id, variation_id)],
        )
        clinical.clinvar_upsert(spark, str(folder), str(tmp_path))
    path = str(tmp_path / "clinvar_current")
    assert_rows(scan_parquet(spark, path).select("variation_id"), [(10,), (20,)])
    assert len(Ledger(spark, path).entries()) == 2


def test_reclassifications_are_written_after_each_batch(spark, tmp_path, monkeypatch):
    batches = [
        [make_clinical_record(1, 7), make_clinical_record(2, 7, clnsig="Pathogenic")],
        [make_clinical_record(3, 7)],
    ]
    for i, rows in enumerate(batches):
        write_landing_table(tmp_path, "clinvar_records", rows, str(i))
        os.utime(tmp_path / f"clinvar_records.parquet/{i}.parquet", (10**9 + i,) * 2)
    path = str(tmp_path / "clinvar_reclassified")
    snapshot_rows = []
    original_merge = MergedTable.merge

    def snapshot_and_merge(table, batch, rows):
        if batch != "0":
            snapshot_rows.extend(spark.read.parquet(path).collect())
        original_merge(table, batch, rows)

    monkeypatch.setattr(MergedTable, "merge", snapshot_and_merge)
    stream_clinvar_reclassified(spark, str(tmp_path), str(tmp_path), files_per_batch=1)
    assert snapshot_rows == [
        (7, "Benign", date(2024, 1, 1), "Pathogenic", date(2024, 1, 1))
    ]
    assert spark.read.parquet(path).isEmpty()


def test_batch_reads_only_partitions_with_matching_dates(spark, tmp_path):
    def ingest_batch(part, *rows):
        write_landing_table(tmp_path, "clinvar_records", rows, part)
        return stream_clinvar_annotated(spark, str(tmp_path), str(tmp_path))

    write_landing_table(tmp_path, "allele_frequencies", [])
    ingest_batch("0", make_clinical_record(1, 1, day=1))
    ingest_batch("1", make_clinical_record(2, 2, day=2))
    for path in tmp_path.glob("*/batch=0/*.parquet"):
        path.write_bytes(b"reading this would fail")
    ingest_batch(
        "2", make_clinical_record(2, 2, day=2), make_clinical_record(3, 3, day=3)
    )
    appended_df = scan_parquet(spark, f"{tmp_path}/clinvar_annotated/batch=2")
    assert_rows(appended_df.select("record_id"), [(3,)])


def with_value(ids_df, value):
    return ids_df.selectExpr("id", f"bigint({value}) AS value")


@pytest.fixture
def greatest_values(spark, tmp_path):
    return MergedTable(
        spark, str(tmp_path), with_value(spark.range(0), "0").schema, ["id"], ["value"]
    )


def test_failed_merge_leaves_previous_state_readable(spark, greatest_values):
    assert greatest_values.read().isEmpty()
    greatest_values.merge("first", with_value(spark.range(2), 1))
    with pytest.raises(Exception, match="lost"):
        greatest_values.merge(
            "second", with_value(spark.range(3), "raise_error('lost')")
        )
    assert_rows(greatest_values.read(), [(0, 1), (1, 1)])
    assert greatest_values.merged_batches() == {"first"}


def test_small_batches_do_not_rewrite_large_table(
    spark, greatest_values, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged, "SMALL_PART_BYTES", 0)
    greatest_values.merge("large", with_value(spark.range(50_000), 0))
    initial_mtimes = get_parquet_mtimes(tmp_path)
    for batch_id in range(1, 7):
        greatest_values.merge(str(batch_id), with_value(spark.range(-1, 2), batch_id))

    assert initial_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    assert len(list(tmp_path.glob("part-*"))) <= 6
    assert_rows(greatest_values.read().groupBy("value").count(), [(0, 49_998), (6, 3)])
