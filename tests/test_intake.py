"""End-to-end tests from synthetic provider files through landing tables to analyses."""

from datetime import date

import pytest

from locuslake.cli import main
from locuslake.plans import annotation, clinical, phenotypes, regulatory
from locuslake.runtime import filesystem
from locuslake.sinks.parquet import append_idempotent
from tests.helpers import assert_rows, make_tar, make_tsv, write_files


@pytest.fixture
def land(spark, tmp_path_factory, tmp_path):
    """Provide a function that ingests files into ``tmp_path`` and returns the CLI exit code."""

    def run(dataset, files, release_date="2024-01-08"):
        path = write_files(tmp_path_factory.mktemp("delivery"), files)
        return main(
            ["land", dataset, path, "-O", str(tmp_path), "--release-date", release_date]
        )

    return run


def test_cohorts_are_appended_to_one_table_idempotently(spark, land, tmp_path):
    def make_counts_tsv(ac):
        return make_tsv("#Chr¦Start¦End¦Ref¦Alt¦ac¦an¦other", f"chr1¦5¦5¦A¦G¦{ac}¦10¦x")

    for _ in range(2):
        assert land("gnomad", {"a.txt": make_counts_tsv(1)}) == 0
    assert (
        land(
            "allofus_regeneron",
            {"allofus.txt": make_counts_tsv(2), "regeneron.txt": make_counts_tsv(3)},
        )
        == 0
    )

    assert spark.read.parquet(str(tmp_path / "allele_frequencies.parquet")).count() == 3
    pooled_df = annotation.pooled_frequencies(spark, str(tmp_path))
    assert_rows(pooled_df, [("1", 5, "A", "G", 3, 6, 30, 0.2, "regeneron")])


def test_clinvar_ingestion_retains_release_history(spark, land, tmp_path):
    header = "chromosome¦start¦reference¦alternate¦ClinVar_Variation_ID¦CLINVAR_CLNSIG"
    land("clinvar", {"a.txt": make_tsv(header, "1¦5¦A¦G¦7¦Benign")})
    land("clinvar", {"a.txt": make_tsv(header, "1¦5¦A¦G¦7¦Pathogenic")}, "2024-04-08")
    changes_df = clinical.clinvar_release_diff(spark, str(tmp_path))
    assert_rows(
        changes_df, [(date(2024, 4, 8), 7, "reclassified", "Benign", "Pathogenic")]
    )


def test_segments_retain_source_file_and_missing_cell_lines_fail(spark, land, tmp_path):
    files = {
        "wgEncodeBroadHmmGm12878HMM.bed": make_tsv("1¦chr1¦0¦9¦4_Enhancer¦0¦.¦0¦9¦c")
    }
    assert land("encode_hmm", files) == 1
    assert_rows(regulatory.merged_enhancers(spark, str(tmp_path)), [("1", 1, 9, 1, 1)])


def test_phenotype_archive_populates_two_tables(spark, land, tmp_path):
    members = {
        "hp.tsv": make_tsv("hpo_id¦hpo_name¦parent_ids", "T1¦root¦", "T2¦leaf¦T1"),
        "genes_to_phenotype.txt": make_tsv("ncbi_gene_id¦hpo_id", "9¦T2"),
    }
    assert land("hpo_tables", {"hpo.tar": make_tar(members)}) == 0
    result_df = phenotypes.phenotype_information_content(spark, str(tmp_path))
    assert_rows(result_df, [("T1", 0, 1, 0.0), ("T2", 1, 1, 0.0)])


def test_datasets_without_landing_table_are_read_from_source_files(
    spark, land, tmp_path
):
    score_files = {"P1_LLR.csv": make_tsv("residue,V", "M 1,-2.5")}
    assert land("esm_scores", score_files) == 1
    write_files(tmp_path / "esm_scores", score_files)
    land(
        "alphamissense_hg38",
        {"a.tsv": make_tsv("#", "chr1¦5¦A¦G¦hg38¦P1¦T¦M1V¦0.5¦ambiguous")},
    )
    joined_df = annotation.protein_score_join(spark, str(tmp_path))
    assert_rows(joined_df, [("1", 5, "A", "G", "P1", "M1V", 0.5, -2.5)])


def test_interrupted_append_resumes_without_duplicates(spark, tmp_path, monkeypatch):
    def interrupt_after_first_move(*args, move=filesystem.move):
        move(*args)
        raise KeyboardInterrupt

    df = spark.range(0, 9, 1, 3)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(filesystem, "move", interrupt_after_first_move)
        append_idempotent(df, str(tmp_path), "first")
    append_idempotent(df, str(tmp_path), "first")
    assert_rows(spark.read.parquet(str(tmp_path)), zip(range(9)))
