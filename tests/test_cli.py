"""Tests for the CLI. All input files, including the corrupt ones, are synthetic."""

import gzip

import pytest

from locuslake.cli import main
from tests.helpers import (
    assert_rows,
    get_parquet_mtimes,
    make_tar,
    make_tsv,
    write_files,
)

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(*args):
    return main([str(arg) for arg in args])


def test_convert_prefers_input_file_and_preserves_column_names(spark, tmp_path):
    write_files(
        tmp_path / "in", {"a.txt": b"read depth;ok\n7;TRUE\n", "b.txt": b"other\nx\n"}
    )
    inputs = ["-I", tmp_path / "in/a.txt", "-D", tmp_path / "in"]
    assert (
        run_cli(
            "convert", *inputs, "-S", "Semicolon", "-O", tmp_path / "t", "--single-file"
        )
        == 0
    )
    output_df = spark.read.parquet(str(tmp_path / "t"))
    assert output_df.dtypes == [("read depth", "int"), ("ok", "boolean")]
    assert len(get_parquet_mtimes(tmp_path / "t")) == 1


def test_convert_does_not_overwrite_unrelated_files(tmp_path):
    write_files(tmp_path, {"a.csv": b"n\n1\n"})
    for output_path in (tmp_path, tmp_path / "a.csv"):
        assert run_cli("convert", "-I", tmp_path / "a.csv", "-O", output_path) == 1
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"n\n1\n"]


def test_load_applies_options_and_type_overrides(spark, tmp_path):
    regions = make_tsv("#Chromosome¦Start¦End¦id", "chr1¦0¦9¦007")
    input_dir = write_files(tmp_path / "in", {"a.bed": regions})
    option_args = ["--option", "zero_based=true", "--type", "id=string"]
    assert (
        run_cli("load", "green_db", "-D", input_dir, "-O", tmp_path, *option_args) == 0
    )
    assert_rows(spark.read.parquet(str(tmp_path / "green_db")), [("1", 1, 9, "007")])
    assert (
        run_cli(
            "load", "green_db", "-D", input_dir, "-O", tmp_path, "--option", "unknown=1"
        )
        == 1
    )
    assert (
        run_cli(
            "load", "green_db", "-D", input_dir, "-O", tmp_path, "--type", "id=decimal"
        )
        == 1
    )
    assert run_cli("load", "green_db", "-D", tmp_path / "absent", "-O", tmp_path) == 1


def test_ingest_loads_valid_files_and_reports_failures(spark, tmp_path):
    header = "#Chromosome¦Start¦End"
    valid_gz = gzip.compress(make_tsv(header, "chr1¦5¦9", "", "chr1¦5¦9"))
    files = {
        "good 1.gz": valid_gz,
        "empty.gz": gzip.compress(make_tsv(header)),
        "cut.gz": valid_gz[:-6],
    }
    files |= {
        "headless.gz": gzip.compress(make_tsv("1¦5¦5¦r")),
        "twice": make_tsv(f"{header}¦end"),
    }
    write_files(tmp_path, files)
    paths = [tmp_path / name for name in [*files, "absent.gz", "good 1.gz"]]

    assert run_cli("ingest", "green_db", *paths, "-O", tmp_path / "out") == 1
    report_df = spark.read.parquet(str(tmp_path / "out/green_db_report")).selectExpr(
        "substring_index(file_path, '/', -1)",
        "status",
        "row_count",
        "reason IS NOT NULL",
    )
    assert_rows(
        report_df,
        [
            ("good 1.gz", "ok", 2, False),
            ("empty.gz", "ok", 0, False),
            ("cut.gz", "failed", None, True),
            ("headless.gz", "failed", None, True),
            ("twice", "failed", None, True),
            ("absent.gz", "missing", None, True),
        ],
    )
    assert spark.read.parquet(str(tmp_path / "out/green_db")).count() == 2
    assert run_cli("ingest", "green_db", paths[0], "-O", tmp_path / "out") == 0
    assert (
        run_cli("ingest", "green_db", tmp_path / "absent.gz", "-O", tmp_path / "none")
        == 1
    )


def test_ingest_sums_row_counts_across_archive_members(spark, tmp_path):
    panel = make_tsv(
        "Position Chromosome¦Position GRCh38 Start¦Position GRCh38 End", "1¦5¦9"
    )
    write_files(
        tmp_path,
        {"p.tar": make_tar({"a.tsv": panel, "x/b.tsv": panel, "NOTICE": b"a\nb\n"})},
    )
    assert run_cli("ingest", "panelapp", tmp_path / "p.tar", "-O", tmp_path) == 0
    report_df = spark.read.parquet(str(tmp_path / "panelapp_report"))
    assert_rows(report_df.select("status", "row_count"), [("ok", 2)])


def test_build_run_and_preview(data_root, tmp_path, capsys):
    dir_args = ["-D", data_root / "sf0.001", "-O", tmp_path]
    assert run_cli("build", "rvis", *dir_args) == 0
    assert (
        run_cli("run", "top_variants_per_gene", *dir_args, "--option", "count=1") == 0
    )
    capsys.readouterr()
    assert (
        run_cli("preview", tmp_path / "top_variants_per_gene", "--order-by", "genename")
        == 0
    )
    assert "cadd_phred" in capsys.readouterr().out


def test_run_fails_on_missing_release(data_root, tmp_path):
    dir_args = ["-D", data_root / "sf0.001", "-O", tmp_path]
    assert run_cli("run", "hgmd_variant", *dir_args) == 0
    assert (
        run_cli("run", "hgmd_variant", *dir_args, "--option", "version=HGMD2099Q9") == 1
    )
    assert (
        run_cli("run", "hgmd_release", *dir_args, "--option", "versions=HGMD2099Q9")
        == 1
    )


def test_list_prints_datasets_and_jobs(capsys):
    assert run_cli("list") == 0
    stdout = capsys.readouterr().out
    assert "hgmd_release" in stdout and "nearest_gene" in stdout
