"""Tests for load output, idempotency and recovery from interruptions.

All provider files, including the corrupt ones, are synthetic.
"""

import gzip
from datetime import date

import pytest

from locuslake.datasets import CATALOG, find_dataset
from locuslake.errors import (
    LoadFailed,
    MissingInputError,
    SchemaError,
    TableExistsError,
    UnknownDataset,
)
from locuslake.functions.genomic import KEY_TYPES, VARIANT_KEY
from locuslake.plans import batches, releases
from locuslake.plans.loading import (
    LoadOptions,
    empty_raw_fields,
    load_files,
    load_release,
    transform_table,
)
from locuslake.sinks import parquet
from locuslake.sources.files import open_files
from locuslake.sources.formats import TextFormat
from locuslake.sources.stored import list_partitions, scan_parquet
from tests.helpers import (
    assert_rows,
    get_parquet_mtimes,
    executed_plan,
    make_tar,
    make_tsv,
    write_files,
)

DBNSFP_HEADER = "#chr¦pos(1-based)¦ref¦alt¦VEP_canonical¦new.1 (x) ¦New_pred¦Aloft_pred"
GNOMAD_FILE = make_tsv("#Chr¦Start¦End¦Ref¦Alt¦af", "chr7¦12.0¦12¦A¦G¦0.5")
REGIONS_FILE = gzip.compress(make_tsv("#Chromosome¦Start¦End", "chr1¦5¦9"))
GENE_FILE = make_tsv(
    "#tax_id¦GeneID¦Synonyms¦chromosome", "9606¦1¦a|b¦7", "10090¦2¦-¦1"
)


def shard(*records):
    return gzip.compress(make_tsv(DBNSFP_HEADER, *records))


def make_hgmd_archive(version, kinds=("gene_lite", "gene_sorted", "variant")):
    genes = make_tsv(
        "#EntrezGeneID_GeneSymbol¦Chr¦Start¦End¦Phenotypes", "1_A¦chr1¦5¦9¦DM[x]"
    )
    variants = make_tsv(
        f"#Chr¦Start¦End¦Ref¦Alt¦{version}_GENE", "chr1¦5¦5¦A¦-¦A", ".¦5¦5¦A¦-¦A"
    )
    contents = {"gene_lite": genes, "gene_sorted": genes, "variant": variants}
    return make_tar({f"hg38_{version}_{kind}.txt": contents[kind] for kind in kinds})


@pytest.fixture
def load(spark, tmp_path_factory, tmp_path):
    """Provide a function that loads a dataset from the given files into ``tmp_path``."""

    def run(name, files, **options):
        dataset = find_dataset(name)
        input_dir = tmp_path_factory.mktemp("input")
        write_files(input_dir / dataset.delivery, files)
        return load_release(
            spark, str(input_dir), dataset, str(tmp_path), LoadOptions(**options)
        )

    return run


@pytest.mark.parametrize("name", CATALOG)
def test_key_columns_have_canonical_types(spark, name):
    for table in find_dataset(name).tables:
        dtypes = dict(transform_table(table, empty_raw_fields(spark, table)).dtypes)
        assert set(table.key) <= set(dtypes)
        assert all(
            dtypes.get(column, dtype) == dtype for column, dtype in KEY_TYPES.items()
        )


def test_variant_key_is_consistent_across_providers(load):
    content_by_dataset = {
        "gnomad": GNOMAD_FILE,
        "autopvs1": make_tsv("vcf_id¦SYMBOL", "7-12-A-G¦X"),
        "cadd_splice": make_tsv("7¦12¦12¦A¦G¦1"),
    }
    for name, content in content_by_dataset.items():
        stored_df = load(name, {"f.txt": content}).rows()
        assert_rows(stored_df.select(*VARIANT_KEY), [("7", 12, "A", "G")])


def test_gzip_shards_load_as_partitions_and_unknown_columns_pass_through(
    spark, load, tmp_path
):
    load("dbnsfp_consensus", {"old.gz": shard("9¦1¦A¦C¦YES¦1¦D¦.")})
    files = {
        "1.gz": shard("1¦5¦A¦C¦YES¦.¦D¦.", "1¦6¦A¦C¦.¦2¦D¦."),
        "2.gz": shard("2¦7¦G¦T¦YES¦0.5¦T¦."),
    }
    load("dbnsfp_consensus", files, replace_all=True)

    path = str(tmp_path / "dbnsfp_consensus")
    assert_rows(list_partitions(spark, path), [("1",), ("2",)])
    stored_df = scan_parquet(spark, path).select(
        "chromosome", "`new_1_[x]`", "DamagePredCount"
    )
    assert_rows(stored_df, [("1", None, "1_1"), ("2", 0.5, "0_1")])


def test_reload_overwrites_only_selected_partitions_and_preserves_schema(
    load, tmp_path
):
    load(
        "dbnsfp_variant", {"all.gz": shard("1¦5¦A¦C¦YES¦0.5¦D¦.", "2¦6¦A¦C¦YES¦1¦D¦.")}
    )
    original_mtimes = get_parquet_mtimes(tmp_path / "dbnsfp_variant/chromosome=1")

    mixed_chromosome_files = {"2.gz": shard("2¦7¦A¦C¦YES¦3¦D¦.", "1¦8¦A¦C¦YES¦4¦D¦.")}
    stored_df = load("dbnsfp_variant", mixed_chromosome_files, chromosomes=["2"]).rows()
    assert_rows(stored_df.select("start", "`new_1_[x]`"), [(5, 0.5), (7, 3.0)])
    assert (
        get_parquet_mtimes(tmp_path / "dbnsfp_variant/chromosome=1") == original_mtimes
    )

    with pytest.raises(SchemaError, match="stored as double"):
        load(
            "dbnsfp_variant", {"2.gz": shard("2¦7¦A¦C¦YES¦high¦D¦.")}, chromosomes=["2"]
        )


def test_output_column_names_and_single_file_option(spark, load, tmp_path):
    load("gene_info", {"a.tsv": GENE_FILE, "b.tsv": GENE_FILE}, single_file=True)
    stored_df = scan_parquet(spark, str(tmp_path / "gene_info"))
    assert stored_df.columns == ["#tax_id", "GeneID", "chromosome", "alias"]
    assert_rows(stored_df, [(9606, 1, "7", ["a", "b"])] * 2)
    assert len(get_parquet_mtimes(tmp_path)) == 1


def test_single_file_option_controls_layout_regardless_of_size(
    load, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet, "MAX_ROWS_PER_FILE", 1)
    files = {
        "a.tsv": make_tsv("GENE¦RVIS", "A¦1", "B¦2"),
        "b.tsv": make_tsv("GENE¦RVIS", "C¦3"),
    }
    assert (
        load("rvis", files).rows().count() == 3
        and len(get_parquet_mtimes(tmp_path)) == 1
    )
    assert (
        load("rvis", files, single_file=False).rows().count()
        == len(get_parquet_mtimes(tmp_path))
        == 3
    )


def test_multiline_records_load_from_plain_and_gzip_files(load):
    content = b'"uuid"\t"notes"\r\n"1"\t" a\r\nb\r"\r\n\r\n"2"\t""\r\n'
    files = {
        "a.tsv.gz": gzip.compress(content),
        "b.tsv": make_tsv("uuid¦notes", '3¦"c', 'd"'),
    }
    assert_rows(
        load("gencc", files).rows(), [("1", " a\r b\r"), ("2", None), ("3", "c d")]
    )
    assert_rows(
        load("gencc", {"unquoted": b"uuid\tnotes\r\n4\te \r\n"}).rows(), [("4", "e ")]
    )


def test_conversion_preserves_values_and_columns_across_delimiters(spark, tmp_path):
    long_id = "12345678901234567890123"
    files = {
        "generic/comma/a.txt": f"id,n,note,extra\n007,1, 12 ,x\n{long_id},2,,y\n".encode(),
        "generic/pipe/a.txt": b"note|id|n\nTRUE|007|0.5\n",
    }
    result_df = releases.generic_table(spark, write_files(tmp_path, files))
    expected = [
        ("comma", "007", 1.0, " 12 ", "x"),
        ("comma", long_id, 2.0, None, "y"),
        ("pipe", "007", 0.5, "TRUE", None),
    ]
    assert_rows(result_df, expected)


def test_wide_shard_is_decompressed_once_and_cast_in_parallel(spark, load, tmp_path):
    header = "¦".join([DBNSFP_HEADER, *(f"score{n}" for n in range(150))])
    records = (f"1¦{n}¦A¦C¦YES¦.¦D¦." + f"¦{n}¦0.5¦a;b" * 50 for n in range(3000))
    files = {"1.gz": gzip.compress(make_tsv(header, *records))}
    source = open_files(spark, write_files(tmp_path / "in", files))
    plan = executed_plan(
        source.shared_fields(TextFormat(), "*", source.fields(TextFormat()))
    )
    assert "FileScan parquet" in plan and plan.count("from_csv") == 1

    stored_df = load("dbnsfp_variant", files).rows()
    assert [dtype for _, dtype in stored_df.dtypes[-3:]] == ["int", "double", "string"]
    assert stored_df.filter("start = score147").count() == 3000
    assert len(get_parquet_mtimes(tmp_path / "dbnsfp_variant")) > 1
    with pytest.raises(SchemaError, match="differ in their headers"):
        load("dbnsfp_variant", {**files, "2.gz": shard()})


def test_partial_input_drops_partitions_only_with_replace_all(load):
    chr2_files = {"2.txt": make_tsv("2¦7¦7¦A¦C¦1")}
    load("cadd_splice", {"1.txt": make_tsv("1¦5¦5¦A¦C¦1"), **chr2_files})
    with pytest.raises(TableExistsError, match="lacks chromosome 1"):
        load("cadd_splice", chr2_files)
    assert load("cadd_splice", chr2_files, chromosomes=["2"]).rows().count() == 2
    assert load("cadd_splice", chr2_files, replace_all=True).rows().count() == 1
    assert load("cadd_splice", chr2_files).rows().count() == 1


def test_dialect_override_preserves_dataset_transforms(spark, tmp_path):
    path = write_files(
        tmp_path / "in", {"any": b"ncbi_gene_id,gene_symbol,frequency\n7.0,-,.\n"}
    )
    dataset = find_dataset("hpo_tables").delivered_as(
        "Comma", ".", "HPO_genes_to_phenotype"
    )
    assert_rows(
        load_files(spark, dataset, path, str(tmp_path)).rows(), [(7, "-", None)]
    )


def test_ambiguous_file_name_requires_explicit_cohort(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"allofus_regeneron/allofus_regeneron.txt": GNOMAD_FILE}
    )
    result_df = releases.allofus_regeneron(spark, input_dir, cohort="regeneron")
    assert_rows(result_df.select("cohort", "start"), [("regeneron", 12)])
    with pytest.raises(SchemaError, match="exactly one"):
        releases.allofus_regeneron(spark, input_dir)


def test_missing_version_or_file_suffix_raises(spark, tmp_path):
    members = {
        "hg38_V1_variant.export.txt": make_tsv("#Chr¦Start¦End¦Ref¦Alt", "1¦5¦5¦A¦-")
    }
    input_dir = write_files(tmp_path, {"hgmd/a.tar": make_tar(members)})
    assert (
        releases.hgmd_variant(spark, input_dir, "V1", ending=".export.txt").count() == 1
    )
    with pytest.raises(MissingInputError):
        releases.hgmd_variant(spark, input_dir, "V2", ending=".export.txt")


def test_missing_cell_lines_are_reported_and_available_ones_are_written(load, tmp_path):
    result = load(
        "encode_hmm",
        {"wgEncodeBroadHmmK562HMM.bed": make_tsv("1¦chr1¦0¦9¦s¦0¦.¦0¦9¦c")},
    )
    assert len(result.failures) == 8
    assert [path.name for path in tmp_path.iterdir()] == ["wgEncodeBroadHmmK562HMM"]
    assert_rows(result.rows(), [(1, "1", 1, 9, "s", 0, None, 1, 9, "c")])


def test_incomplete_bundle_writes_nothing(load, tmp_path):
    with pytest.raises(MissingInputError):
        load("olida", {"Disease.tsv": make_tsv("Entry Id¦Disease Name", "1¦x")})
    assert not get_parquet_mtimes(tmp_path)


def test_missing_archive_member_aborts_load(load, tmp_path):
    archives = {
        "whole.tar": make_hgmd_archive("HGMD2024Q1"),
        "part.tar": make_hgmd_archive("HGMD2024Q1", ["gene_lite", "variant"]),
        "older.tar": make_hgmd_archive("V1"),
    }
    with pytest.raises(
        MissingInputError, match="/part.tar has no hg38_HGMD2024Q1_gene_sorted.txt"
    ):
        load("hgmd_release", archives)
    assert not get_parquet_mtimes(tmp_path)


def test_all_corrupt_files_are_reported_and_existing_table_is_preserved(
    spark, load, tmp_path
):
    load("green_db", {"a.bed.gz": REGIONS_FILE})
    original_mtimes = get_parquet_mtimes(tmp_path / "green_db")
    report_path = str(tmp_path / "broken_files/green_db")
    corrupt_files = {f"{n}.bed.gz": REGIONS_FILE[:-5] for n in range(25)}
    assert (
        load("green_db", corrupt_files).failures
        and scan_parquet(spark, report_path).count() == 25
    )
    assert get_parquet_mtimes(tmp_path / "green_db") == original_mtimes

    load("green_db", {"a.bed.gz": REGIONS_FILE}, strict=True)
    assert scan_parquet(spark, report_path).isEmpty()


def test_chromosome_filter_prunes_partitions(spark, tmp_path):
    rows = [(chrom, 1) for chrom in ("2", "20", "21", "3")]
    parquet.write_partitioned(
        spark.createDataFrame(rows, ["chromosome", "n"]), str(tmp_path)
    )
    for path in (tmp_path / "chromosome=3").glob("*.parquet"):
        path.write_bytes(b"reading this would fail")
    assert_rows(scan_parquet(spark, str(tmp_path), "2?"), [(1, "20"), (1, "21")])
    assert_rows(scan_parquet(spark, str(tmp_path), "2"), [(1, "2")])


def test_reload_removes_stale_rows_and_preserves_partitions_absent_from_input(
    spark, tmp_path
):
    path = str(tmp_path)
    columns = ["chromosome", "id"]
    old_df = spark.createDataFrame([("1", 1), ("X", 2), ("X", 3), ("Y", 4)], columns)
    new_df = spark.createDataFrame([("1", 5), ("X", 6)], columns)
    parquet.write_partitioned(old_df, path)
    original_mtimes = get_parquet_mtimes(tmp_path / "chromosome=1")
    for _ in range(2):
        stored_df = batches.reload_chromosomes(new_df, path, ["X", "Y"])
        assert_rows(stored_df, [("1", 1), ("X", 6), ("Y", 4)])
    assert get_parquet_mtimes(tmp_path / "chromosome=1") == original_mtimes


def test_published_release_is_never_overwritten(spark, tmp_path):
    old_date = date(2024, 1, 8)
    new_date = date(2024, 4, 8)
    batches.publish_releases(
        spark.createDataFrame([(old_date,)], ["release_date"]), str(tmp_path)
    )
    original_mtimes = get_parquet_mtimes(tmp_path)

    df = spark.createDataFrame(
        [(old_date,), (old_date,), (new_date,), (new_date,)], ["release_date"]
    )
    report_df = batches.publish_releases(df, str(tmp_path))
    assert_rows(report_df, [(old_date, "refused", 1), (new_date, "written", 2)])
    with pytest.raises(TableExistsError):
        parquet.write_if_absent(df, str(tmp_path / f"release_{old_date}"))
    assert original_mtimes.items() <= get_parquet_mtimes(tmp_path).items()


def test_failed_publish_can_be_retried(spark, tmp_path):
    path = str(tmp_path / "release")
    with pytest.raises(Exception, match="lost"):
        parquet.write_if_absent(
            spark.range(1).selectExpr("int(raise_error('lost')) AS id"), path
        )
    assert not (tmp_path / "release").exists()
    (tmp_path / "release/_temporary").mkdir(parents=True)
    assert parquet.write_if_absent(spark.range(3), path).count() == 3


def test_failed_build_resumes_without_reprocessing_or_duplicates(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"gnomad/a.txt": GNOMAD_FILE})
    output_dir = tmp_path / "out"
    with pytest.raises(UnknownDataset):
        batches.build_catalog(
            spark, ["gnomad", "unheard_of"], input_dir, str(output_dir)
        )
    assert not output_dir.exists()

    dataset_names = ["gnomad", "green_db", "gene_info"]
    write_files(
        tmp_path / "in",
        {"green_db/a.gz": b"Download failed.", "gene_info/a": GENE_FILE},
    )
    with pytest.raises(LoadFailed):
        batches.build_catalog(spark, dataset_names, input_dir, str(output_dir))
    spark.range(5).write.parquet(str(output_dir / "green_db"))
    original_mtimes = get_parquet_mtimes(output_dir / "gnomad")

    write_files(tmp_path / "in", {"green_db/a.gz": REGIONS_FILE})
    report_df = batches.build_catalog(spark, dataset_names, input_dir, str(output_dir))
    assert_rows(report_df, [("gnomad", 1, 1), ("green_db", 2, 1), ("gene_info", 2, 1)])
    assert get_parquet_mtimes(output_dir / "gnomad") == original_mtimes


def test_version_is_marked_imported_only_when_complete(spark, tmp_path, monkeypatch):
    archives = {
        f"{version}.tar": make_hgmd_archive(version) for version in ("V1", "V2")
    }
    write_files(
        tmp_path / "hgmd", {**archives, "V3.tar": make_hgmd_archive("V3", ["variant"])}
    )
    source = open_files(spark, str(tmp_path / "hgmd"))
    output_dir = str(tmp_path / "out")
    batches.import_hgmd_version(source, "V1", output_dir)
    v1_mtimes = get_parquet_mtimes(output_dir)

    def interrupt_variant_write(df, path, write=parquet.write_parquet):
        if path.endswith("variant"):
            raise KeyboardInterrupt
        return write(df, path)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(parquet, "write_parquet", interrupt_variant_write)
        batches.import_hgmd_version(source, "V2", output_dir)
    with pytest.raises(MissingInputError):
        batches.import_hgmd_version(source, "V3", output_dir)
    assert batches.imported_hgmd_versions(spark, output_dir) == {"V1"}

    summary_df = batches.hgmd_release(
        spark, str(tmp_path), output_dir, ["V1", "V2", "V3"]
    )
    totals_df = summary_df.groupBy("version").sum("row_count", "located_rows")
    assert_rows(totals_df, [("V1", 4, 3), ("V2", 4, 3), ("V3", 0, 0)])
    assert v1_mtimes.items() <= get_parquet_mtimes(output_dir).items()
    assert "DM?" in scan_parquet(spark, f"{output_dir}/hg38_V2_gene_sorted").columns

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(parquet, "write_parquet", interrupt_variant_write)
        batches.import_hgmd_version(source, "V2", output_dir, again=True)
    assert batches.imported_hgmd_versions(spark, output_dir) == {"V1"}
