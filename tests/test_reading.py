"""Tests for reading delimited text across dialects and packaging formats. Corrupt files are synthetic."""

import gzip
import math
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from locuslake.errors import MissingInputError, SchemaError
from locuslake.sources.deliveries import NumberedLines
from locuslake.sources.files import open_files
from locuslake.sources.formats import TextFormat, resolve_separator
from locuslake.sources.headers import SOURCE_COLUMN
from locuslake.sources.packed import BLOCK_BYTES, list_members, unpack_lines
from locuslake.sources.tables import scan_delimited
from tests.helpers import (
    assert_rows,
    block_gzip,
    executed_plan,
    make_tar,
    make_tsv,
    write_files,
)

# Maps each format to its packaging function and file_by_file flag.
PACKAGING_FORMATS = {
    "plain": (lambda name, content: (name, content), False),
    "gzip": (lambda name, content: (f"{name}.gz", block_gzip(content)), False),
    "whole": (lambda name, content: (name, content), True),
    "block-gzip": (lambda name, content: (f"{name}.bgz", block_gzip(content)), False),
    "archive": (
        lambda name, content: (f"{name}.tgz", gzip.compress(make_tar({name: content}))),
        False,
    ),
}


@pytest.fixture(params=PACKAGING_FORMATS)
def scan(request, spark, tmp_path):
    """Return a function that writes files in the current packaging format and reads them back."""
    pack, file_by_file = PACKAGING_FORMATS[request.param]

    def write_and_scan(contents, text_format, types=None, **options):
        folder = write_files(tmp_path, dict(pack(*file) for file in contents.items()))
        return scan_delimited(
            spark, folder, text_format, types, file_by_file=file_by_file, **options
        )

    return write_and_scan


def test_quoting_short_records_and_blank_lines(scan):
    first_csv = make_tsv(
        'id,"a, b",c', '1,"x, ""y"" \\",', "", " \t ", '2,"",5" pin,surplus', "3"
    )
    second_csv = b'\xef\xbb\xbfid,"a, b",c\r\n4, \xc3\xa9 ,.\r\n'
    files = {
        "a.csv": first_csv,
        "v2/b.csv": second_csv,
        "empty.csv": make_tsv('id,"a, b",c'),
    }
    df = scan(files, TextFormat(",", null_marker="."))
    assert df.dtypes == [("id", "int"), ("a, b", "string"), ("c", "string")]
    expected = [
        (1, 'x, "y" \\', None),
        (2, None, '5" pin'),
        (3, None, None),
        (4, " é ", None),
    ]
    assert_rows(df, expected)


def test_headerless_files_with_comments_and_declared_types(scan):
    files = {"a.bed": make_tsv("# remark", "chr1¦12.7¦NA", "#again", "chr2¦x¦0.5")}
    text_format = TextFormat(header=False, comment="#", nan_marker="NA")
    df = scan(
        files, text_format, {"chrom": "string", "start": "bigint", "score": "double"}
    )
    assert_rows(df, [("chr1", 12, math.nan), ("chr2", None, 0.5)])


def test_trims_whitespace_and_keeps_literal_quotes(scan):
    files = {
        "a.tsv": make_tsv("# remark", "gene¦note¦day", ' A ¦"open¦2024-01-08', "B¦   ¦")
    }
    df = scan(files, TextFormat(trim=True, quoting=False, comment="#"))
    assert_rows(df, [("A", '"open', date(2024, 1, 8)), ("B", None, None)])


@pytest.mark.parametrize("name", ["Pipe", "TAB", "semicolon", "~", "\\", "::"])
@pytest.mark.parametrize("file_by_file", [False, True])
def test_separators(spark, tmp_path, name, file_by_file):
    separator = resolve_separator(name)
    content = f'a{separator}b\n"x{separator}y"{separator}z\nu{separator}v\n'.encode()
    path = write_files(tmp_path, {"t.txt": content})
    df = scan_delimited(
        spark, path, TextFormat(separator), infer=False, file_by_file=file_by_file
    )
    assert_rows(df, [(f"x{separator}y", "z"), ("u", "v")])


@pytest.mark.parametrize("file_by_file", [False, True])
def test_multiline_fields(spark, tmp_path, file_by_file):
    path = write_files(
        tmp_path,
        {"t.tsv": make_tsv('"id"¦"note"', '"1"¦"a', "", '""b""¦\\"', '"2"¦""')},
    )
    df = scan_delimited(
        spark, path, TextFormat(multiline=True), file_by_file=file_by_file
    )
    assert_rows(df, [(1, 'a\n\n"b"\t\\'), (2, None)])


def test_verbatim_reading(spark, tmp_path):
    path = write_files(
        tmp_path, {"t.hpoa": make_tsv("#x", "id¦q", '007¦"a#', "id¦q", "2¦", "3")}
    )
    df = scan_delimited(
        spark, path, TextFormat(comment="#", quoting=False, verbatim=True)
    )
    assert_rows(df, [("007", '"a#'), ("2", ""), ("3", None)])


@pytest.mark.parametrize("file_by_file", [False, True])
def test_file_names_are_not_url_encoded(spark, tmp_path, file_by_file):
    name = "é a+b (1) 50%.tsv"
    path = write_files(
        tmp_path, {name: make_tsv("a", "1"), "README.txt": b"not a table"}
    )
    options = {"files": "*.tsv", "source_file": "file", "file_by_file": file_by_file}
    assert_rows(scan_delimited(spark, path, TextFormat(), **options), [(1, name)])


def test_mismatched_headers_are_resolved_by_name_or_rejected(spark, tmp_path):
    path = write_files(
        tmp_path, {"a.tsv": make_tsv("x¦y", "1¦2"), "b.tsv": make_tsv("y¦x¦", "3¦4¦5")}
    )
    by_name_df = scan_delimited(spark, path, TextFormat(), file_by_file=True)
    assert_rows(by_name_df.select("x", "y", "_c2"), [(1, 2, None), (4, 3, 5)])
    with pytest.raises((Py4JJavaError, PySparkException), match="FAILED_READ_FILE"):
        scan_delimited(spark, path, TextFormat()).collect()


def test_rejects_duplicate_column_names(spark, tmp_path):
    path = write_files(tmp_path, {"a.tsv": make_tsv("x¦y¦x", "1¦2¦3")})
    with pytest.raises(SchemaError, match="more than once"):
        scan_delimited(spark, path, TextFormat(), file_by_file=True)


@pytest.mark.usefixtures("nothing_fits_in_memory")
def test_lines_are_parsed_with_per_file_headers(spark):
    files = {
        "a": ["#", "#", "#", "x\ty", "1\t2", "x\ty", "3\t4"],
        "b": ["y\tx", "5\t6"],
    }
    rows = [
        (path, n, line)
        for path, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    lines_df = spark.createDataFrame(rows, ["file_path", "line_no", "line_text"])
    parsed_df = NumberedLines(lines_df).fields(TextFormat(comment="#")).select("x", "y")
    assert_rows(parsed_df, [("1", "2"), ("x", "y"), ("3", "4"), ("6", "5")])


def test_missing_files_raise_error(spark, tmp_path, scan):
    with pytest.raises(MissingInputError):
        open_files(spark, str(tmp_path / "absent"))
    with pytest.raises(MissingInputError):
        scan({"a.tsv": make_tsv("x", "1")}, TextFormat(), files="b.*")


@pytest.mark.parametrize("streamed", [False, True])
def test_corrupt_files_are_skipped_and_reported(spark, tmp_path, streamed):
    content = make_tsv("n", *map(str, range(100)))
    archive = make_tar({"a.tsv": content, "b.tsv": content})
    corrupt_files = {
        "cut.tsv.gz": block_gzip(content)[:-3],
        "message.tar.gz": b"Download failed.\n",
        "checksum.tar.gz": gzip.compress(archive)[:-8] + bytes(8),
        "cut_in_member.tar": archive[:1600],
        "cut_between_members.tar": archive[:1024],
    }
    path = write_files(
        tmp_path,
        {**corrupt_files, "good.tar": make_tar({"./../../c.tsv": make_tsv("n", "-1")})},
    )
    delivery = open_files(spark, path, streamed=streamed)
    assert_rows(delivery.fields(TextFormat()).drop(SOURCE_COLUMN), [("-1",)])
    reported_files = {
        row.file_path.rpartition("/")[2] for row in delivery.broken_files().collect()
    }
    assert reported_files == set(corrupt_files)
    assert not (tmp_path.parents[1] / "c.tsv").exists()


def test_extracts_only_matching_archive_members(spark, tmp_path):
    path = write_files(
        tmp_path,
        {
            "a.tar": make_tar(
                {"x/a.tsv": make_tsv("n", "1"), "b.tsv": make_tsv("m", "2")}
            )
        },
    )
    lines_df = open_files(spark, path, members=["a.*"]).scan()
    assert_rows(lines_df.select("line_text"), [("n",), ("1",)])


def test_header_is_resolved_once_per_file(spark, tmp_path):
    path = write_files(
        tmp_path, {"a.tsv": make_tsv("x¦y", "1¦2"), "b.tsv": make_tsv("y¦x", "3¦4")}
    )
    plan = executed_plan(
        open_files(spark, path, file_by_file=True).fields(TextFormat())
    )
    per_record_plan, _, per_file_plan = plan.partition("Generate explode")
    assert "array_position" in per_file_plan and "array_position" not in per_record_plan


def test_preserves_lines_and_numbering_across_block_boundaries(spark):
    line_count = BLOCK_BYTES // 100
    content = "\r\n".join(
        f"{n} " + "é" * 120 for n in range(1, line_count + 1)
    ).encode()
    files_df = spark.createDataFrame(
        [("a.tar", make_tar({"big": content}))], ["file_path", "file_bytes"]
    )
    line_matches_expr = "line_text = concat(line_no, ' ', repeat('é', 120)) AS ok"
    checks_df = unpack_lines(files_df).selectExpr(line_matches_expr)
    assert_rows(checks_df.groupBy("ok").count(), [(True, line_count)])
    assert_rows(
        list_members(files_df).select("size_bytes", "line_feeds"),
        [(len(content), line_count - 1)],
    )
