"""Tests for web archive round trips and standard library compatibility. Corrupt archives are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.errors import PythonException

from locuslake.errors import TableExistsError
from locuslake.llm import jobs, web_archives
from locuslake.llm.web_archives import (
    list_archives,
    locate_records,
    read_records,
    write_archives,
)
from locuslake.llm.zip_directory import (
    InvalidArchiveError,
    read_data_offset,
    list_members,
)
from tests.helpers import assert_rows
from tests.llm.corpora import read_table_rows, write_tables

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_external_warc_record(url, body):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: {url}"
    return f"{header}\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()


def make_zip(members, deflated=(), comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, data in members.items():
            archive.writestr(
                name, data, zipfile.ZIP_DEFLATED if name in deflated else None
            )
    return buffer.getvalue()


@pytest.mark.usefixtures("nothing_fits_in_memory")
def test_duplicate_payloads_become_revisit_records_of_max_page_id(
    spark, data_root, tmp_path
):
    large, small = "é" * 500, "é" * 499 + "e"
    sample = read_table_rows(data_root / "sf0.001", "pages", "page_id", "url", "html")
    responses = [
        (900, "u", large),
        (900, "u", large),
        (901, None, small),
        (902, "a\r\nb", small),
    ]
    responses += [
        (903, "", None),
        (904, "u", ""),
        (None, "u", "\r\n\r\nWARC/1.1\r\n" * 100_000),
    ]
    revisits = [(-5, "u", large), (899, "u", large), (None, None, large)]
    pages = spark.createDataFrame(
        [*sample, *responses, *revisits], PAGES_SCHEMA
    ).coalesce(2)

    def build_expected(rows, *record_fields):
        payloads = ((page_id, (html or "").encode()) for page_id, _, html in rows)
        return [
            (n, len(data), hashlib.sha1(data).hexdigest(), *record_fields)
            for n, data in payloads
        ]

    expected = build_expected(sample + responses, "response", None) + build_expected(
        revisits, "revisit", 900
    )
    assert_rows(
        jobs.archived_pages(spark, write_tables(tmp_path, pages=pages)), expected
    )


def test_archives_are_valid_zip_files_and_support_range_reads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(web_archives, "RANGE_BYTES", 700)
    output_dir = tmp_path / "50% of é"
    rows = [(n, f"http://example.org/{n}", f"<p>page {n}") for n in range(30)]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(2)
    write_archives(pages, str(output_dir), max_archive_bytes=2_000)
    archive_paths = list(output_dir.glob("*.wacz"))
    assert len(archive_paths) > 2
    for path in archive_paths:
        with zipfile.ZipFile(path) as archive:
            assert archive.testzip() is None
            assert gzip.decompress(archive.read(web_archives.WARC_MEMBER)).startswith(
                b"WARC/1.1"
            )

    # Simulate the partial file a task leaves behind when its executor is lost.
    (output_dir / "part-lost.wacz").write_bytes(archive_paths[0].read_bytes()[:100])
    locations = locate_records(list_archives(spark, str(output_dir)))
    assert_rows(
        read_records(locations).selectExpr("page_id", "url", "string(payload)"), rows
    )
    filtered_records = read_records(
        locations.filter("url LIKE '%/17'"), LocalFileSystem()
    )
    assert_rows(filtered_records.select("page_id"), [(17,)])
    with pytest.raises(TableExistsError):
        write_archives(pages, str(output_dir))


def test_reads_external_zip64_archives_with_and_without_indexes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    first, second = (
        gzip.compress(make_external_warc_record(url, url * 3)) for url in "ab"
    )

    def make_cdxj_index(url, offset, length):
        entry = {
            "url": url,
            "filename": "1.warc.gz",
            "offset": str(offset),
            "length": str(length),
        }
        return f"!meta 0 {{}}\n{url} 20240101 {json.dumps(entry)}\n".encode()

    members = {
        "archive/1.warc.gz": first + second,
        "archive/2.warc": make_external_warc_record("c", "ccc")
        + make_external_warc_record("d", "ddd"),
        "indexes/1.cdxj": make_cdxj_index("a", 0, len(first)),
        "indexes/2.cdx.gz": gzip.compress(
            make_cdxj_index("b", len(first), len(second))
        ),
    }
    data = make_zip(members, deflated=["indexes/1.cdxj"])
    assert b"PK\x06\x06" in data
    (tmp_path / "crawl.wacz").write_bytes(data)
    records = read_records(locate_records(list_archives(spark, str(tmp_path))))
    assert_rows(
        records.selectExpr("url", "string(payload)"), [(url, url * 3) for url in "abcd"]
    )

    (tmp_path / "packed.zip").write_bytes(make_zip(members, deflated=members))
    with pytest.raises(
        PythonException, match="packed.zip: its WARC members must be stored"
    ):
        locate_records(list_archives(spark, str(tmp_path))).count()


def test_ignores_end_of_central_directory_signature_in_comment():
    data = make_zip({"é.txt": b"content"}, comment=b"PK\x05\x06" + bytes(30))
    file = pa.BufferReader(data)
    (member,) = list_members(file)
    assert member.name == "é.txt"
    assert file.read_at(member.size, read_data_offset(file, member)) == b"content"


@pytest.mark.parametrize("cut", [slice(0), slice(-3), slice(20, None)])
def test_rejects_truncated_archive(cut):
    with pytest.raises(InvalidArchiveError):
        list(list_members(pa.BufferReader(make_zip({"a": b"content"})[cut])))
