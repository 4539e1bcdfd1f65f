"""Test helpers for comparing results and building small provider files."""

import io
import math
import struct
import tarfile
import zlib
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from locuslake.sources.landing import SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding errors don't reorder rows."""
    exact_values = [float if isinstance(value, float) else value for value in row]
    rounded_floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return repr(exact_values), rounded_floats


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_match, actual_row, expected_row)
        ):
            pytest.fail(
                f"of {len(actual)} rows ({len(expected)} expected): {actual_row} != {expected_row}"
            )
    assert len(actual) == len(expected)


def run_sql(folder: Path | str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the landing tables in ``folder``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(parquet_glob)).to_view(name)
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, folder: Path | str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    expected = run_sql(folder, sql)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_rows(df, expected.fetchall())


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def make_tsv(*lines: str) -> bytes:
    """Build TSV content from lines that use ``¦`` as a placeholder for tabs."""
    return "".join(line.replace("¦", "\t") + "\n" for line in lines).encode()


def make_tar(members: Mapping[str, bytes]) -> bytes:
    """Build an in-memory tar archive of regular files."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in members.items():
            header = tarfile.TarInfo(name)
            header.size = len(content)
            archive.addfile(header, io.BytesIO(content))
    return buffer.getvalue()


def block_gzip(content: bytes, block_bytes: int = 16) -> bytes:
    """Compress content into small BGZF blocks that split lines, followed by the empty EOF block."""

    def compress_block(data: bytes) -> bytes:
        deflated = zlib.compress(data, wbits=-15)
        header = b"\x1f\x8b\x08\x04" + bytes(6) + b"\x06\x00BC\x02\x00"
        trailer = struct.pack("<II", zlib.crc32(data), len(data))
        return header + struct.pack("<H", len(deflated) + 25) + deflated + trailer

    offsets = range(0, len(content), block_bytes)
    return b"".join(
        compress_block(content[offset : offset + block_bytes]) for offset in offsets
    ) + compress_block(b"")


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    """Write files under ``folder`` and return its path."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def get_parquet_mtimes(folder: Path | str) -> dict[str, int]:
    """Map each Parquet part file under ``folder`` to its modification time, to detect rewrites."""
    part_files = Path(folder).rglob("part-*.parquet")
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns for path in part_files
    }
