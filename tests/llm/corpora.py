"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Éa éa b c\x1cd\x85e \x00 😀 İK ΑΣ.",
    "it's  we'll\n\n  I'M 12,5 <|endoftext|><|endoftext|> ",
    "a b\r\na b\r\n\r\na b",
    "x " * 70,
]


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the text."""
    return hashlib.sha256(text.encode()).hexdigest()


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random pronounceable words with few duplicates."""
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> str:
    """Replace ``num_edits`` randomly chosen words and join the result with spaces."""
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a two-partition DataFrame of ``doc_id``, ``text`` and any ``extra_ddl`` columns."""
    return spark.createDataFrame(
        list(rows), f"doc_id bigint, text string{extra_ddl}"
    ).coalesce(2)


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple[int | None, str | None]]:
    """Assign IDs to texts, adding edge cases, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, "another text under a used id"), (None, rows[2][1])]


def write_tables(folder: Path, **tables: DataFrame) -> str:
    """Write each DataFrame as a Parquet table under ``folder`` and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def read_table_rows(folder: Path, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without using Spark."""
    table = pq.read_table(folder / f"{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
