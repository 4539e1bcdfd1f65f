"""Tests comparing benchmark contamination detection with a brute-force n-gram search."""

import random
import re

import pytest

from locuslake.llm import decontamination, jobs
from locuslake.llm.decontamination import mark_contamination
from tests.helpers import assert_rows, executed_plan
from tests.llm.corpora import (
    make_documents,
    sha256,
    read_table_rows,
    with_edge_case_rows,
    write_tables,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(documents, benchmark_items):
    item_ids_by_ngram = {}
    for item_id, text in benchmark_items:
        words = reference_words(text)
        for offset in range(max(1, len(words) - 9) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[offset : offset + 10]), set()).add(
                item_id
            )
    for doc_id, text in documents:
        words = reference_words(text)
        hit_positions = set()
        matched_ids = set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + 10, len(words)) + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[start:end])):
                    hit_positions.update(range(start, end))
                    matched_ids |= item_ids - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))))
        yield doc_id, len(words), len(hit_positions), len(matched_ids), digest, bool(
            hit_positions
        )


def test_matches_reference_on_sample_data(spark, data_root):
    folder = data_root / "sf0.001"
    rows = read_table_rows(folder, "documents", "doc_id", "text")
    expected = list(
        reference_contamination(
            rows, read_table_rows(folder, "benchmark", "item_id", "text")
        )
    )
    result_df = jobs.contamination(spark, str(folder))
    assert any(row[-1] for row in expected) and not re.search(
        "Python|Arrow", executed_plan(result_df)
    )
    assert_rows(result_df, expected)


@pytest.mark.usefixtures("nothing_fits_in_memory")
def test_matches_reference_on_edge_cases_with_sharded_benchmark(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(decontamination, "SHARD_ROWS", 40)
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(["a ", "B,", "b\n"], k=n)) for n in [*range(40), 20_000]
    ]
    items = [(n, " ".join(rng.choices("ab", k=n))) for n in range(6, 20)]
    items += [
        (100, "One!"),
        (9, "éa"),
        (21, "ÉA"),
        (None, "X"),
        (22, None),
        (23, "?!"),
        items[0],
    ]
    rows = with_edge_case_rows([*texts, "éA", "K k"])
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    folder = write_tables(
        tmp_path, documents=make_documents(spark, rows), benchmark=benchmark_df
    )
    assert_rows(jobs.contamination(spark, folder), reference_contamination(rows, items))


def test_lower_containment_threshold_tolerates_replaced_words(spark):
    rows = [
        (0, "z a b c d X f g h i j"),
        (1, "a b X d e f X h i j"),
        (2, "b c d e f g h i j"),
    ]
    benchmark_df = spark.createDataFrame([(1, "a b c d e f g h i j")], BENCHMARK_SCHEMA)
    marked_df = mark_contamination(
        make_documents(spark, rows), benchmark_df, containment_percent=75
    )
    assert_rows(
        marked_df.select("doc_id", "hit_words"),
        [(0, [*range(1, 11)]), (1, []), (2, [])],
    )
