"""Tests for the pipeline on injected rows, and for the schema contract shared by all operators.

The injected email address is synthetic test data.
"""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from locuslake.llm import byte_pairs, jobs
from locuslake.llm.__main__ import main
from locuslake.llm.pretokens import vocabulary_path
from locuslake.llm.quality_rules import apply_quality_rules
from locuslake.llm.substrings import remove_repeated_passages
from locuslake.llm.token_counts import TokenCounter, count_tokens
from locuslake.runtime.workspace import materialize
from tests.helpers import assert_rows
from tests.llm.corpora import make_documents, read_table_rows, write_tables

# Column names that operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    "document",
    "words",
    "digest",
    "node",
    "_key",
    "_found",
    "_value",
    "_salt",
    "a.b",
)
OUTPUT_COLUMN_NAMES = (
    "score",
    "predicted",
    "n_words",
    "contaminated",
    "spans",
    "token_ids",
)


def with_columns(docs, names):
    return docs.select("*", *(F.lit(name).alias(name) for name in names))


def test_each_stage_processes_previous_stage_output(spark, data_root):
    data_dir = data_root / "sf0.001"
    texts = dict(read_table_rows(data_dir, "documents", "doc_id", "text"))
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    benchmark_texts = [
        text for (text,) in read_table_rows(data_dir, "benchmark", "text")
    ]
    high_quality = [
        texts[n]
        for n in labels
        if labels[n] and len(texts[n]) > 3000 and texts[n].isascii()
    ]
    first, second, third = (
        " ".join(reversed(text.split())) for text in sorted(set(high_quality))[:3]
    )
    injected_rows = [
        (1000, first),
        (1000, first),
        (1001, first + " and so on"),
        (1002, f"{second} {benchmark_texts[0]}"),
        (1003, f"{third} ann.lee@example.org"),
        (1004, "the&&& of%%% and### in$$$ was*** " * 40),
        (1005, None),
    ]
    docs = make_documents(spark, [*texts.items(), *injected_rows])
    docs = with_columns(docs, INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES).withColumn(
        "n_chars", F.lit(0)
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(data_dir)))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(
            sorted(row.doc_id for row in docs.filter("doc_id >= 1000").collect())
        )
    assert ids_by_stage == [
        [1000, 1000, 1001, 1002, 1003],
        [1000, 1002, 1003],
        *[[1000, 1003]] * 2,
    ]
    assert_rows(
        docs.drop("doc_id", "text", "n_chars").distinct(),
        [INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES],
    )
    assert docs.filter("doc_id = 1003").first().text.endswith(" [EMAIL]")
    assert docs.filter("n_chars <> length(text)").isEmpty()

    encoded = corpus_pipeline.encode_texts(spark, docs, str(data_dir))
    decoded = byte_pairs.decode(
        encoded, byte_pairs.read_ranks(vocabulary_path(jobs.RANK_FILE))
    )
    expected = docs.select("doc_id", "text").collect()
    assert len(expected) > 0.7 * len(texts)
    assert_rows(decoded.selectExpr("doc_id", "string(decoded)"), expected)


@pytest.fixture(scope="module")
def empty_folder(spark, data_root, tmp_path_factory):
    names = ("documents", "labels", "benchmark", "pages")
    tables = {
        name: jobs.read_table(spark, str(data_root / "sf0.001"), name) for name in names
    }
    empty_tables = {name: table.limit(0) for name, table in tables.items()}
    return write_tables(tmp_path_factory.mktemp("empty"), **empty_tables)


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.token_counts,
        jobs.quality_verdicts,
        jobs.archived_pages,
        jobs.main_texts,
        jobs.repeated_passages,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


@pytest.mark.usefixtures("nothing_fits_in_memory")
@pytest.mark.parametrize(
    ("operator", "result"),
    [
        (lambda docs: count_tokens(docs, TokenCounter([(b" ", b"b")])), "n_tokens"),
        (lambda docs: apply_quality_rules(docs, host="doc_id"), "n_words"),
        (lambda docs: remove_repeated_passages(docs, min_words=2), "n_removed"),
    ],
    ids=["tokens", "rules", "passages"],
)
def test_output_overwrites_same_named_columns_and_preserves_others(
    spark, operator, result
):
    docs = with_columns(
        make_documents(spark, [(1, "a b")] * 30),
        [*INTERNAL_COLUMN_NAMES, result.upper()],
    )
    rows = operator(docs.withColumn("tags", F.expr("map('k', 1)"))).collect()
    assert len(rows) == 30 and result.upper() not in rows[0]
    assert [rows[0][name] for name in (*INTERNAL_COLUMN_NAMES, "tags", result)] == [
        *INTERNAL_COLUMN_NAMES,
        {"k": 1},
        2,
    ]


def test_job_runs_from_cli(spark, data_root, tmp_path):
    main(["token_counts", "-D", str(data_root / "sf0.001"), "-O", str(tmp_path)])
    ids = read_table_rows(data_root / "sf0.001", "documents", "doc_id")
    assert_rows(spark.read.parquet(str(tmp_path)).select("doc_id"), ids)
