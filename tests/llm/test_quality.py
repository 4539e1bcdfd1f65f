"""Tests for quality rules against a reference implementation, and for the classifier on held-out labels."""

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from locuslake.llm import jobs
from locuslake.llm.quality_classifier import (
    CompressionClassifier,
    fit_classifier,
    score_quality,
)
from locuslake.llm.quality_rules import QualityRules, apply_quality_rules
from tests.helpers import assert_rows, executed_plan, collect_sorted_rows
from tests.llm.corpora import (
    make_documents,
    random_words,
    read_table_rows,
    with_edge_case_rows,
    words_of,
    write_tables,
)


def reference_signals(text):
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated),
        failed,
    )


def test_quality_signals_match_reference(spark, data_root, tmp_path):
    rng = random.Random(1)
    sample = [
        text for (text,) in read_table_rows(data_root / "sf0.001", "documents", "text")
    ]
    repetitive = [
        " ".join(rng.choices("ab", k=length)) for length in (7, 8, 9, 30, 60, 30_000)
    ]
    rows = with_edge_case_rows([*sample, *repetitive, "a " * 8, "a " * 9])
    docs = make_documents(spark, rows).withColumn("source", F.lit("one host"))
    result = jobs.quality_verdicts(spark, write_tables(tmp_path, documents=docs))
    assert_rows(
        result.select(result.columns[:7]),
        [(n, *reference_signals(text)) for n, text in rows],
    )
    assert not re.search("Python|Arrow", executed_plan(result))


@pytest.mark.usefixtures("nothing_fits_in_memory")
def test_removes_boilerplate_and_rejects_documents_left_too_short(spark):
    rng = random.Random(2)
    bodies = [" ".join(random_words(rng, 30)) for _ in range(8)]
    boilerplate = " ".join(random_words(rng, 25))
    rows = [
        (0, f"Page 1 {boilerplate}\n{bodies[0]}", "a"),
        (1, f"{bodies[1]}\n\n  PAGE 22\t{boilerplate} ", "a"),
        (2, f"page 3 {boilerplate}\nlittle else", "a"),
        (3, f"page 1 {boilerplate}\n{bodies[3]}", "b"),
        (4, f"page 2 {boilerplate}\n{bodies[4]}", "b"),
        *[(5, bodies[5], "a")] * 4,
        *[(None, f"{bodies[n]}\nHome", None) for n in (5, 6, 7)],
    ]
    docs = make_documents(spark, rows, ", source string")
    result = apply_quality_rules(docs, QualityRules(max_line_documents=2))
    expected = [
        (0, bodies[0], 27, True),
        (1, f"{bodies[1]}\n", 27, True),
        (2, "little else", 27, False),
        *[(n, text, 0, True) for n, text, _ in rows[3:9]],
        *[(None, bodies[n], 1, True) for n in (5, 6, 7)],
    ]
    assert_rows(
        result.select("doc_id", "clean_text", "n_removed_words", "kept"), expected
    )

    lenient = apply_quality_rules(
        docs, QualityRules(max_line_documents=2, max_line_share=0.75)
    )
    assert_rows(lenient.filter("n_removed_lines > 0").select("source"), [(None,)] * 3)


def test_held_out_accuracy(spark, data_root):
    data_dir = data_root / "sf0.1"
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    rows = collect_sorted_rows(jobs.quality_scores(spark, str(data_dir)))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    test_set = [
        (labels[n], score) for n, held_out, score, _ in rows if held_out and n in labels
    ]
    for label in (0, 1):
        predictions = [
            score >= 0.7 for true_label, score in test_set if true_label == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions)
    assert sum(
        (true_label - score) ** 2 for true_label, score in test_set
    ) < 0.02 * len(test_set)


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    flipped = F.expr("IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    modified_dir = write_tables(
        tmp_path,
        documents=jobs.read_table(spark, data_dir, "documents").repartition(3),
        labels=jobs.read_table(spark, data_dir, "labels").withColumn(
            "quality", flipped
        ),
    )
    assert_rows(
        jobs.quality_scores(spark, modified_dir),
        jobs.quality_scores(spark, data_dir).collect(),
    )


@pytest.mark.parametrize("max_documents", [200, 2000])
def test_mean_score_matches_class_prior_regardless_of_sample_size(spark, max_documents):
    rng = random.Random(3)
    docs = make_documents(
        spark, [(n, " ".join(random_words(rng, 40))) for n in range(2500)]
    )
    uncorrelated_labels = spark.range(2000).selectExpr(
        "id AS doc_id", "int(id % 10 > 0) AS quality"
    )
    classifier = fit_classifier(docs, uncorrelated_labels, max_documents)
    held_out_scores = score_quality(docs.filter("doc_id >= 2000"), classifier)
    assert held_out_scores.agg(F.avg("score")).first()[0] == pytest.approx(
        0.9, abs=0.03
    )


def test_classifier_handles_edge_case_texts_and_labels(spark):
    rows = with_edge_case_rows(
        ["good words", "more good words", "$$$ ###", "### &&&", "unsure"]
    )
    labels = [
        (0, 1),
        (0, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 0),
        (4, 1),
        (5, 0),
        (8, None),
        (None, 1),
    ]
    docs = make_documents(spark, rows)
    classifier = fit_classifier(
        docs, spark.createDataFrame(labels, "doc_id bigint, quality int")
    )
    scored = score_quality(docs, classifier).collect()
    assert len(scored) == len(rows) and len(classifier.pairs) == 2
    assert all(0 <= row.score <= bool(words_of(row.text)) for row in scored)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1), ([0, 0], 0), ([1, 1, 1, 0], 0.75)]
)
def test_falls_back_to_class_prior_with_too_few_labels(labels, score):
    classifier = CompressionClassifier([(label, [b"text"]) for label in labels])
    assert classifier.score([b"any"]) == [score]
