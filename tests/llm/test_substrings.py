"""Tests for substring deduplication against brute-force n-gram counting."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from locuslake.llm import jobs, passages, substrings
from locuslake.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import assert_rows
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    random_words,
    sha256,
    read_table_rows,
    with_edge_case_rows,
    words_of,
    write_tables,
)

WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


def reference_substring_dedup(rows, width):
    def get_ngrams(words):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    counts = Counter(ngram for _, text in rows for ngram in get_ngrams(words_of(text)))
    for doc_id, text in rows:
        words = words_of(text)
        starts = (i for i, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1)
        removed = {start + offset for start in starts for offset in range(width)}
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, len(words), len(removed), sha256(deduped_text)


@given(st.lists(st.tuples(WORD_LISTS, st.integers(1, 2)), max_size=4), WORD_LISTS)
def test_matching_statistics_return_longest_repeated_suffix_lengths(reference, words):
    counts = Counter()
    for passage, copies in reference:
        for end in range(len(passage) + 1):
            counts.update({tuple(passage[start:end]): copies for start in range(end)})
    expected = [
        max(
            (
                end - start
                for start in range(end)
                if counts[tuple(words[start:end])] > 1
            ),
            default=0,
        )
        for end in range(1, len(words) + 1)
    ]
    assert SuffixAutomaton(reference).matching_statistics(words) == expected


def test_sample_deduplication_matches_reference(spark, data_root):
    rows = read_table_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    assert_rows(
        jobs.repeated_passages(spark, str(data_root / "sf0.01")),
        reference_substring_dedup(rows, 35),
    )


@pytest.mark.usefixtures("nothing_fits_in_memory")
@pytest.mark.parametrize(("width", "broadcast_bytes"), [(35, 0), (8, 2_000)])
def test_deduplicates_skewed_periodic_and_edge_case_texts(
    spark, tmp_path, monkeypatch, width, broadcast_bytes
):
    monkeypatch.setattr(passages, "MAX_OCCURRENCES", 3)
    monkeypatch.setattr(passages, "SECTION_WORDS", 50)
    monkeypatch.setattr(substrings, "BROADCAST_TEXT_BYTES", broadcast_bytes)
    monkeypatch.setattr(substrings, "STREAMED_BYTES_PER_TASK", 1_000)
    rng = random.Random(7)
    base_words = random_words(rng, 200)
    texts = [
        replace_random_words(rng, base_words, rng.randint(0, 5)) for _ in range(30)
    ]
    for length in (width - 1, width, width + 1):
        passage = " ".join(random_words(rng, length))
        texts += [f"before{n} {passage} after{n}" for n in range(rng.choice((2, 6)))]
        texts.append(f"run{length} " * length)
    texts += [
        "up down " * 5_000,
        " ".join(rng.choices("ab", k=300)),
        " ".join(base_words[::-1] * 2),
    ]
    rows = with_edge_case_rows(texts)
    data_dir = write_tables(tmp_path, documents=make_documents(spark, rows))
    assert_rows(
        jobs.repeated_passages(spark, data_dir, width),
        reference_substring_dedup(rows, width),
    )


def test_passage_in_every_document_does_not_skew_its_shard(spark):
    passage = " ".join(random_words(random.Random(8), 60))
    texts = spark.range(0, 3_000, 1, 2).selectExpr(
        "binary(string(id)) AS digest", f"concat_ws(' ', id, '{passage}', id) AS text"
    )
    copies_by_role = (
        passages.shard_passages(texts, 35).groupBy("is_reference").agg(F.sum("copies"))
    )
    assert_rows(copies_by_role, [(True, 2), (False, 2_998)])
