"""Tests for PII pattern matching against reference regexes, and for the tagger on held-out examples.

All addresses, numbers and credentials here are synthetic test data.
"""

import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from locuslake.llm import jobs
from locuslake.llm.personal_data import (
    fit_tagger,
    mask_personal_data,
    find_pattern_spans,
)
from locuslake.llm.personal_data_examples import generate_synthetic_examples
from locuslake.llm.span_tagger import WINDOW, Span
from tests.helpers import assert_rows, collect_sorted_rows
from tests.llm.corpora import make_documents, random_words, sha256, read_table_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a.@_+- (é😀",
    "a@b.c",
    "1.2",
    "255",
    "256",
    "0000",
    "0001",
    "+1",
    "4111111111111111",
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text):
    matches = (
        (k, m)
        for k, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, data_root):
    return fit_tagger(jobs.read_table(spark, str(data_root / "sf0.001"), "documents"))


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference(text):
    assert list(find_pattern_spans(text)) == reference_spans(text)


def test_long_character_runs_are_scanned_in_linear_time():
    assert not list(
        find_pattern_spans("a" * 500_000 + " @ " + "7" * 500_000 + ".1.1.1")
    )


def test_sample_spans_match_reference(spark, data_root):
    texts = dict(read_table_rows(data_root / "sf0.01", "documents", "doc_id", "text"))
    rows = collect_sorted_rows(
        jobs.personal_data_spans(spark, str(data_root / "sf0.01"))
    )
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, actual_spans in rows:
        spans = sorted(reference_spans(texts[doc_id]), key=lambda span: span[1])
        expected_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert digest == sha256(",".join(expected_spans)) and set(
            expected_spans
        ) <= set(actual_spans.split(","))
        has_credential = bool(re.search("password=|AKIA|token = ", texts[doc_id]))
        assert ("secret" in actual_spans) == has_credential
        assert expected_spans or has_credential or not actual_spans


def test_tagger_accuracy_on_held_out_examples(tagger):
    prose = [" ".join(random_words(random.Random(n), 40)) for n in range(20)]
    texts, expected = zip(*generate_synthetic_examples(prose, 500, seed=99))
    n_correct = sum(
        predicted == spans for predicted, spans in zip(tagger.find(texts), expected)
    )
    assert n_correct >= 0.93 * len(texts)


def test_detects_full_span_across_window_boundaries(tagger):
    prose = " ".join(random_words(random.Random(9), 200))
    phone = "(202) 555-0143"
    offsets = range(2 * WINDOW)
    predicted = tagger.find(
        [f"{prose[:offset]} {phone} {prose[offset:]}" for offset in offsets]
    )
    assert predicted == [
        [Span("phone", offset + 1, offset + 1 + len(phone))] for offset in offsets
    ]


def test_adjacent_values_leave_no_digits_unmasked(spark, tagger):
    values = ["+1 (202) 555-0143", "202-555-0187", "192.0.2.17", "4111111111111111"]
    rows = [
        sep.join(pair)
        for sep in (" ", "\n", ", ")
        for pair in product(values, repeat=2)
    ]
    rows += [" ".join([value] * 40) for value in values]
    docs = make_documents(
        spark, [(n, f"these are {row} and so on") for n, row in enumerate(rows)]
    )
    masked = mask_personal_data(docs, tagger).select("masked_text")
    assert_rows(
        masked.filter("masked_text NOT RLIKE '^these are [^0-9]+ and so on$'"), []
    )


def test_masks_personal_data(spark, tagger):
    long_text = "so it goes on and on. " * 30_000
    cases = [
        (None, None),
        ("", ""),
        ("", ""),
        ("😀 write to ann.lee@example.org or call", "😀 write to [EMAIL] or call"),
        ("the line is 202-555-0143 and", "the line is [PHONE] and"),
        (
            "log in with password=9f3c01ab77d2e45c08 then",
            "log in with password=[SECRET] then",
        ),
        ("from root@192.0.2.17 again", "from [EMAIL] again"),
        (
            "order 4111111111111112 of 2024-01-08",
            "order 4111111111111112 of 2024-01-08",
        ),
        (f"{long_text}4111 1111 1111 1111", f"{long_text}[CARD]"),
    ]
    masked = mask_personal_data(
        make_documents(spark, [(None, text) for text, _ in cases]), tagger
    )
    assert_rows(masked.select("text", "masked_text"), cases)
