"""Tests for token counts and token IDs against Hugging Face tokenizers and tiktoken."""

import json
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from locuslake.llm import byte_pairs, jobs, pretokens
from locuslake.llm.pretokens import SPLIT_PATTERN, vocabulary_path
from locuslake.llm.token_counts import TokenCounter
from tests.helpers import assert_rows
from tests.llm.corpora import (
    make_documents,
    sha256,
    read_table_rows,
    with_edge_case_rows,
    write_tables,
)

TRICKY_TEXTS = st.text(
    st.sampled_from("aaabe'sltv 01\n\t\r\x1c\x85\xa0 é漢😀́=-"), max_size=40
)
LONG_TEXTS = ["a" * 30_001, "ab" * 9_000, " " * 5_000 + "x", "the end. " * 20_000]


def make_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(vocabulary_path(jobs.RANK_FILE))


@pytest.fixture(scope="module")
def encoders(ranks):
    return byte_pairs.Encoder(ranks), make_tiktoken_encoding(ranks)


@pytest.fixture(scope="module")
def counters():
    path = vocabulary_path(jobs.TOKENIZER_FILE)
    return TokenCounter.from_file(path), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def corpus(spark, data_root, tmp_path_factory):
    sample = [
        text for (text,) in read_table_rows(data_root / "sf0.001", "documents", "text")
    ]
    rows = with_edge_case_rows([*sample, *LONG_TEXTS])
    return rows, write_tables(
        tmp_path_factory.mktemp("tokens"), documents=make_documents(spark, rows)
    )


def test_token_counts_match_huggingface(spark, corpus, counters):
    rows, data_dir = corpus
    expected = []
    for doc_id, text in rows:
        count = len(counters[1].encode(text or "", add_special_tokens=False))
        expected.append((doc_id, len((text or "").encode()), count, count > 512))
    assert_rows(jobs.token_counts(spark, data_dir), expected)


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus, encoders):
    rows, data_dir = corpus
    expected = []
    for doc_id, text in rows:
        ids = encoders[1].encode_ordinary(text or "")
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text or ""))
        )
    assert_rows(jobs.token_round_trip(spark, data_dir), expected)


@settings(deadline=None)
@given(st.lists(TRICKY_TEXTS, max_size=5))
def test_tokenization_matches_reference_libraries(counters, encoders, texts):
    assert counters[0].count(texts) == [len(counters[1].encode(text)) for text in texts]
    assert encoders[0].encode(texts).to_pylist() == list(
        map(encoders[1].encode_ordinary, texts)
    )


def test_unicode_character_classes_match_tiktoken():
    all_chars = "".join(
        chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000
    )
    for pattern in (r"\p{L}", r"\p{N}", r"\s"):
        reference = make_tiktoken_encoding(
            {bytes([byte]): byte for byte in range(256)}, pattern
        )
        matches = pretokens.Pretokenizer(pattern).split(all_chars)
        assert "".join(matches) == reference.decode(
            reference.encode_ordinary(all_chars)
        )


@pytest.mark.parametrize("seed", range(5))
def test_bpe_merge_can_enable_lower_rank_merge(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(60)}
    )
    rng.shuffle(tokens)
    ranks = {
        token: 97 * n
        for n, token in enumerate([*tokens, *(bytes([b]) for b in range(256))])
    }
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(200)]
    expected = list(map(make_tiktoken_encoding(ranks).encode_ordinary, texts))
    assert byte_pairs.Encoder(ranks).encode(texts).to_pylist() == expected


def test_rank_queue_finds_lowest_rank_across_levels():
    queue = byte_pairs.RankQueue(300_000)
    active_ranks = [0, 63, 64, 4095, 4096, 262_144, 299_999]
    for rank in reversed(active_ranks):
        queue.open(rank)
    for rank in active_ranks:
        assert queue.lowest() == rank
        queue.close(rank)
    assert len(queue.levels) == 4 and not any(map(any, queue.levels))


def test_pretoken_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(pretokens, "MEMO_ENTRIES", 2)
    pretokenizer = pretokens.Pretokenizer(r"\S+")
    texts = ["a bb ccc a", "", "x" * 99]
    for _ in range(2):
        assert pretokenizer.results(texts, lambda tokens: map(len, tokens)) == [
            [1, 2, 3, 1],
            [],
            [99],
        ]
        assert len(pretokenizer.memo) == 2


def test_decode_handles_edge_case_token_ids(spark, ranks):
    partial_utf8_id = ranks[b"\xc3"]
    id_lists = [None, [], [partial_utf8_id], [0, None], [-1], [len(ranks)], [10**6]]
    df = spark.createDataFrame(enumerate(id_lists), "n int, token_ids array<int>")
    decoded = byte_pairs.decode(df, ranks).select("n", "decoded")
    assert_rows(decoded, enumerate([None, b"", b"\xc3", None, None, None, None]))


def test_rejects_unsupported_vocabularies(tmp_path):
    spec = {"model": {"type": "Unigram"}, "pre_tokenizer": None, "normalizer": None}
    (tmp_path / "other.json").write_text(json.dumps({**spec, "added_tokens": []}))
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter.from_file(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="every byte"):
        byte_pairs.Encoder({b"a": 0})
