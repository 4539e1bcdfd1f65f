"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from locuslake.llm import jobs, near_duplicates
from locuslake.llm.minhash import MinHasher
from locuslake.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.helpers import assert_rows
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    random_words,
    read_table_rows,
    with_edge_case_rows,
    words_of,
)


def shingle_set(text):
    words = words_of((text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words}


def brute_force_clusters(rows, threshold_percent):
    shingle_sets = [shingle_set(text) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), shingles, doc_label in zip(rows, shingle_sets, labels):
        member_ids = (
            n
            for (n, _), label in zip(rows, labels)
            if label == doc_label and n is not None
        )
        min_id = min(member_ids, default=None)
        yield doc_id, len(shingles), min_id, doc_id == min_id


def make_near_duplicate_texts():
    """Build edited copies of one text, a chain of overlapping texts, and pairs on both sides of the threshold."""
    rng = random.Random(3)
    base_words = random_words(rng, 150)
    chain_words = random_words(rng, 400)
    pair_words = random_words(rng, 104)
    variants = [
        replace_random_words(rng, base_words, rng.randint(1, 4)) for _ in range(90)
    ]
    chain = [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 6)]
    at_threshold = [
        " ".join(words) for words in (pair_words, pair_words[:89], pair_words[16:])
    ]
    texts = [*variants, *chain, *at_threshold, variants[0].upper().replace(" ", "\n")]
    texts += ["a b c", "c b a", "a b b c", *("z " * count for count in range(1, 8))]
    rng.shuffle(texts)
    return texts


def test_sample_clusters_match_brute_force(spark, data_root):
    rows = read_table_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    result = jobs.near_duplicate_groups(spark, str(data_root / "sf0.001"))
    assert_rows(result, brute_force_clusters(rows, 85))


@pytest.mark.usefixtures("nothing_fits_in_memory")
def test_bucket_tiling_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "BLOCK_WEIGHT", 8 * near_duplicates.MEMBER_WEIGHT
    )
    rows = with_edge_case_rows(make_near_duplicate_texts())
    result = group_near_duplicates(make_documents(spark, rows), MinHasher(85))
    assert_rows(result, brute_force_clusters(rows, 85))


def test_original_is_bucket_leader_for_edited_copies(spark):
    rng, hasher = random.Random(11), MinHasher()
    original = random_words(rng, 150)
    texts = [
        replace_random_words(rng, original, 0 if node == 77 else 3)
        for node in range(200)
    ]
    rows = [
        (n, 146, hasher.sketch(text.encode())[2].tolist())
        for n, text in enumerate(texts)
    ]
    nodes = spark.createDataFrame(rows, "node long, n_shingles long, bands array<long>")
    followers = near_duplicates._find_bucket_followers(nodes).filter("leader = 77")
    assert followers.select("node").distinct().count() == 199


def test_tiling_skips_pairs_within_a_connected_component(spark):
    followers = spark.range(100_000).selectExpr(
        "0 AS band", "7L AS bucket", "id AS node"
    )
    weighted = followers.withColumn(
        "weight", F.lit(near_duplicates.BLOCK_WEIGHT // 500)
    )
    components = spark.range(99_990).selectExpr("id AS node", "0L AS component")
    tile_sizes = (
        near_duplicates._build_follower_tiles(weighted, components)
        .groupBy("tile")
        .count()
    )
    largest, total = tile_sizes.agg(F.max("count"), F.sum("count")).first()
    assert largest < 700 and total < 103_000


def test_deduplication_keeps_one_row_per_cluster(spark):
    rng = random.Random(4)
    first, second, third = (random_words(rng, 200) for _ in range(3))
    originals = [
        (1, " ".join(first)),
        (5, " ".join(second)),
        (8, ""),
        (9, ""),
        (None, None),
    ]
    duplicates = [
        originals[0],
        (2, replace_random_words(rng, first, 2)),
        (None, originals[1][1]),
    ]
    same_id = [(7, replace_random_words(rng, third, 1)) for _ in range(2)]
    result = drop_near_duplicates(
        make_documents(spark, [*duplicates, *originals, *same_id])
    ).collect()
    assert len(result) == len(originals) + 1 and set(originals) < set(
        map(tuple, result)
    ) < {*originals, *same_id}


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("shared", [0, 150, 270])
def test_jaccard_estimates_and_band_collision_rates_match_theory(bits, shared):
    rng = random.Random(5)
    hasher = MinHasher(bits=bits)
    estimates = []
    band_collisions = []
    for _ in range(100):
        words = random_words(rng, 604 - shared)
        sketches = (
            hasher.sketch(" ".join(part).encode())
            for part in (words[:304], words[-304:])
        )
        _, _, bands, signatures = zip(*sketches)
        estimates.append(
            hasher.estimate(*(np.frombuffer(s, np.uint64) for s in signatures))
        )
        band_collisions.append(np.equal(*bands))
    similarity = shared / (600 - shared)
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.025)
    assert np.mean(band_collisions) == pytest.approx(similarity**5, abs=0.025)
