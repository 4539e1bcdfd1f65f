"""Partition a corpus into reference shards so that identical word windows share a shard.

Each window has a *fingerprint* that depends only on its words. Windows whose fingerprint is unique
in the corpus are filtered out. Texts are split into *sections* with pseudorandom labels, and a
fingerprint's shard is the minimum label among its occurrences. Adjacent windows usually map to the
same shard, so they are shuffled together as *passages*.

The first pass fingerprints a window by its minimum shingle hash, as in winnowing, which needs a
tenth of the rows. Windows with a high-frequency (``crowded``) fingerprint get a second pass using
the full window hash. If that is also high-frequency, the occurrences in two sections serve as the
reference and the rest are only streamed. A shard's reference is therefore bounded by the section
size, no matter how often a text repeats.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.llm.hashing import combine_hashes, hash_shingles
from locuslake.llm.tasks import map_texts
from locuslake.operators.joins import shuffled_lookup
from locuslake.runtime.workspace import materialize

SECTION_WORDS = 1024
# A fingerprint with more occurrences than this is a hot key and is flagged as ``crowded``.
MAX_OCCURRENCES = 32

PASSAGE_SCHEMA = "shift int, text binary, shard bigint, is_reference boolean"
# A repeated fingerprint, its minimum and maximum section labels, and its hot key flag.
ROUTING_COLUMNS = ("fingerprint", "first", "last", "crowded")


def _rolling_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values


def _hash_sections(piece_id: int, positions: np.ndarray) -> np.ndarray:
    sections = (positions // SECTION_WORDS).astype(np.uint64)
    return combine_hashes(sections, np.uint64(piece_id % 2**64)).view(np.int64)


@dataclass(frozen=True)
class _Fingerprinter:
    """Fingerprints each window by its minimum shingle hash."""

    window_words: int
    shingle_words: int

    def _hashes(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        hashes = hash_shingles(words, self.shingle_words).view(np.int64)
        return hashes, _rolling_extreme(
            np.minimum, hashes, self.window_words - self.shingle_words + 1
        )

    def occurrences(
        self, text: bytes, piece_id: int
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return the hash and section label of each window's minimum shingle, including ties."""
        words = text.split()
        if len(words) < self.window_words:
            return None
        hashes, minima = self._hashes(words)
        padding = np.full(len(hashes) - len(minima), -(2**63))
        max_of_minima = _rolling_extreme(
            np.maximum, np.concatenate([padding, minima, padding]), len(padding) + 1
        )
        positions = np.flatnonzero(hashes == max_of_minima)
        return hashes[positions], _hash_sections(piece_id, positions)

    def cut(self, text: bytes, piece_id: int, routes: list[int]) -> list[tuple]:
        """Split a text into passages using its repeated fingerprints' sorted, flattened routes."""
        words = text.split()
        if len(words) < self.window_words:
            return []
        _, minima = self._hashes(words)
        route_table = np.array(routes).reshape(-1, len(ROUTING_COLUMNS))
        route_indices = np.minimum(
            np.searchsorted(route_table[:, 0], minima), len(route_table) - 1
        )
        fingerprint, shard, max_label, is_hot_key = route_table[route_indices].T
        is_repeated, is_reference = fingerprint == minima, is_hot_key == 0
        if self.shingle_words == self.window_words:
            label = _hash_sections(piece_id, np.arange(len(minima)))
            is_reference |= (label == shard) | (label == max_label)
        else:
            shard = np.where(is_reference, shard, 0)

        assignments = np.column_stack([is_repeated, is_reference, shard])
        boundaries = (
            np.flatnonzero((assignments[1:] != assignments[:-1]).any(axis=1)) + 1
        ).tolist()
        overlap = self.window_words - 1
        return [
            (
                start,
                b" ".join(words[start : end + overlap]),
                int(shard[start]),
                bool(is_reference[start]),
            )
            for start, end in zip([0, *boundaries], [*boundaries, len(minima)])
            if is_repeated[start]
        ]


def _filter_candidate_passages(
    passages: DataFrame, fingerprinter: _Fingerprinter
) -> DataFrame:
    """Return the parts of ``passages`` with repeated window fingerprints, each with its shard."""
    pieces = passages.withColumn("piece", F.xxhash64("digest", "offset"))
    text, piece_id = F.col("text"), F.col("piece")
    occurrences_col = map_texts(
        fingerprinter.occurrences,
        "fingerprint array<bigint>, label array<bigint>",
        text,
        piece_id,
    )
    occurrences = materialize(
        pieces.select("piece", "copies", occurrences_col.alias("found"))
    ).selectExpr(
        "piece", "copies", "inline(arrays_zip(found.fingerprint, found.label))"
    )
    total = F.sum("copies")
    repeated_fingerprints = (
        occurrences.groupBy("fingerprint")
        .agg(
            F.min("label").alias("first"),
            F.max("label").alias("last"),
            total.alias("total"),
        )
        .filter("total > 1")
        .select(
            *ROUTING_COLUMNS[:-1],
            (F.col("total") > MAX_OCCURRENCES).cast("bigint").alias("crowded"),
        )
    )
    routes = (
        shuffled_lookup(
            occurrences.drop("copies", "label"),
            repeated_fingerprints,
            ["fingerprint"],
            "inner",
        )
        .distinct()
        .groupBy("piece")
        .agg(
            F.flatten(F.sort_array(F.collect_list(F.array(*ROUTING_COLUMNS)))).alias(
                "routes"
            )
        )
    )
    parts = map_texts(
        fingerprinter.cut,
        f"array<struct<{PASSAGE_SCHEMA}>>",
        text,
        piece_id,
        F.col("routes"),
    )
    return materialize(
        shuffled_lookup(pieces, routes, ["piece"], "inner")
        .select("digest", "offset", "copies", parts.alias("parts"))
        .select("digest", "offset", "copies", F.inline("parts"))
        .groupBy(
            "digest",
            F.expr("offset + shift AS offset"),
            "text",
            "shard",
            "is_reference",
        )
        .agg(F.sum("copies").alias("copies"))
    )


def shard_passages(texts: DataFrame, window_words: int) -> DataFrame:
    """Return passages that may contain repeated windows, given ``text`` and ``digest`` columns.

    Each passage has the source text's ``digest`` and number of ``copies``, the ``offset`` of its
    first word, its own ``text``, its ``shard`` and an ``is_reference`` flag. Each repeated window
    belongs to exactly one passage and occurs at least twice in that shard's reference passages.
    """
    full_texts = texts.selectExpr("digest", "0 AS offset", "text", "1L AS copies")
    winnowed = _filter_candidate_passages(
        full_texts, _Fingerprinter(window_words, window_words // 2)
    )
    hot_key_passages = winnowed.filter("NOT is_reference").select(full_texts.columns)
    resharded = _filter_candidate_passages(
        hot_key_passages, _Fingerprinter(window_words, window_words)
    )
    return winnowed.filter("is_reference").union(resharded)
