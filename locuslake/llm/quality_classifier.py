"""Compression-based text quality classifier.

One zstandard dictionary is trained on good texts and one on bad texts. The better a text compresses
with the first relative to the second, the more likely it is to be good. The size difference,
normalised by text length, is calibrated into a probability on held-out examples.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.functions.sqltext import column
from locuslake.llm.columns import text_or_empty, with_result_columns
from locuslake.llm.tasks import map_arrays, map_texts
from locuslake.runtime.workspace import materialize

# Compress in chunks: in a long text, back-references to itself would outweigh any dictionary.
CHUNK_BYTES = 256
DICTIONARY_BYTES = 32 << 10
# Size limit and minimum length for lines common to both classes, appended to both dictionaries.
COMMON_BYTES, MIN_COMMON_LINE_BYTES = 8 << 10, 24
COMPRESSION_LEVEL = 3
FRAME_HEADER_BYTES = 9
# Length smoothing: a text of this size gets half the per-byte weight of a very long text.
HALF_EVIDENCE_BYTES = 256
# Weak L2 regularisation keeps the calibration weights finite when the classes are separable.
RIDGE = 0.05

# A (label, text chunks) pair, where the label is 1 for good and 0 for bad.
Example = tuple[int, Sequence[bytes]]


def _split_into_chunks(data: bytes) -> list[bytes]:
    size = len(data)
    n_chunks = max(1, round(size / CHUNK_BYTES))
    return [
        data[i * size // n_chunks : (i + 1) * size // n_chunks] for i in range(n_chunks)
    ]


def _train_dictionary(examples: Sequence[Example], target_label: int) -> bytes:
    samples = [
        chunk for label, chunks in examples if label == target_label for chunk in chunks
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=200, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little data to train on, so use the raw samples as the dictionary.
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _find_common_lines(examples: Sequence[Example]) -> bytes:
    """Return boilerplate shared by both classes, which would bias scores if in one dictionary."""
    line_counts = Counter(), Counter()
    for label, chunks in examples:
        line_counts[label].update(
            line for chunk in chunks for line in chunk.splitlines()
        )
    common = (line for line, _ in (line_counts[0] & line_counts[1]).most_common())
    return b"\n".join(line for line in common if len(line) >= MIN_COMMON_LINE_BYTES)[
        :COMMON_BYTES
    ]


def _compute_features(
    good: bytes, bad: bytes, texts: Sequence[Sequence[bytes]]
) -> np.ndarray:
    """Return each text's compressed size difference, mean compressed size and length, normalised.

    The last two give context for the difference: a repetitive text compresses well without a
    dictionary, and a short text carries little signal.
    """
    sizes = []
    for dictionary in (good, bad):
        compress = zstandard.ZstdCompressor(
            level=COMPRESSION_LEVEL,
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        ).compress
        sizes.append(
            [sum(len(compress(c)) - FRAME_HEADER_BYTES for c in text) for text in texts]
        )
    good_sizes, bad_sizes = np.array(sizes)
    lengths = np.array([sum(map(len, text)) for text in texts])
    features = np.column_stack(
        [bad_sizes - good_sizes, (bad_sizes + good_sizes) / 2, lengths]
    )
    return features / (lengths[:, None] + HALF_EVIDENCE_BYTES)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with Newton's method and return its slopes and intercept."""
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-6
    design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = _sigmoid(design @ weights)
        hessian = design.T * (probs * (1 - probs)) @ design + RIDGE * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - labels) + RIDGE * weights
        )
    slopes = weights[:-1] / std
    return slopes, float(weights[-1] - slopes @ mean)


@dataclass(frozen=True)
class _CalibratedPair:
    """Good and bad dictionaries with a logistic regression over their compression features."""

    good: bytes
    bad: bytes
    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, train: Sequence[Example], holdout: Sequence[Example], good_share: float
    ) -> "_CalibratedPair":
        common = _find_common_lines(train)
        good = _train_dictionary(train, 1) + common
        bad = _train_dictionary(train, 0) + common
        labels, texts = zip(*holdout)
        slopes, intercept = _calibrate(
            _compute_features(good, bad, texts), np.array(labels)
        )
        sampling_bias = _logit(np.mean(labels)) - _logit(good_share)
        return cls(good, bad, slopes, intercept - sampling_bias)

    def score(self, texts: Sequence[Sequence[bytes]]) -> np.ndarray:
        return _sigmoid(
            _compute_features(self.good, self.bad, texts) @ self.slopes + self.intercept
        )


class CompressionClassifier:
    """Two-fold ensemble that trains dictionaries on each fold and calibrates them on the other.

    ``good_share`` is the class prior: the fraction of good texts in the source population. It
    defaults to the fraction in ``examples``. If either class has fewer than two examples, scores
    fall back to this prior.
    """

    def __init__(
        self, examples: Sequence[Example], good_share: float | None = None
    ) -> None:
        n_bad = sum(label == 0 for label, _ in examples)
        self.good_share = (
            1 - n_bad / max(1, len(examples)) if good_share is None else good_share
        )
        by_label = sorted(examples, key=itemgetter(0))
        folds = (
            [by_label[::2], by_label[1::2]]
            if min(n_bad, len(examples) - n_bad) >= 2
            else []
        )
        self.pairs = [
            _CalibratedPair.fit(train, holdout, self.good_share)
            for train, holdout in zip(folds, reversed(folds))
        ]

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each full text is good, or 0 if it is blank."""
        chunks = list(map(_split_into_chunks, texts))
        scores = np.mean(
            [pair.score(chunks) for pair in self.pairs] or [self.good_share], axis=0
        )
        return scores * np.array([bool(text.strip()) for text in texts])


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 1000,
    max_chunks: int = 16,
    key: str = "doc_id",
    label: str = "quality",
    text: str = "text",
) -> CompressionClassifier:
    """Fit a classifier on a bounded sample of the documents labelled 1 or 0 in ``labels``.

    Samples up to ``max_documents`` distinct texts per class by hash, and up to ``max_chunks``
    evenly spaced chunks per text. Empty texts, null ids, other label values and ids with
    conflicting labels are excluded. Scores are calibrated to the class distribution of all
    labelled documents, so they are comparable whether or not the sample limit is reached. Only ids
    are shuffled.
    """

    def sample_class(df: DataFrame, value: int) -> DataFrame:
        return (
            df.filter(F.col("label") == value)
            .orderBy(F.xxhash64("id"))
            .limit(max_documents)
        )

    def sample_chunks(data: bytes) -> list[bytes]:
        chunks = _split_into_chunks(data)
        return chunks[:: -(-len(chunks) // max_chunks)]

    texts = docs.select(column(key).alias("id"), text_or_empty(text).alias("text"))
    doc_labels = materialize(
        labels.select(column(key).alias("id"), column(label).cast("int").alias("label"))
        .groupBy("id")
        .agg(F.when(F.min("label") == F.max("label"), F.min("label")).alias("label"))
        .join(texts.select("id").distinct(), "id", "left_semi")
    )
    sample = (
        texts.filter("text <> ''")
        .join(
            F.broadcast(sample_class(doc_labels, 0).union(sample_class(doc_labels, 1))),
            "id",
        )
        .select(
            "label",
            map_texts(sample_chunks, "array<binary>", F.col("text")).alias("pieces"),
        )
        .distinct()
        .orderBy(F.xxhash64("pieces", "label"))
    )
    (good_share,) = doc_labels.filter("label IN (0, 1)").agg(F.avg("label")).first()
    return CompressionClassifier(
        list(map(tuple, sample.take(2 * max_documents))), good_share
    )


def score_quality(
    docs: DataFrame,
    classifier: CompressionClassifier,
    threshold: float = 0.7,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0).

    The score depends only on the text. Null or blank texts score 0, and long texts are scored over
    all their chunks. No shuffle is required.
    """
    data = text_or_empty(text).cast("binary")
    score = map_arrays(
        lambda texts: classifier.score(texts.to_pylist()), "double", data
    )
    scored = with_result_columns(docs, docs, score=score)
    return with_result_columns(
        scored, scored, predicted=(F.col("score") >= threshold).cast("int")
    )
