"""Character-level span tagging with a bidirectional LSTM and a linear-chain CRF.

Texts are split into overlapping windows so that the batch shape is independent of text length. Each
window is decoded with Viterbi. The window paths are then merged where they agree, and spans are
extracted from the merged path.
"""

import itertools
import random
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from locuslake.llm.recurrent import BiLstm, minimise_with_adam, random_weights

WINDOW, OVERLAP = 224, 32
TRAINING_WINDOW = 80
WINDOW_BATCH_SIZE = 1024

# Each ASCII character has its own token id. All other characters share one, and one is for padding.
NON_ASCII, PADDING = 128, 129
OUTSIDE = 0


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _encode_chars(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), NON_ASCII).astype(
        np.uint8
    )


def crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute gradients of the CRF negative log-likelihood with the forward-backward algorithm."""
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    alpha, beta = potentials.copy(), potentials.copy()
    for step in range(1, len(scores)):
        alpha[step] *= exp_transitions.T @ (
            alpha[step - 1] / alpha[step - 1].sum(axis=0)
        )
        beta[~step] *= exp_transitions @ (beta[-step] / beta[-step].sum(axis=0))
    beta_messages = exp_transitions @ beta[1:]
    scaled_alpha = alpha[:-1] / (alpha[:-1] * beta_messages).sum(axis=1, keepdims=True)
    marginals = np.concatenate(
        [scaled_alpha * beta_messages, alpha[-1:] / alpha[-1].sum(axis=0)]
    )
    expected_transitions = (scaled_alpha @ beta[1:].mT).sum(axis=0) * exp_transitions

    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    observed_transitions = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    return (marginals - one_hot).astype(
        scores.dtype
    ), expected_transitions - observed_transitions


def _gain_upper_bound(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a per-sequence upper bound on the gain of any run of span tags over ``OUTSIDE``.

    The bound assumes the best tag at each step and the best transitions into, within and out of
    the run.
    """
    delta = transitions - transitions[OUTSIDE, OUTSIDE]
    enter = delta[OUTSIDE, 1:].max()
    within = delta[1:, 1:].max()
    leave = delta[1:, OUTSIDE].max()
    gain = scores[:, 1:].max(axis=1) - scores[:, OUTSIDE]
    for step in range(1, len(gain)):
        gain[step] += np.maximum(gain[step - 1] + within, enter)
    gain[:-1] += leave
    return gain.max(axis=0)


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag paths with shape (step, batch).

    Decoding is skipped for sequences whose best path is provably all ``OUTSIDE``.
    """
    candidates = np.flatnonzero(_gain_upper_bound(scores, transitions) >= 0)
    tags = np.zeros((len(scores), scores.shape[2]), np.uint8)
    if len(candidates):
        trellis = scores[:, :, candidates]
        for step in range(1, len(trellis)):
            trellis[step] += (trellis[step - 1][:, None] + transitions[:, :, None]).max(
                axis=0
            )
        path = [trellis[-1].argmax(axis=0)]
        for prev_scores in trellis[-2::-1]:
            path.append((prev_scores + transitions[:, path[-1]]).argmax(axis=0))
        tags[:, candidates] = path[::-1]
    return tags


def merge_window_paths(paths: np.ndarray) -> np.ndarray:
    """Merge the paths of consecutive windows, with shape (window, step), into a single path.

    Each overlap is cut at the matching tag nearest its midpoint, where both windows have the most
    context, so every transition in the result comes from a decoded path.
    """
    tails = paths[:-1, -OVERLAP:]
    heads = paths[1:, :OVERLAP]
    steps = np.arange(OVERLAP)
    cut_points = (np.abs(steps - OVERLAP // 2) + OVERLAP * (tails != heads)).argmin(
        axis=1
    )
    segments = paths[:, :-OVERLAP].copy()
    segments[1:, :OVERLAP] = np.where(steps < cut_points[:, None], tails, heads)
    return np.concatenate([segments.ravel(), paths[-1, -OVERLAP:]])


class SpanTagger:
    """BiLSTM-CRF tagger for spans of the given ``kinds``. Must be fitted before use."""

    def __init__(
        self, kinds: Sequence[str], features: int = 8, hidden: int = 10, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        self.kinds, self.seed = list(kinds), seed
        self.embedding = random_weights(rng, 0.3, features, PADDING + 1)
        # Use similar initial embeddings within each character class so rare characters generalise.
        for in_class in (str.isdigit, str.islower, str.isupper, str.isspace):
            char_ids = [code for code in range(NON_ASCII) if in_class(chr(code))]
            self.embedding[:, char_ids] += random_weights(rng, 1.0, features, 1)
        self.network = BiLstm(rng, features, hidden, len(kinds) + 1)
        self.transitions = 3 * (np.eye(len(kinds) + 1, dtype=np.float32) - 1)

    def _inputs(self, windows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(self.embedding.T).take(windows.T, axis=0).mT

    def fit(
        self,
        examples: Sequence[tuple[str, Sequence[Span]]],
        steps: int = 900,
        batch_size: int = 32,
    ) -> "SpanTagger":
        """Train on fully annotated texts, mostly sampling windows centred on the spans."""
        rng = random.Random(self.seed)
        pad_width = (TRAINING_WINDOW // 8, TRAINING_WINDOW)
        samples = []
        for text, spans in examples:
            tags = np.zeros(len(text), np.uint8)
            for kind, start, end in spans:
                tags[start:end] = self.kinds.index(kind) + 1
            char_ids = np.pad(_encode_chars(text), pad_width, constant_values=PADDING)
            ids_and_tags = np.stack([char_ids, np.pad(tags, pad_width)])
            centres = [(start + end) // 2 for _, start, end in spans] or [
                len(text) // 2
            ]
            centres += rng.choices(
                range(len(text) + 1), k=len(text) // (4 * TRAINING_WINDOW)
            )
            starts = (
                max(0, centre + pad_width[0] - TRAINING_WINDOW // 2)
                for centre in centres
            )
            samples += [
                ids_and_tags[:, start : start + TRAINING_WINDOW] for start in starts
            ]

        def grad_fn() -> list[np.ndarray]:
            windows, tags = np.stack(rng.choices(samples, k=batch_size), axis=1)
            scores, backward = self.network.traced_scores(self._inputs(windows))
            d_scores, d_transitions = crf_gradients(scores, self.transitions, tags.T)
            d_network, d_inputs = backward(d_scores)
            d_features = d_inputs.swapaxes(0, 1).reshape(len(self.embedding), -1)
            d_embedding = [
                np.bincount(windows.T.ravel(), row, PADDING + 1) for row in d_features
            ]
            return [np.array(d_embedding), d_transitions, *d_network]

        minimise_with_adam(
            [self.embedding, self.transitions, *self.network.parameters], grad_fn, steps
        )
        return self

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans in each full text, independently of the other texts in the batch."""
        stride, text_windows = WINDOW - OVERLAP, []
        for text in texts:
            count = max(1, -(-(len(text) - OVERLAP) // stride))
            padded = np.full(count * stride + OVERLAP, PADDING, np.uint8)
            padded[: len(text)] = _encode_chars(text)
            text_windows.append(
                np.ndarray((count, WINDOW), np.uint8, padded, strides=(stride, 1))
            )
        windows = np.concatenate(text_windows)
        batches = np.array_split(windows, -(-len(windows) // WINDOW_BATCH_SIZE))
        batch_scores = (self.network.scores(self._inputs(batch)) for batch in batches)
        all_paths = np.concatenate(
            [viterbi(scores, self.transitions).T for scores in batch_scores]
        )
        text_paths = np.split(
            all_paths, np.cumsum([len(group) for group in text_windows])[:-1]
        )
        return [
            (
                list(self._spans(text, merge_window_paths(paths)[: len(text)]))
                if paths.any()
                else []
            )
            for text, paths in zip(texts, text_paths)
        ]

    def _spans(self, text: str, tags: np.ndarray) -> Iterator[Span]:
        """Yield a whitespace-trimmed span for each run of the same tag, excluding ``OUTSIDE``."""
        boundaries = np.flatnonzero(
            np.diff(tags, prepend=OUTSIDE, append=OUTSIDE)
        ).tolist()
        for start, end in itertools.pairwise(boundaries):
            if tags[start] != OUTSIDE and (span_text := text[start:end].strip()):
                span_start = text.index(span_text, start)
                yield Span(
                    self.kinds[tags[start] - 1], span_start, span_start + len(span_text)
                )
