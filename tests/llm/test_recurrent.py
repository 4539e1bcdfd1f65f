"""Tests for gradients against finite differences, and for Viterbi decoding against brute-force search."""

import itertools

import numpy as np
import pytest

from locuslake.llm.recurrent import BiLstm
from locuslake.llm.span_tagger import (
    OVERLAP,
    WINDOW,
    crf_gradients,
    merge_window_paths,
    viterbi,
)


def finite_differences(loss_fn, values):
    gradient = np.zeros_like(values)
    for index in np.ndindex(values.shape):
        for sign in (1, -1):
            values[index] += sign * 1e-6
            gradient[index] += sign * loss_fn() / 2e-6
            values[index] -= sign * 1e-6
    return gradient


def path_scores(emissions, transitions):
    n_steps, n_tags = emissions.shape
    return {
        path: emissions[range(n_steps), path].sum()
        + transitions[path[:-1], path[1:]].sum()
        for path in itertools.product(range(n_tags), repeat=n_steps)
    }


def test_bilstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(rng, features=2, hidden=3, classes=2)
    network.weights, network.readout, network.bias = (
        p.astype(float) for p in network.parameters
    )
    inputs, loss_weights = 3 * rng.normal(size=(2, 5, 2, 3))
    mask = np.arange(5)[:, None] < [5, 3, 1]

    def loss():
        return (network.scores(inputs, mask) * loss_weights).sum()

    scores, backward = network.traced_scores(inputs, mask)
    assert scores == pytest.approx(network.scores(inputs, mask))
    assert scores[:3, :, 1:2] == pytest.approx(network.scores(inputs[:3, :, 1:2]))
    d_parameters, d_inputs = backward(loss_weights)
    for values, gradient in zip(
        [*network.parameters, inputs], [*d_parameters, d_inputs]
    ):
        assert gradient == pytest.approx(finite_differences(loss, values), abs=1e-5)


def test_crf_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=(4, 3, 1))
    transitions = rng.normal(size=(3, 3))
    tags = (0, 2, 2, 1)

    def loss():
        scores_by_path = path_scores(emissions[:, :, 0], transitions)
        return np.logaddexp.reduce(list(scores_by_path.values())) - scores_by_path[tags]

    gradients = crf_gradients(emissions, transitions, np.array(tags)[:, None])
    for values, gradient in zip((emissions, transitions), gradients):
        assert gradient == pytest.approx(finite_differences(loss, values), abs=1e-5)


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(2)
    emissions = rng.normal(size=(4, 3, 200))
    transitions = rng.normal(size=(3, 3))
    emissions[:, 0] += np.linspace(0, 8, 200)
    batch_scores = (path_scores(emissions[:, :, n], transitions) for n in range(200))
    expected = [
        list(max(scores_by_path, key=scores_by_path.get))
        for scores_by_path in batch_scores
    ]
    assert viterbi(emissions, transitions).T.tolist() == expected


def test_overlapping_windows_merge_where_tags_match():
    paths = np.zeros((2, WINDOW), np.uint8)
    paths[0, 5 - OVERLAP :] = 1
    paths[1, 5 : OVERLAP + 9] = 2
    merged = merge_window_paths(paths)
    assert len(merged) == 2 * WINDOW - OVERLAP and set(merged) == {0, 2}
    assert np.flatnonzero(merged).tolist() == list(
        range(WINDOW - OVERLAP + 5, WINDOW + 9)
    )


def test_viterbi_fast_path_does_not_drop_spans():
    rng = np.random.default_rng(7)
    n_steps = 6
    batch_size = 400
    emissions = (
        rng.normal(0, 2, (n_steps, 3, batch_size)) + np.array([1.5, 0, 0])[:, None]
    )
    transitions = 4 * np.eye(3) + rng.normal(0, 1, (3, 3))
    paths = np.array(list(itertools.product(range(3), repeat=n_steps)))
    transition_scores = transitions[paths[:, :-1], paths[:, 1:]].sum(
        axis=1, keepdims=True
    )
    best_paths = paths[
        (emissions[np.arange(n_steps), paths].sum(axis=1) + transition_scores).argmax(
            axis=0
        )
    ]
    assert 0.1 < best_paths.any(axis=1).mean() < 0.9
    assert np.array_equal(viterbi(emissions, transitions).T, best_paths)
