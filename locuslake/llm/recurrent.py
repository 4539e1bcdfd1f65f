"""A small bidirectional LSTM and an Adam optimiser, implemented in NumPy.

Sequences have shape (step, feature, batch), so each step operates on contiguous rows that span the
whole batch. Activations are hard sigmoid and hard tanh, which are ten times faster than the smooth
versions.
"""

from collections.abc import Callable, Iterator

import numpy as np

GATE_SLOPE = 0.25
LEARNING_RATE = 0.02


def random_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    """Return normally distributed initial weights."""
    return rng.normal(0, scale, shape).astype(np.float32)


def _forward_steps(
    weights: np.ndarray, inputs: np.ndarray, mask: np.ndarray | None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run one direction, yielding each step's output, cell state and gates in reused buffers."""
    hidden = len(weights) // 4
    batch_size = inputs.shape[2]
    fused = weights.copy()
    fused[hidden:] *= GATE_SLOPE
    fused[hidden:, -1] += 0.5
    # The rows of ``stacked`` are the previous output, the current input, and ones for the bias.
    stacked = np.ones((fused.shape[1], batch_size), fused.dtype)
    stacked[:hidden] = 0
    gates = np.empty((4 * hidden, batch_size), fused.dtype)
    output, (cell, scratch) = stacked[:hidden], np.zeros(
        (2, hidden, batch_size), fused.dtype
    )
    candidate, in_gate, forget_gate, out_gate = np.split(gates, 4)
    for step, features in enumerate(inputs):
        stacked[hidden:-1] = features
        np.matmul(fused, stacked, out=gates)
        candidate.clip(-1, 1, out=candidate)
        gates[hidden:].clip(0, 1, out=gates[hidden:])
        if mask is not None:
            gates[hidden:] *= mask[step]
        cell *= forget_gate
        cell += np.multiply(in_gate, candidate, out=scratch)
        np.multiply(out_gate, cell.clip(-1, 1, out=scratch), out=output)
        yield output, cell, gates


def _forward_with_backprop(
    weights: np.ndarray, inputs: np.ndarray, mask: np.ndarray | None
) -> tuple[np.ndarray, Callable]:
    """Return one direction's outputs and a backward function for weight and input gradients."""
    hidden = len(weights) // 4
    history = np.stack(
        [np.concatenate(state) for state in _forward_steps(weights, inputs, mask)]
    )
    outputs, cells, candidate, in_gate, forget_gate, out_gate = np.split(
        history, 6, axis=1
    )

    def backward(d_outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def lag(states: np.ndarray) -> np.ndarray:
            return np.concatenate([np.zeros_like(states[:1]), states[:-1]])

        def hard_sigmoid_grad(gate: np.ndarray) -> np.ndarray:
            return ((gate > 0) & (gate < 1)) * weights.dtype.type(GATE_SLOPE)

        # Derivatives of the cell state (or the output, for the output gate) with respect to each
        # gate's pre-activation.
        local_grads = (
            in_gate * (np.abs(candidate) < 1),
            candidate * hard_sigmoid_grad(in_gate),
            lag(cells) * hard_sigmoid_grad(forget_gate),
            cells.clip(-1, 1) * hard_sigmoid_grad(out_gate),
        )
        d_gates = np.stack(local_grads, axis=1)
        local_cell_grad = out_gate * (np.abs(cells) < 1)
        d_output = d_cell = np.zeros_like(outputs[0])
        for step in reversed(range(len(inputs))):
            d_output = d_output + d_outputs[step]
            d_cell = d_cell + d_output * local_cell_grad[step]
            d_gates[step, :3] *= d_cell
            d_gates[step, 3] *= d_output
            d_output = weights[:, :hidden].T @ d_gates[step].reshape(4 * hidden, -1)
            d_cell *= forget_gate[step]
        d_gates = d_gates.reshape(len(inputs), 4 * hidden, -1)
        stacked = np.concatenate(
            [lag(outputs), inputs, np.ones_like(inputs[:, :1])], axis=1
        )
        return (d_gates @ stacked.mT).sum(axis=0), weights[:, hidden:-1].T @ d_gates

    return outputs, backward


class BiLstm:
    """Bidirectional LSTM that outputs class scores for every step of a sequence.

    For variable-length sequences, ``mask`` has shape (step, batch) and is 0 for padding, else 1.
    """

    def __init__(
        self, rng: np.random.Generator, features: int, hidden: int, classes: int
    ) -> None:
        self.weights = random_weights(rng, 0.2, 2, 4 * hidden, hidden + features + 1)
        self.weights[:, 2 * hidden : 3 * hidden, -1] = (
            1  # Bias the forget gate to retain state.
        )
        self.readout = random_weights(rng, 0.2, 2, classes, hidden)
        self.bias = np.zeros((classes, 1), np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as their gradients."""
        return [self.weights, self.readout, self.bias]

    def _directions(
        self, inputs: np.ndarray, mask: np.ndarray | None
    ) -> Iterator[tuple]:
        yield self.weights[0], inputs, mask
        yield self.weights[1], inputs[::-1], None if mask is None else mask[::-1]

    def scores(self, inputs: np.ndarray, mask: np.ndarray | None = None) -> np.ndarray:
        """Return class scores with shape (step, class, batch)."""
        scores = np.tile(self.bias, (len(inputs), 1, inputs.shape[2]))
        directions = self._directions(inputs, mask)
        for direction, readout, view in zip(
            directions, self.readout, (scores, scores[::-1])
        ):
            for step_scores, (output, _, _) in zip(view, _forward_steps(*direction)):
                step_scores += readout @ output
        return scores

    def traced_scores(
        self, inputs: np.ndarray, mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, Callable]:
        """Return class scores and a backward function for parameter and input gradients."""
        (fwd_outputs, backprop_fwd), (rev_outputs, backprop_rev) = (
            _forward_with_backprop(*direction)
            for direction in self._directions(inputs, mask)
        )
        outputs = np.stack([fwd_outputs, rev_outputs[::-1]])

        def backward(d_scores: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
            d_outputs = self.readout.mT[:, None] @ d_scores
            d_weights, d_inputs = zip(
                backprop_fwd(d_outputs[0]), backprop_rev(d_outputs[1, ::-1])
            )
            d_readout = (d_scores @ outputs.mT).sum(axis=1)
            d_bias = d_scores.sum(axis=(0, 2))[:, None]
            return [np.stack(d_weights), d_readout, d_bias], d_inputs[0] + d_inputs[1][
                ::-1
            ]

        return (self.readout[:, None] @ outputs).sum(axis=0) + self.bias, backward


def minimise_with_adam(
    parameters: list[np.ndarray], grad_fn: Callable[[], list[np.ndarray]], steps: int
) -> None:
    """Update parameters in place using Adam with gradient clipping and learning rate decay to 0."""
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, steps + 1):
        grads = grad_fn()
        clip_scale = 1 / max(
            1.0, sum(float(np.square(grad).sum()) for grad in grads) ** 0.5
        )
        learning_rate = LEARNING_RATE * min(1, 2 * (1 - step / steps))
        step_size = learning_rate * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for param, m, v, grad in zip(parameters, first_moments, second_moments, grads):
            m += 0.1 * (clip_scale * grad - m)
            v += 0.01 * (np.square(clip_scale * grad) - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
