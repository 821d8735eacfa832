"""A gated recurrent unit (GRU) network over symbol ids, with a class-factored softmax.

The next symbol's probability is its class probability times its probability within the class
(Goodman, "Classes for Fast Maximum Entropy Training", 2001), which is far cheaper than a softmax over
the full vocabulary. Texts are packed into parallel *lanes* (the batch dimension); activations have
shape (steps, units, lanes). A text's end symbol is the first input of the next text and resets the
hidden state.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from patchscout.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges

MAX_LANES = 512
MIN_LANES = 8
MIN_UPDATES = 100
SYMBOLS_PER_WINDOW = 8192


class Weights(NamedTuple):
    """Views of a flat parameter vector. Gate rows are ordered reset, update, candidate."""

    embedding: np.ndarray
    input: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    symbols: np.ndarray
    symbol_bias: np.ndarray


class _ForwardCache(NamedTuple):
    """Activations from the forward pass over one window, cached for backpropagation."""

    embedded: np.ndarray
    carried: np.ndarray
    previous: np.ndarray
    echo: np.ndarray
    gates: np.ndarray
    hidden: np.ndarray


@dataclass(frozen=True)
class Network:
    """A GRU defined by its flat parameters, symbol class offsets, hidden size and end symbol."""

    parameters: np.ndarray
    class_offsets: np.ndarray
    units: int
    end: int

    @classmethod
    def untrained(
        cls, counts: np.ndarray, end: int, units: int, classes: int
    ) -> Network:
        """Initialize a network that predicts the unigram distribution given by ``counts``.

        Counts must be positive and in descending order. Classes are balanced by the sum of the
        counts' square roots, which puts frequent symbols in small classes.
        """
        cumulative_mass = np.cumsum(np.sqrt(counts))
        offsets = np.unique(
            [
                0,
                *np.searchsorted(
                    cumulative_mass,
                    np.linspace(0, cumulative_mass[-1], classes + 1)[1:],
                    "right",
                ),
            ]
        )
        num_parameters = sum(map(math.prod, _parameter_shapes(offsets, units)))
        network = cls(np.zeros(num_parameters, np.float32), offsets, units, end)
        weights = network.views(network.parameters)
        rng = np.random.default_rng(0)
        for matrix in (weights.embedding, weights.input, weights.recurrent):
            matrix[:] = rng.standard_normal(matrix.shape) / math.sqrt(units)
        weights.gate_bias[units : 2 * units, 0] = np.linspace(-1, 3, units)
        class_totals = RaggedArray(counts, offsets).sums()
        weights.class_bias[:, 0] = np.log(class_totals / class_totals.sum())
        weights.symbol_bias[:, 0] = np.log(
            counts / class_totals.repeat(np.diff(offsets))
        )
        return network

    def views(self, vector: np.ndarray) -> Weights:
        """Return matrix views of a flat parameter or gradient vector."""
        shapes = _parameter_shapes(self.class_offsets, self.units)
        parts = RaggedArray(
            vector, lengths_to_offsets([math.prod(shape) for shape in shapes])
        )
        return Weights(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def log_likelihoods(self, texts: RaggedArray) -> np.ndarray:
        """Return the natural log probability of each text, carrying the hidden state across windows."""
        num_lanes, num_steps, starts = _assign_lanes(texts.lengths)
        positions = concat_ranges(starts, texts.lengths)
        stream = np.full(num_lanes * num_steps + 1, self.end, texts.values.dtype)
        stream[positions + 1] = texts.values
        inputs, targets = (
            part.reshape(num_lanes, num_steps).T.copy()
            for part in (stream[:-1], stream[1:])
        )
        weights = self.views(self.parameters)
        log_probs = np.empty((num_steps, num_lanes), self.parameters.dtype)
        state = np.zeros((self.units, num_lanes), log_probs.dtype)
        window = math.ceil(SYMBOLS_PER_WINDOW / num_lanes)
        for window_start in range(0, num_steps, window):
            rows = slice(window_start, window_start + window)
            hidden = self._forward(weights, inputs[rows], state).hidden
            log_probs[rows], state = (
                self._predict(weights, hidden, targets[rows])[0],
                hidden[-1],
            )
        return texts.holding(log_probs.T.ravel()[positions]).sums(np.float64)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradient, truncated to one window, and the final hidden state."""
        gradient = np.zeros_like(self.parameters)
        weights = self.views(self.parameters)
        grads = self.views(gradient)
        cache = self._forward(weights, inputs, state)
        self._backward(
            weights,
            inputs,
            cache,
            self._predict(weights, cache.hidden, targets, grads)[1],
            grads,
        )
        return gradient, cache.hidden[-1]

    def trained(
        self, stream: np.ndarray, window: int, start_lr: float, end_lr: float
    ) -> Network:
        """Return a copy trained with Adam for one pass over concatenated texts, backpropagating ``window`` steps."""
        num_lanes = min(
            max(len(stream) // (window * MIN_UPDATES), MIN_LANES), MAX_LANES
        )
        shape = (num_lanes, math.ceil(len(stream) / num_lanes))
        inputs, targets = (
            np.resize(part, shape).T.copy() for part in (np.roll(stream, 1), stream)
        )
        network = replace(self, parameters=self.parameters.copy())
        first_moment, second_moment = np.zeros(
            (2, len(self.parameters)), self.parameters.dtype
        )
        state = np.zeros((self.units, num_lanes), first_moment.dtype)
        learning_rates = np.linspace(
            start_lr, end_lr, math.ceil(shape[1] / window)
        ).tolist()
        for update, lr in enumerate(learning_rates, 1):
            rows = slice((update - 1) * window, update * window)
            gradient, state = network.gradient(inputs[rows], targets[rows], state)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**update)) + 0.1
            network.parameters[:] -= lr / (1 - 0.9**update) * first_moment / denominator
        return network

    def _forward(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> _ForwardCache:
        units = self.units
        embedded = weights.embedding.take(inputs, axis=0)
        gates = weights.input @ embedded.transpose(0, 2, 1)
        gates += weights.gate_bias
        carry_mask = (inputs != self.end).astype(state.dtype)
        prev_states, recurrent_candidate, hidden = np.empty(
            (3, len(inputs), *state.shape), state.dtype
        )
        for step, gate in enumerate(gates):
            prev_state = np.multiply(state, carry_mask[step], out=prev_states[step])
            recurrent_projection = weights.recurrent @ prev_state
            sigmoid_gates = gate[: 2 * units]
            candidate = gate[2 * units :]
            sigmoid_gates += recurrent_projection[: 2 * units]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            recurrent_candidate[step] = recurrent_projection[2 * units :]
            candidate += sigmoid_gates[:units] * recurrent_candidate[step]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate,
                sigmoid_gates[units:] * (prev_state - candidate),
                out=hidden[step],
            )
        return _ForwardCache(
            embedded, carry_mask, prev_states, recurrent_candidate, gates, hidden
        )

    def _predict(
        self,
        weights: Weights,
        hidden: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability and, given ``grads`` to fill in place, the hidden state gradient."""
        order = np.argsort(targets.ravel(), kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        sorted_targets = targets.ravel()[order].astype(np.intp)
        states = hidden.transpose(0, 2, 1).reshape(-1, self.units).take(order, axis=0)
        bounds = np.searchsorted(sorted_targets, self.class_offsets)
        classes = np.arange(len(bounds) - 1).repeat(np.diff(bounds))
        layer = (weights.classes, weights.class_bias)
        log_probs, grad_hidden = _softmax(
            *layer, states, classes, grads and (grads.classes, grads.class_bias)
        )
        for class_id in np.flatnonzero(
            (np.diff(bounds) > 0) & (np.diff(self.class_offsets) > 1)
        ):
            rows = slice(*bounds[class_id : class_id + 2])
            class_slice = slice(*self.class_offsets[class_id : class_id + 2])
            layer = (weights.symbols[class_slice], weights.symbol_bias[class_slice])
            layer_grads = grads and (
                grads.symbols[class_slice],
                grads.symbol_bias[class_slice],
            )
            symbol_log_probs, grad_states = _softmax(
                *layer,
                states[rows],
                sorted_targets[rows] - class_slice.start,
                layer_grads,
            )
            log_probs[rows] += symbol_log_probs
            if grads:
                grad_hidden[rows] += grad_states
        if grads:
            grad_hidden = (
                grad_hidden.take(inverse_order, axis=0)
                .reshape(*targets.shape, -1)
                .transpose(0, 2, 1)
                .copy()
            )
        return log_probs[inverse_order].reshape(targets.shape), grad_hidden

    def _backward(
        self,
        weights: Weights,
        inputs: np.ndarray,
        cache: _ForwardCache,
        grad_hidden: np.ndarray,
        grads: Weights,
    ) -> None:
        grad_input_proj, grad_recurrent_proj = np.empty(
            (2, *cache.gates.shape), grad_hidden.dtype
        )
        grad_next = np.zeros_like(grad_hidden[0])
        for step in reversed(range(len(inputs))):
            reset, update, candidate = cache.gates[step].reshape(3, self.units, -1)
            grad_reset, grad_update, grad_candidate = grad_input_proj[step].reshape(
                3, self.units, -1
            )
            grad_state = grad_hidden[step] + grad_next
            grad_carry = grad_state * update
            grad_candidate_output = grad_state - grad_carry
            np.multiply(
                grad_candidate_output, 1 - candidate * candidate, out=grad_candidate
            )
            np.multiply(
                2 * update * grad_candidate_output,
                cache.previous[step] - candidate,
                out=grad_update,
            )
            grad_recurrent_candidate = np.multiply(
                grad_candidate, reset, out=grad_recurrent_proj[step, 2 * self.units :]
            )
            np.multiply(
                grad_recurrent_candidate * cache.echo[step],
                2 - 2 * reset,
                out=grad_reset,
            )
            grad_recurrent_proj[step, : 2 * self.units] = grad_input_proj[
                step, : 2 * self.units
            ]
            grad_next = (
                weights.recurrent.T @ grad_recurrent_proj[step] + grad_carry
            ) * cache.carried[step]
        grads.input[:] = (grad_input_proj @ cache.embedded).sum(axis=0)
        grads.recurrent[:] = (
            grad_recurrent_proj @ cache.previous.transpose(0, 2, 1)
        ).sum(axis=0)
        grads.gate_bias[:, 0] = grad_input_proj.sum(axis=0).sum(axis=1)
        grad_embedded = weights.input.T @ grad_input_proj
        symbols = inputs.ravel().astype(np.intp)
        for unit in range(self.units):
            grads.embedding[:, unit] = np.bincount(
                symbols, grad_embedded[:, unit].ravel(), len(grads.embedding)
            )


def _parameter_shapes(class_offsets: np.ndarray, units: int) -> list[tuple[int, int]]:
    num_symbols = int(class_offsets[-1])
    num_classes = len(class_offsets) - 1
    gate_shapes = [(3 * units, units), (3 * units, units), (3 * units, 1)]
    return [
        (num_symbols, units),
        *gate_shapes,
        (num_classes, units),
        (num_classes, 1),
        (num_symbols, units),
        (num_symbols, 1),
    ]


def _softmax(
    matrix: np.ndarray,
    bias: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    grads: tuple | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the targets' log probabilities and, given the layer's ``grads`` to fill in place, the state gradient."""
    scores = matrix @ states.T
    scores += bias
    scores -= scores.max(axis=0)
    target_indices = targets * len(states) + np.arange(len(states))
    log_probs = scores.ravel()[target_indices]
    normalizers = np.exp(scores, out=scores).sum(axis=0)
    log_probs -= np.log(normalizers)
    if not grads:
        return log_probs, None
    scores /= normalizers
    scores.ravel()[target_indices] -= 1
    grads[0][:], grads[1][:, 0] = scores @ states, scores.sum(axis=1)
    return log_probs, scores.T @ matrix


def _assign_lanes(lengths: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Greedily assign texts, longest first, to the least loaded lane.

    Return the lane count, the step count and each text's start offset in the concatenated lanes.
    """
    num_lanes = min(int(lengths.sum() // lengths.max()), MAX_LANES)
    lane_heap = [(0, lane) for lane in range(num_lanes)]
    lane_ids, start_offsets = np.empty((2, len(lengths)), np.int64)
    for text_index in np.argsort(-lengths).tolist():
        start, lane = lane_heap[0]
        start_offsets[text_index], lane_ids[text_index] = start, lane
        heapq.heapreplace(lane_heap, (start + int(lengths[text_index]), lane))
    num_steps = max(lane_heap)[0]
    return num_lanes, num_steps, lane_ids * num_steps + start_offsets
