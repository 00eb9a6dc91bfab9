"""A gated recurrent network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001), in numpy.

Inputs and targets are integer token IDs, called units. Each class is a contiguous range of unit IDs, and
``P(unit | state) = P(class | state) * P(unit | class, state)``.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np

from routeshift.llm.ragged import Ragged

# Approximate number of hidden states per softmax batch.
_STATES_PER_WINDOW = 2**13
_STATES_PER_BLOCK = 2**9
_MAX_SAFE_LOGIT = 70
_BITS_PER_NAT = 1 / math.log(2)
# Adam's decay rates and the epsilon that prevents division by zero.
_MOMENTUM = 0.9
_VARIANCE_MOMENTUM = 0.99
_EPSILON = 1e-7
# AdaGrad learning rate for per-unit rows, and the initial squared-gradient accumulator, which damps early updates.
_ROW_RATE, _INITIAL_ENERGY = 0.25, 0.1


class Weights(NamedTuple):
    """Views into a flat weight vector. Gate order is reset, update, candidate; softmax biases are the last column."""

    inputs: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    units: np.ndarray


class Gradient(NamedTuple):
    """Gradients of :class:`Weights`, where ``inputs`` and ``units`` hold only the rows used in a window.

    ``reads`` lists the window's input units, and ``rivals`` lists every unit that shares a class with a target.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    units: np.ndarray
    reads: np.ndarray
    rivals: np.ndarray


@dataclass(frozen=True)
class Network:
    """The network architecture. Methods take the weights as a flat vector.

    Attributes:
        class_bounds: The first unit ID of each class, followed by the vocabulary size.
        end: The end-of-document unit. It is also the next document's first input, where the state resets to zero.
    """

    hidden: int
    class_bounds: tuple[int, ...]
    end: int

    @cached_property
    def _shapes(self) -> list[tuple[int, ...]]:
        num_units = self.class_bounds[-1]
        num_classes = len(self.class_bounds) - 1
        hidden = self.hidden
        return [
            (3, num_units, hidden),
            (3, hidden, hidden),
            (num_classes, hidden + 1),
            (num_units, hidden + 1),
        ]

    @cached_property
    def _class_of(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.class_bounds) - 1, dtype=np.uint16),
            np.diff(self.class_bounds),
        )

    def unpack(self, params: np.ndarray) -> Weights:
        parts = np.split(
            params, np.cumsum([math.prod(shape) for shape in self._shapes])[:-1]
        )
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes))
        )

    def initial_weights(self, frequencies: np.ndarray, seed: int) -> np.ndarray:
        """Initialize weights to predict unigram frequencies, with the update gate biased toward retaining state."""
        params = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        weights = self.unpack(params)
        rng = np.random.default_rng(seed)
        weights.inputs[1] = 1.0
        weights.inputs[2] = rng.normal(0, 0.5, weights.inputs[2].shape)
        weights.recurrent[:] = rng.normal(
            0, 0.3 / math.sqrt(self.hidden), weights.recurrent.shape
        )
        class_frequencies = np.add.reduceat(frequencies, self.class_bounds[:-1])
        weights.classes[:, -1] = np.log(class_frequencies / frequencies.sum())
        weights.units[:, -1] = np.log(frequencies / class_frequencies[self._class_of])
        return params

    def log_likelihoods(self, params: np.ndarray, documents: Ragged) -> np.ndarray:
        """Return the natural log probability of each document. Every document must end with the ``end`` unit.

        Documents are batched longest first and processed one window of time steps at a time. Hidden states carry
        over between windows, so the result does not depend on window boundaries or on the other documents.
        """
        weights = self.unpack(params)
        order = np.argsort(-documents.lengths, kind="stable")
        starts = documents.bounds[order]
        lengths = documents.lengths[order]
        totals = np.zeros(len(order))
        state = np.zeros((len(order), self.hidden), params.dtype)
        offset = 0
        while num_active := np.searchsorted(-lengths, -offset):
            steps = np.arange(
                offset, min(offset + _STATES_PER_WINDOW // num_active + 1, lengths[0])
            )
            active_docs = Ragged.of_ranges(
                np.zeros(len(steps), int),
                np.searchsorted(-lengths[:num_active], -steps),
            )
            positions = starts[active_docs.values] + np.repeat(
                steps, active_docs.lengths
            )
            # A document's first unit is always preceded by an end-of-document unit.
            gates = weights.inputs.take(documents.values[positions - 1], axis=1)
            states = np.empty((len(positions), self.hidden), params.dtype)
            for start, stop in zip(
                active_docs.bounds.tolist(), active_docs.bounds[1:].tolist()
            ):
                _forward_step(
                    weights.recurrent,
                    gates[:, start:stop],
                    state[: stop - start],
                    states[start:stop],
                )
                state = states[start:stop]
            log_probs = self._predict(weights, states, documents.values[positions])
            totals[:num_active] += np.bincount(active_docs.values, log_probs)
            offset += len(steps)
        return totals[np.argsort(order)]

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[float, Gradient, np.ndarray]:
        """Return a (steps, batch) window's total loss, its gradient truncated at ``state``, and the final state."""
        weights = self.unpack(params)
        is_input = np.bincount(inputs.ravel()) > 0
        input_ids = np.flatnonzero(is_input)
        input_rows = (np.cumsum(is_input) - 1).take(inputs)
        is_target_class = (
            np.bincount(self._class_of[targets.ravel()], minlength=len(weights.classes))
            > 0
        )
        output_ids = np.flatnonzero(is_target_class[self._class_of])
        shapes = (
            (3, len(input_ids), self.hidden),
            *self._shapes[1:3],
            (len(output_ids), self.hidden + 1),
        )
        gradient = Gradient(
            *(np.zeros(shape, params.dtype) for shape in shapes), input_ids, output_ids
        )
        gates = weights.inputs.take(inputs, axis=1)
        h_prev, h_next, h_proj = np.empty((3, *inputs.shape, self.hidden), params.dtype)
        resets = [np.flatnonzero(step == self.end) for step in inputs]
        for step, reset_indices in enumerate(resets):
            h_prev[step] = state
            h_prev[step, reset_indices] = 0
            h_proj[step] = _forward_step(
                weights.recurrent, gates[:, step], h_prev[step], h_next[step]
            )
            state = h_next[step]
        state_grads = np.empty_like(h_next)
        loss = -self._predict(
            weights,
            h_next.reshape(-1, self.hidden),
            targets.ravel(),
            gradient,
            state_grads,
        ).sum()
        h_grad = np.zeros_like(state)
        recurrent_t = np.ascontiguousarray(weights.recurrent.transpose(0, 2, 1))
        for step in reversed(range(len(inputs))):
            h_grad += state_grads[step]
            h_grad, proj_grads = _backward_step(
                recurrent_t, gates[:, step], h_prev[step], h_proj[step], h_grad
            )
            h_grad[resets[step]] = 0
            gradient.recurrent[:] += h_prev[step].T @ proj_grads
        # Scatter-add costs the same for a complex value as for a float, so pack pairs of floats as complex numbers.
        dtype, width = (
            (params.dtype, self.hidden)
            if self.hidden % 2
            else (np.result_type(params, 1j), self.hidden // 2)
        )
        flat_indices = (
            np.arange(len(input_ids) * width)
            .reshape(-1, width)
            .take(input_rows, axis=0)
            .ravel()
        )
        for table, gate_grad in zip(gradient.inputs, gates):
            np.add.at(
                table.ravel().view(dtype), flat_indices, gate_grad.ravel().view(dtype)
            )
        return float(loss), gradient, state

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        gradient: Gradient | None = None,
        state_grads: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log probability of each target. When training, also fill ``gradient`` and ``state_grads``."""
        classes = self._class_of.take(targets)
        bounds = np.array(self.class_bounds)
        order = np.argsort(classes, kind="stable")
        classes = classes.take(order).astype(np.intp)
        ranks = targets.take(order) - bounds.take(classes)
        block_bounds = classes.searchsorted(np.arange(len(bounds)))
        softmax = _Softmax(states.take(order, axis=0))
        unit_weights = weights.units
        class_grads = None
        unit_grads = None
        if gradient is not None:
            unit_weights = unit_weights.take(gradient.rivals, axis=0)
            bounds = gradient.rivals.searchsorted(bounds)
            class_grads = gradient.classes
            unit_grads = gradient.units
        log_probs = softmax.among_all(weights.classes, classes, class_grads)
        log_probs += softmax.in_blocks(
            unit_weights, ranks, block_bounds, pairwise(bounds.tolist()), unit_grads
        )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        if gradient is not None:
            softmax.pulls.take(
                inverse_order,
                axis=0,
                out=state_grads.reshape(states.shape),
                mode="clip",
            )
        return log_probs[inverse_order]


def _forward_step(
    recurrent: np.ndarray, gates: np.ndarray, state: np.ndarray, out: np.ndarray
) -> np.ndarray:
    """Run one GRU step: replace the input projections in ``gates`` with activations and write the state to ``out``.

    Returns the candidate's recurrent projection before the reset gate. The sigmoid is computed as ``(1 + tanh) / 2``.
    """
    projections = state @ recurrent
    sigmoid_gates, candidate = gates[:2], gates[2]
    sigmoid_gates += projections[:2]
    np.tanh(sigmoid_gates, out=sigmoid_gates)
    sigmoid_gates += 1
    sigmoid_gates *= 0.5
    candidate += gates[0] * projections[2]
    np.tanh(candidate, out=candidate)
    np.subtract(state, candidate, out=out)
    out *= gates[1]
    out += candidate
    return projections[2]


def _backward_step(
    recurrent_t: np.ndarray,
    gates: np.ndarray,
    state: np.ndarray,
    h_proj: np.ndarray,
    output_grad: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through :func:`_forward_step`, overwriting ``gates`` with the input projection gradients.

    Returns the gradients of the previous state and of its recurrent projections.
    """
    reset, update, candidate = gates
    state_grad = output_grad * update
    candidate_grad = (output_grad - state_grad) * (1 - candidate * candidate)
    proj_grads = np.empty_like(gates)
    np.multiply(candidate_grad, reset, out=proj_grads[2])
    np.multiply(proj_grads[2], h_proj, out=proj_grads[0])
    np.multiply(state_grad, state - candidate, out=proj_grads[1])
    proj_grads[:2] *= 2 - 2 * gates[:2]
    gates[:2], gates[2] = proj_grads[:2], candidate_grad
    for contribution in proj_grads @ recurrent_t:
        state_grad += contribution
    return state_grad, proj_grads


class _Softmax:
    """Softmax layers over a batch of hidden states, computed in blocks so that the logits stay in the CPU cache.

    If ``weight_grads`` is given, weight gradients accumulate there and state gradients accumulate in ``pulls``.
    """

    def __init__(self, states: np.ndarray) -> None:
        self._states = states
        # Use base-2 logits because exp2 is cheaper than exp. The last feature is the constant for the bias term.
        self._features = np.full(
            (states.shape[1] + 1, len(states)), _BITS_PER_NAT, states.dtype
        )
        for start in range(0, len(states), _STATES_PER_BLOCK):
            block = slice(start, start + _STATES_PER_BLOCK)
            self._features[:-1, block] = (states[block] * _BITS_PER_NAT).T

    @cached_property
    def pulls(self) -> np.ndarray:
        return np.zeros_like(self._states)

    @cached_property
    def _with_bias(self) -> np.ndarray:
        return np.column_stack(
            [self._states, np.ones(len(self._states), self._states.dtype)]
        )

    def among_all(
        self, weights: np.ndarray, targets: np.ndarray, weight_grads: np.ndarray | None
    ) -> np.ndarray:
        """Return the log probability of each state's target under a softmax over all rows of ``weights``."""
        bounds = np.append(np.arange(0, len(targets), _STATES_PER_BLOCK), len(targets))
        return self.in_blocks(
            weights, targets, bounds, repeat((0, len(weights))), weight_grads
        )

    def in_blocks(
        self,
        weights: np.ndarray,
        targets: np.ndarray,
        bounds: np.ndarray,
        choices: Iterable[tuple[int, int]],
        weight_grads: np.ndarray | None,
    ) -> np.ndarray:
        """Return target log probabilities, with a separate softmax for each block of states in ``bounds``.

        ``choices`` gives each block's range of weight rows. Targets are offsets from the start of that range.
        """
        sizes = np.diff(bounds)
        target_indices = (
            targets * np.repeat(sizes, sizes)
            + np.arange(len(targets))
            - np.repeat(bounds[:-1], sizes)
        )
        target_logits = np.zeros(len(targets), weights.dtype)
        normalizers = np.ones(len(targets), weights.dtype)
        # States are bounded by 1, so moderate weights cannot overflow. Skipping max subtraction saves two passes.
        may_overflow = (
            np.abs(weights) @ np.ones(weights.shape[1], weights.dtype)
        ).max() > _MAX_SAFE_LOGIT
        for (start, stop), (row_start, row_stop) in zip(
            pairwise(bounds.tolist()), choices
        ):
            if stop == start or row_stop - row_start == 1:
                continue
            block = slice(start, stop)
            block_weights = weights[row_start:row_stop]
            scores = block_weights @ self._features[:, block]
            if may_overflow:
                scores -= scores.max(axis=0)
            target_logits[block] = scores.take(target_indices[block])
            # Summing via a product with ones would make rounding depend on each column's position in the block.
            normalizers[block] = normalizer = np.add.reduce(np.exp2(scores, out=scores))
            if weight_grads is not None:
                scores *= np.reciprocal(normalizer)
                scores.ravel()[target_indices[block]] -= 1
                weight_grads[row_start:row_stop] += scores @ self._with_bias[block]
                self.pulls[block] += scores.T @ block_weights[:, :-1]
        return target_logits / _BITS_PER_NAT - np.log(normalizers)


class Trainer:
    """Train a private copy of the weights with truncated backpropagation through time.

    The small dense weights use Adam. Per-unit rows use row-wise AdaGrad, which stores one accumulator per row in
    ``energy`` and skips unused rows, so units absent from a window add nothing to its cost.
    """

    def __init__(
        self,
        network: Network,
        weights: np.ndarray,
        learning_rate: float,
        window: int,
        accum: np.ndarray | None = None,
    ) -> None:
        self.weights = weights.copy()
        self.energy = (
            np.zeros(2 * network.class_bounds[-1], np.float32)
            if accum is None
            else accum.copy()
        )
        self._network = network
        self._learning_rate = learning_rate
        self._window = window
        self._views = network.unpack(self.weights)
        self._updates = 0
        dense_params = self._views.recurrent, self._views.classes
        self._moments = [
            np.zeros((2, *param.shape), param.dtype) for param in dense_params
        ]

    def learn(self, units: np.ndarray, lanes: int) -> None:
        """Train for one pass over concatenated whole documents, split into ``lanes`` parallel sequences."""
        steps = -(-len(units) // lanes)
        # Pad the last sequence by wrapping around to the start.
        stream = np.resize(np.roll(units, 1), lanes * steps + 1)
        inputs, targets = (
            np.ascontiguousarray(part.reshape(lanes, steps).T)
            for part in (stream[:-1], stream[1:])
        )
        state = np.zeros((lanes, self._network.hidden), self.weights.dtype)
        for start in range(0, steps, self._window):
            window = slice(start, start + self._window)
            _, gradient, state = self._network.gradient(
                self.weights, inputs[window], targets[window], state
            )
            self._update(gradient)

    def _update(self, gradient: Gradient) -> None:
        self._updates += 1
        weights, (input_accum, unit_accum) = self._views, self.energy.reshape(2, -1)
        rate = (
            self._learning_rate
            * math.sqrt(1 - _VARIANCE_MOMENTUM**self._updates)
            / (1 - _MOMENTUM**self._updates)
        )
        for param, grad, (mean, variance) in zip(
            weights[1:3], gradient[1:3], self._moments
        ):
            mean += (1 - _MOMENTUM) * (grad - mean)
            variance += (1 - _VARIANCE_MOMENTUM) * (grad * grad - variance)
            param -= rate * mean / (np.sqrt(variance) + _EPSILON)
        _update_rows(weights.inputs, input_accum, gradient.reads, gradient.inputs)
        _update_rows(
            weights.units[None], unit_accum, gradient.rivals, gradient.units[None]
        )


def _update_rows(
    tables: np.ndarray, accum: np.ndarray, rows: np.ndarray, grads: np.ndarray
) -> None:
    accum[rows] = row_accum = (
        accum[rows] + np.einsum("trw,trw->r", grads, grads) / grads.shape[2]
    )
    grads *= (_ROW_RATE / np.sqrt(row_accum + _INITIAL_ENERGY))[:, None]
    for table, step in zip(tables, grads):
        if len(rows) == len(table):
            table -= step
        else:
            table[rows] = table.take(rows, axis=0) - step
