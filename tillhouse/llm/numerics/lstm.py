"""A bidirectional LSTM for sequence labelling (Graves and Schmidhuber, 2005).

Sequences are packed into one matrix and processed together, longest first, so no padding is needed.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillhouse.llm.numerics.linear import sigmoid

SEQUENCES_PER_BATCH = 32
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.05


class LstmWeights(NamedTuple):
    """Weights for one direction. Gates are concatenated in the order input, forget, output, candidate."""

    from_input: np.ndarray
    from_hidden: np.ndarray
    bias: np.ndarray
    to_margin: np.ndarray


class StepCache(NamedTuple):
    """Inputs and activations of one time step, cached for backpropagation."""

    rows: np.ndarray
    hidden_before: np.ndarray
    cell_before: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    squashed_cell: np.ndarray


def _build_timestep_indices(lengths: np.ndarray, reverse: bool) -> list[np.ndarray]:
    """Return the input row indices of the active sequences at each time step."""
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)[order]
    starts, stride = (ends - 1, -1) if reverse else (ends - lengths[order], 1)
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [
        starts[:batch_size] + stride * timestep
        for timestep, batch_size in enumerate(batch_sizes.tolist())
    ]


def _forward_pass(
    weights: LstmWeights,
    inputs: np.ndarray,
    timestep_indices: list[np.ndarray],
    caches: list[StepCache] | None = None,
) -> np.ndarray:
    """Run the LSTM in one direction and return the hidden state for each input row."""
    size = len(weights.to_margin)
    projected_inputs = inputs @ weights.from_input + weights.bias
    states = np.empty((len(inputs), size), projected_inputs.dtype)
    hidden = cell = np.zeros(
        (len(timestep_indices[0]) if timestep_indices else 0, size),
        projected_inputs.dtype,
    )
    for rows in timestep_indices:
        prev_hidden = hidden[: len(rows)]
        prev_cell = cell[: len(rows)]
        preactivations = projected_inputs[rows] + prev_hidden @ weights.from_hidden
        gates = sigmoid(preactivations[:, : 3 * size])
        candidate = np.tanh(preactivations[:, 3 * size :])
        cell = gates[:, :size] * candidate + gates[:, size : 2 * size] * prev_cell
        tanh_cell = np.tanh(cell)
        states[rows] = hidden = gates[:, 2 * size :] * tanh_cell
        if caches is not None:
            caches.append(
                StepCache(rows, prev_hidden, prev_cell, gates, candidate, tanh_cell)
            )
    return states


def _backpropagate(
    weights: LstmWeights,
    inputs: np.ndarray,
    states: np.ndarray,
    caches: list[StepCache],
    d_margins: np.ndarray,
) -> LstmWeights:
    """Backpropagate through time to get weight gradients. ``d_margins`` is the loss gradient for each row's margin."""
    size = len(weights.to_margin)
    d_preactivations = np.empty((len(inputs), 4 * size), states.dtype)
    prev_hidden = np.empty_like(states)
    d_hidden_next, d_cell_next = np.zeros((2, len(caches[0].rows), size), states.dtype)
    for step in reversed(caches):
        batch_size, gates = len(step.rows), step.gates
        d_hidden = (
            d_hidden_next[:batch_size] + d_margins[step.rows, None] * weights.to_margin
        )
        d_cell = d_cell_next[:batch_size] + d_hidden * gates[:, 2 * size :] * (
            1 - step.squashed_cell**2
        )
        d_gates = np.hstack(
            [
                d_cell * step.candidate,
                d_cell * step.cell_before,
                d_hidden * step.squashed_cell,
            ]
        )
        d_step = np.hstack(
            [
                d_gates * gates * (1 - gates),
                d_cell * gates[:, :size] * (1 - step.candidate**2),
            ]
        )
        d_preactivations[step.rows], prev_hidden[step.rows] = d_step, step.hidden_before
        d_hidden_next[:batch_size], d_cell_next[:batch_size] = (
            d_step @ weights.from_hidden.T,
            d_cell * gates[:, size : 2 * size],
        )
    return LstmWeights(
        inputs.T @ d_preactivations,
        prev_hidden.T @ d_preactivations,
        d_preactivations.sum(axis=0),
        d_margins @ states,
    )


class BiLstm(NamedTuple):
    forwards: LstmWeights
    backwards: LstmWeights

    @classmethod
    def untrained(
        cls, num_features: int, size: int, rng: np.random.Generator
    ) -> "BiLstm":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3 / np.sqrt(shape[0]), shape).astype(np.float32)

        shapes = ((num_features, 4 * size), (size, 4 * size), (4 * size,), (size,))
        return cls(
            *(
                LstmWeights(*(init_weights(*shape) for shape in shapes))
                for _ in cls._fields
            )
        )

    def margins(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row of ``inputs``, which packs sequences of the given ``lengths``."""
        return sum(
            _forward_pass(
                weights,
                inputs,
                _build_timestep_indices(lengths, weights is self.backwards),
            )
            @ weights.to_margin
            for weights in self
        )

    def gradient(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "BiLstm":
        """Compute the gradient of the mean log loss."""
        passes = []
        for weights in self:
            caches: list[StepCache] = []
            passes.append(
                (
                    weights,
                    _forward_pass(
                        weights,
                        inputs,
                        _build_timestep_indices(lengths, weights is self.backwards),
                        caches,
                    ),
                    caches,
                )
            )
        d_margins = (
            sigmoid(sum(states @ weights.to_margin for weights, states, _ in passes))
            - labels
        ) / len(labels)
        return BiLstm(
            *(
                _backpropagate(weights, inputs, states, caches, d_margins)
                for weights, states, caches in passes
            )
        )

    @property
    def arrays(self) -> list[np.ndarray]:
        return [*self.forwards, *self.backwards]


def fit_bilstm(
    sequences: Sequence[np.ndarray],
    labels: Sequence[np.ndarray],
    size: int,
    epochs: int,
) -> BiLstm:
    """Train on non-empty sequences with AdamW and linear learning rate decay. Training is deterministic."""
    rng = np.random.default_rng(0)
    model = BiLstm.untrained(sequences[0].shape[1], size, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model.arrays] for _ in range(2)
    )
    order = np.concatenate([rng.permutation(len(sequences)) for _ in range(epochs)])
    batches = np.array_split(order, -(-len(order) // SEQUENCES_PER_BATCH))
    for step, batch in enumerate(batches, start=1):
        inputs = np.vstack([sequences[i] for i in batch])
        targets = np.concatenate([labels[i] for i in batch])
        gradient = model.gradient(
            inputs, np.array([len(labels[i]) for i in batch]), targets
        )
        learning_rate = LEARNING_RATE * (1 - (step - 1) / len(batches))
        for param, grad, first_moment, second_moment in zip(
            model.arrays, gradient.arrays, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-5)
            )
            param -= learning_rate * (update + WEIGHT_DECAY * param)
    return model
