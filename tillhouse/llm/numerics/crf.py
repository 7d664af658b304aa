"""A linear-chain conditional random field with binary tags (Lafferty, McCallum and Pereira, ICML 2001).

Sequences are concatenated into a single token array. The forward and backward passes are prefix
products of one 2x2 matrix per token. They are computed with a parallel scan, so the number of array
operations is logarithmic in the sequence length.
"""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.numerics.linear import minimise

# Clip scores to avoid overflow in exp. Probabilities are already saturated at this magnitude.
MAX_SCORE = 50.0


class SequenceBatch(NamedTuple):
    """``features[k, t]`` is the k-th feature of token t. ``begins`` marks the first token of each sequence."""

    features: np.ndarray
    begins: np.ndarray


def _compute_messages(potentials: np.ndarray) -> np.ndarray:
    """Compute normalised messages. Column t is the row vector (1, 1) times ``potentials[:, :, i]`` for i = 0..t."""
    num_tokens = potentials.shape[2]
    messages = np.empty((2, num_tokens))
    messages[:, :1] = potentials[:, :, :1].sum(axis=0)
    if num_tokens > 1:
        left = potentials[:, :, : num_tokens - 1 : 2]
        right = potentials[:, :, 1::2]
        pair_products = left[:, :1] * right[0] + left[:, 1:] * right[1]
        messages[:, 1::2] = _compute_messages(
            pair_products / pair_products.sum(axis=(0, 1))
        )
        prev_messages = messages[:, 1 : num_tokens - 1 : 2]
        messages[:, 2::2] = (
            prev_messages[0] * potentials[0, :, 2::2]
            + prev_messages[1] * potentials[1, :, 2::2]
        )
    return messages / messages.sum(axis=0)


class Crf(NamedTuple):
    """Scores a tag sequence by summing the feature ``weights`` of tokens tagged 1 and ``transitions[previous, next]``.

    Each sequence is preceded by an implicit tag 0.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def forward_backward(
        self, batch: SequenceBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's potentials (indexed by previous and current tag) and forward and backward messages."""
        scores = self.weights.take(batch.features).sum(axis=0, dtype=np.float64)
        potentials = np.repeat(
            np.exp(self.transitions)[:, :, None], len(scores), axis=2
        )
        potentials[:, 1] *= np.exp(scores.clip(-MAX_SCORE, MAX_SCORE))
        potentials[1][:, batch.begins] = potentials[0][:, batch.begins]
        backward = np.ones((2, len(scores)))
        backward[:, :-1] = _compute_messages(
            potentials.transpose(1, 0, 2)[:, :, :0:-1]
        )[:, ::-1]
        return potentials, _compute_messages(potentials), backward

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its full sequence."""
        _, forward, backward = self.forward_backward(batch)
        beliefs = forward * backward
        return beliefs[1] / beliefs.sum(axis=0)


def fit_crf(
    batch: SequenceBatch,
    tags: np.ndarray,
    num_features: int,
    penalty: float,
    iterations: int = 60,
) -> Crf:
    """Fit a CRF by maximising the log-likelihood of ``tags`` with L2 regularisation of strength ``penalty``."""
    active_features, features = np.unique(batch.features, return_inverse=True)
    batch, tags = SequenceBatch(features, batch.begins), tags.astype(np.intp)
    prev_tags = np.where(batch.begins, 0, np.roll(tags, 1))

    def count_features(
        positive_probs: np.ndarray, transition_counts: np.ndarray
    ) -> np.ndarray:
        return np.append(
            sum(
                np.bincount(feature, positive_probs, len(active_features))
                for feature in features
            ),
            transition_counts,
        )

    observed_counts = count_features(
        tags, np.bincount(2 * prev_tags + tags, minlength=4)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        potentials, forward, backward = Crf(
            params[:-4], params[-4:].reshape(2, 2)
        ).forward_backward(batch)
        prev_forward = np.where(batch.begins, [[1], [0]], np.roll(forward, 1, axis=1))
        edge_forward = prev_forward[:, None] * potentials
        edge_marginals = edge_forward * backward
        edge_marginals /= edge_marginals.sum(axis=(0, 1))
        loss = (
            np.log(edge_forward.sum(axis=(0, 1))).sum()
            - observed_counts @ params
            + penalty / 2 * params @ params
        )
        return (
            loss,
            count_features(edge_marginals[:, 1].sum(axis=0), edge_marginals.sum(axis=2))
            - observed_counts
            + penalty * params,
        )

    initial_params = np.zeros(len(active_features) + 4)
    initial_params[[-3, -1]] = np.log((tags.sum() + 1) / (len(tags) - tags.sum() + 1))
    params = minimise(objective, initial_params, iterations)
    weights = np.zeros(num_features, np.float32)
    weights[active_features] = params[:-4]
    return Crf(weights, params[-4:].reshape(2, 2))
