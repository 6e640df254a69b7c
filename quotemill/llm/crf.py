"""A binary linear-chain conditional random field, vectorised over batches of sequences."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_FIXED_POINT_SCALE = 1 << 24


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF with emission scores of ``features @ weights`` for label 1 and zero for label 0.

    ``transitions[a, b]`` is the transition score from label ``a`` to label ``b``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels of the sequences at ``offsets``, using Viterbi decoding.

        Both passes are prefix scans (Hassan et al., "Temporal Parallelization of Inference in
        Hidden Markov Models"), so one sequence of a million positions is as fast as many short
        ones. Fixed-point scores keep sequences independent of each other. Ties resolve to label 0.
        """
        transitions = np.tile(
            _to_fixed_point(self.transitions), (len(features) + 1, 1, 1)
        )
        transitions[offsets] = 0
        step_scores = (
            transitions[:-1] + _to_fixed_point(self._emissions(features))[:, None]
        )
        best_scores = _scan(step_scores, _max_plus_product)[:, 0]

        path_scores = best_scores[:, :, None] + transitions[1:]
        backpointers = path_scores[:, 1] > path_scores[:, 0]
        return _scan(backpointers[::-1], _compose_backpointers)[::-1, 0].astype(
            np.int64
        )

    def expectations(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal probability of label 1 per position, and expected transition counts.

        ``features`` has shape (position, sequence, feature).
        """
        emissions = np.exp(self._emissions(features))
        transitions = np.exp(self.transitions)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for position in range(1, len(features)):
            forward[position] = (
                _normalize_pairs(forward[position - 1] @ transitions)
                * emissions[position]
            )
            message = backward[-position] * emissions[-position]
            backward[-position - 1] = _normalize_pairs(message @ transitions.T)
        prefix = forward[:-1].reshape(-1, 2)
        suffix = (backward * emissions)[1:].reshape(-1, 2)
        normalizers = (prefix @ transitions * suffix).sum(axis=1, keepdims=True)
        return _normalize_pairs(forward * backward)[..., 1], transitions * (
            prefix.T @ (suffix / normalizers)
        )

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        scores = np.einsum("...f,f->...", features, self.weights)
        return np.stack([np.zeros_like(scores), scores], axis=-1)


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    prior: LinearChainCRF,
    prior_strength: float = 2.0,
    steps: int = 80,
) -> LinearChainCRF:
    """Fit a CRF by MAP estimation, with a Gaussian prior centred on ``prior``.

    ``labels`` has shape (position, sequence). Gradient ascent uses AdaGrad.
    """
    observed_counts = np.bincount((2 * labels[:-1] + labels[1:]).ravel(), minlength=4)
    prior_mean = np.concatenate([prior.weights, prior.transitions.ravel()])
    model = prior
    params = prior_mean
    sq_gradient_sum = np.full(len(prior_mean), 1.0)
    for _ in range(steps):
        marginals, expected_counts = model.expectations(features)
        weight_gradient = np.tensordot(labels - marginals, features, axes=2)
        gradient = np.concatenate(
            [weight_gradient, observed_counts - expected_counts.ravel()]
        )
        gradient -= prior_strength * (params - prior_mean)
        sq_gradient_sum += gradient**2
        params = params + gradient / np.sqrt(sq_gradient_sum)
        model = LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))
    return model


def _to_fixed_point(scores: np.ndarray) -> np.ndarray:
    return np.rint(scores * _FIXED_POINT_SCALE).astype(np.int64)


def _scan(
    items: np.ndarray, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute an inclusive prefix scan. ``combine`` must be associative and vectorised."""
    prefixes = items.copy()
    if len(items) > 1:
        prefixes[1::2] = _scan(combine(items[:-1:2], items[1::2]), combine)
        prefixes[2::2] = combine(prefixes[1:-1:2], items[2::2])
    return prefixes


def _max_plus_product(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the best score for each start and end label across two consecutive segments."""
    return np.maximum(first[:, :, :1] + second[:, :1], first[:, :, 1:] + second[:, 1:])


def _compose_backpointers(later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Compose the backpointers of two consecutive segments."""
    return np.where(later, earlier[:, 1:], earlier[:, :1])


def _normalize_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[..., :1] + pairs[..., 1:])
