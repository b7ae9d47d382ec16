"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) in numpy.

Each token references a token type, so features are computed once per type instead of once per
token. Variable-length sequences are processed in batches, one time step at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from gpumeter.llm.batches import run_ids_and_positions

# Number of tokens on each side whose features contribute to a label.
CONTEXT_RADIUS = 2

_BOUNDARY_FEATURES = ("edge",)

# Longer sequences are split into chains and decoded in parallel to limit time and memory. Context
# features still cross chain boundaries; only the transition at the boundary is not scored.
CHAIN_TOKENS = 4096

_CHAINS_PER_BATCH = 1024
_TOKENS_PER_BATCH = 1 << 18


class TokenSequences(NamedTuple):
    """Token sequences stored as per-type ``features``, per-token ``types`` and offset ``bounds``."""

    features: Sequence[Sequence[str]]
    types: np.ndarray
    bounds: np.ndarray

    def neighbours(self) -> np.ndarray:
        """Return each token's context types, one row per offset, padded with a boundary type."""
        sequence_ids, _ = run_ids_and_positions(np.diff(self.bounds))
        indices = np.arange(len(self.types)) + CONTEXT_RADIUS * (sequence_ids + 1)
        padded = np.full(
            len(self.types) + CONTEXT_RADIUS * len(self.bounds),
            len(self.features),
            np.int32,
        )
        padded[indices] = self.types
        return np.stack(
            [
                padded[indices + offset]
                for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
            ]
        )

    def batches(self) -> Iterator[list[np.ndarray]]:
        """Yield batches of chains, longest first, as one array of token indices per time step."""
        sequence_ids, chain_indices = run_ids_and_positions(
            -(-np.diff(self.bounds) // CHAIN_TOKENS)
        )
        chain_starts = self.bounds[sequence_ids] + chain_indices * CHAIN_TOKENS
        lengths = np.diff(chain_starts, append=len(self.types))
        order = np.argsort(-lengths, kind="stable")
        while len(order):
            batch_size = min(_CHAINS_PER_BATCH, _TOKENS_PER_BATCH // lengths[order[0]])
            batch = order[:batch_size]
            order = order[batch_size:]
            starts, positions = chain_starts[batch], np.arange(lengths[batch[0]])
            active_counts = np.searchsorted(-lengths[batch], -positions).tolist()
            yield [
                starts[:count] + position
                for position, count in enumerate(active_counts)
            ]


@dataclass(frozen=True)
class Crf:
    """A trained linear-chain CRF.

    Attributes:
        features: Mapping from feature name to index. Unknown features are ignored.
        weights: Emission weights, indexed by context offset, feature and label.
        transitions: Transition scores, indexed by previous and next label.
    """

    features: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        tokens: TokenSequences,
        labels: np.ndarray,
        label_count: int,
        steps: int = 60,
        l2: float = 0.1,
    ) -> Crf:
        """Fit a model by maximising the L2-regularised log-likelihood with full-batch Adam."""
        names = sorted(
            {
                name
                for features in (*tokens.features, _BOUNDARY_FEATURES)
                for name in features
            }
        )
        model = cls(
            {name: index for index, name in enumerate(names)},
            np.zeros((2 * CONTEXT_RADIUS + 1, len(names), label_count)),
            np.zeros((label_count, label_count)),
        )
        parameters = model.weights, model.transitions
        moments = [np.zeros((2, *param.shape)) for param in parameters]
        for step in range(1, steps + 1):
            gradients = model.gradients(tokens, labels)
            for param, gradient, (mean, mean_sq) in zip(parameters, gradients, moments):
                gradient -= l2 * param
                mean += 0.2 * (gradient - mean)
                mean_sq += 0.1 * (gradient**2 - mean_sq)
                param += (
                    0.2
                    * mean
                    / (1 - 0.8**step)
                    / (np.sqrt(mean_sq / (1 - 0.9**step)) + 1e-8)
                )
        return model

    def decode(self, tokens: TokenSequences) -> np.ndarray:
        """Return the most likely labels for each sequence using the Viterbi algorithm."""
        type_scores = (self._indicators(tokens) @ self.weights).astype(np.float32)
        neighbours = tokens.neighbours()
        transitions = self.transitions.astype(np.float32)
        labels = np.zeros(len(tokens.types), np.intp)
        for batch in tokens.batches():
            emissions = _emission_scores(
                type_scores, neighbours[:, np.concatenate(batch)]
            )
            split_indices = np.cumsum(list(map(len, batch)))[:-1]
            trellis = np.split(np.ascontiguousarray(emissions.T), split_indices, axis=1)
            for prev, curr in pairwise(trellis):
                curr += (prev[:, None, : curr.shape[1]] + transitions[:, :, None]).max(
                    axis=0
                )
            next_labels = np.empty(0, np.intp)
            for idx, curr in zip(reversed(batch), reversed(trellis)):
                curr[:, : len(next_labels)] += transitions[:, next_labels]
                labels[idx] = next_labels = curr.argmax(axis=0)
        return labels

    def emissions(self, tokens: TokenSequences) -> np.ndarray:
        """Return the emission score for each token and label, excluding transition scores."""
        return _emission_scores(
            self._indicators(tokens) @ self.weights, tokens.neighbours()
        )

    def gradients(
        self, tokens: TokenSequences, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute log-likelihood gradients for weights and transitions using forward-backward."""
        scores = self.emissions(tokens)
        exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        forward = _normalize_rows(exp_emissions)
        backward = np.ones_like(exp_emissions)
        transition_grad = np.zeros_like(exp_transitions)
        for batch in tokens.batches():
            for idx in batch[1:]:
                forward[idx] = _normalize_rows(
                    (forward[idx - 1] @ exp_transitions) * exp_emissions[idx]
                )
            for idx in reversed(batch[1:]):
                prev_forward = forward[idx - 1]
                message = exp_emissions[idx] * backward[idx]
                message /= ((prev_forward @ exp_transitions) * message).sum(
                    axis=1, keepdims=True
                )
                backward[idx - 1] = message @ exp_transitions.T
                transition_grad -= exp_transitions * (prev_forward.T @ message)
                np.add.at(transition_grad, (labels[idx - 1], labels[idx]), 1)

        residuals = -_normalize_rows(forward * backward)
        residuals[np.arange(len(labels)), labels] += 1
        indicators = self._indicators(tokens)
        label_grads = np.ascontiguousarray(residuals.T)
        type_grads = [
            [
                np.bincount(types, label_grad, len(indicators))
                for label_grad in label_grads
            ]
            for types in tokens.neighbours()
        ]
        return (np.array(type_grads) @ indicators).transpose(0, 2, 1), transition_grad

    def _indicators(self, tokens: TokenSequences) -> np.ndarray:
        indicators = np.zeros(
            (len(tokens.features) + 1, len(self.features)), np.float32
        )
        for row, names in zip(indicators, (*tokens.features, _BOUNDARY_FEATURES)):
            row[[self.features[name] for name in names if name in self.features]] = 1
        return indicators


def _emission_scores(type_scores: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    return sum(
        scores.take(types, axis=0) for scores, types in zip(type_scores, neighbours)
    )


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
