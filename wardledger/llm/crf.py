"""A linear-chain conditional random field (CRF), vectorized across sequences and evaluated one position at a time."""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wardledger.llm.batches import sizes_to_offsets, concat_ranges


@dataclass(frozen=True)
class PackedSequences:
    """Token sequences packed in time-major order: `order` lists all first tokens, then all second tokens, and so on.

    Position p starts at `offsets[p]` in that order. Sequences are sorted longest first, so no padding is needed.
    """

    order: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, bounds: np.ndarray) -> PackedSequences:
        """Pack sequences, where sequence i covers the tokens in [`bounds[i]`, `bounds[i + 1]`)."""
        lengths = np.diff(bounds)
        starts = bounds[:-1][np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        positions = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        return cls(
            starts[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)] + positions,
            sizes_to_offsets(batch_sizes),
        )

    def links(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield equal-length (previous, current) token slices of the packed order for each position after the first."""
        for position in range(1, len(self.offsets) - 1)[:: -1 if backwards else 1]:
            prev_start, start, stop = self.offsets[position - 1 : position + 2].tolist()
            yield slice(prev_start, prev_start + stop - start), slice(start, stop)


@dataclass(frozen=True)
class Crf:
    """A CRF with parameters `weights[feature, tag]` and `transitions[tag, next tag]`.

    Tokens are passed as one array per feature template.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        sequences: PackedSequences,
        feature_count: int,
        allowed: np.ndarray,
        l2: float = 0.05,
        tolerance: float = 1e-3,
        max_steps: int = 500,
    ) -> Crf:
        """Maximize the L2-regularized conditional likelihood with Adam, using only the `allowed` transitions.

        Stops when the relative change in loss is within `tolerance`, and warns if `max_steps` is reached first.
        """
        active_features, features = np.unique(
            features[:, sequences.order], return_inverse=True
        )
        tags = tags[sequences.order]
        transition_mask = np.where(allowed, 0, -np.inf)
        params, first_moment, second_moment = np.zeros(
            (3, len(allowed) + len(active_features), len(allowed))
        )
        loss = np.inf
        for step in range(1, max_steps + 1):
            model = cls(
                params[len(allowed) :], params[: len(allowed)] + transition_mask
            )
            nll, gradient = model.loss_and_gradient(features, tags, sequences)
            prev_loss = loss
            loss = nll + l2 * (params**2).sum() / 2
            if abs(prev_loss - loss) <= tolerance * loss:
                break
            gradient += l2 * params
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            params -= 0.5 / step**0.5 * first_moment / (np.sqrt(second_moment) + 1e-8)
        else:
            warnings.warn(
                f"the random field didn't converge within {max_steps} steps",
                stacklevel=2,
            )
        weights = np.zeros((feature_count, len(allowed)), np.float32)
        weights[active_features] = model.weights
        return cls(weights, model.transitions.astype(np.float32))

    def decode(self, features: np.ndarray, sequences: PackedSequences) -> np.ndarray:
        """Return each token's tag on the highest-scoring path through its sequence (Viterbi decoding)."""
        scores = np.ascontiguousarray(
            self._emissions(features.take(sequences.order, axis=1)).T
        )
        for prev, curr in sequences.links():
            scores[:, curr] += (
                scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        for prev, curr in sequences.links(backwards=True):
            scores[:, prev] += self.transitions.take(
                scores[:, curr].argmax(axis=0), axis=1
            )
        tags = np.empty(len(sequences.order), np.intp)
        tags[sequences.order] = scores.argmax(axis=0)
        return tags

    def loss_and_gradient(
        self, features: np.ndarray, tags: np.ndarray, sequences: PackedSequences
    ) -> tuple[float, np.ndarray]:
        """Compute the negative log-likelihood and its gradient with the forward-backward algorithm.

        Tokens must be in packed order. The gradient holds the transition rows followed by the weight rows.
        """
        emissions = self._emissions(features)
        exp_transitions = np.exp(self.transitions)
        emissions -= emissions.max(axis=1, keepdims=True)
        exp_emissions = np.exp(emissions)
        gold = np.eye(len(exp_transitions))[tags]
        forward = exp_emissions.copy()
        backward = np.ones_like(exp_emissions)
        expected_transitions = np.zeros_like(exp_transitions)
        gold_transitions = np.zeros_like(exp_transitions)
        for prev, curr in sequences.links():
            forward[curr] *= (
                forward[prev]
                / forward[prev].sum(axis=1, keepdims=True)
                @ exp_transitions
            )
        norms = forward.sum(axis=1, keepdims=True)
        forward /= norms
        for prev, curr in sequences.links(backwards=True):
            weighted_backward = exp_emissions[curr] * backward[curr] / norms[curr]
            backward[prev] = weighted_backward @ exp_transitions.T
            expected_transitions += (
                forward[prev].T @ weighted_backward * exp_transitions
            )
            gold_transitions += gold[prev].T @ gold[curr]
        errors = (forward * backward - gold).T
        gradients_by_tag = [
            np.bincount(
                features.ravel(), np.tile(error, len(features)), len(self.weights)
            )
            for error in errors
        ]
        gold_score = (emissions * gold).sum() + self.transitions[
            gold_transitions > 0
        ] @ gold_transitions[gold_transitions > 0]
        return np.log(norms).sum() - gold_score, np.vstack(
            [expected_transitions - gold_transitions, np.transpose(gradients_by_tag)]
        )

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        emissions = self.weights.take(features[0], axis=0)
        for template in features[1:]:
            emissions += self.weights.take(template, axis=0)
        return emissions
