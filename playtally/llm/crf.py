"""A batched linear-chain conditional random field (CRF) over hashed features.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). Sequences are packed in time-major
order, longest first, so one array operation advances all of them without padding.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

from playtally.llm.blocks import sizes_to_offsets, offsets_to_group_ids, concat_ranges

FEATURE_BITS = 18


@dataclass(frozen=True)
class LinearChainCRF:
    """Emission (feature x label) and transition (label x next label) weights. Label 0 is the start state."""

    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        n_labels: int,
        n_iterations: int = 60,
        l2_penalty: float = 0.02,
    ) -> LinearChainCRF:
        """Fit the model by maximising the L2-regularised conditional likelihood with AdaGrad.

        ``features`` has one row per template and one column per token.
        """
        order, steps = _pack_sequences(offsets)
        active_features, feature_indices = np.unique(
            features[:, order], return_inverse=True
        )
        feature_indices, targets = (
            feature_indices.reshape(features.shape),
            np.eye(n_labels)[labels[order]],
        )
        observed_transitions = np.zeros((n_labels, n_labels))
        observed_transitions[0] = targets[steps[0]].sum(axis=0)
        for prev_step, step in itertools.pairwise(steps):
            observed_transitions += (
                targets[prev_step][: step.stop - step.start].T @ targets[step]
            )

        emissions, transitions = weights = np.zeros(
            (len(active_features), n_labels)
        ), np.zeros_like(observed_transitions)
        accumulators = [np.ones_like(weight) for weight in weights]
        for _ in range(n_iterations):
            marginals, expected_transitions = forward_backward(
                emissions[feature_indices].sum(axis=0), transitions, steps
            )
            errors = np.tile((targets - marginals).T, len(feature_indices))
            emission_grad = np.column_stack(
                [
                    np.bincount(feature_indices.ravel(), error, len(active_features))
                    for error in errors
                ]
            )
            for weight, accumulator, likelihood_grad in zip(
                weights,
                accumulators,
                (emission_grad, observed_transitions - expected_transitions),
            ):
                gradient = likelihood_grad - l2_penalty * weight
                accumulator += gradient**2
                weight += gradient / np.sqrt(accumulator)
        emission_table = np.zeros((1 << FEATURE_BITS, n_labels), np.float32)
        emission_table[active_features] = emissions
        return cls(emission_table, transitions.astype(np.float32))

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict each token's label using Viterbi decoding. Ties go to the lower label."""
        order, steps = _pack_sequences(offsets)
        scores = np.ascontiguousarray(
            sum(self.emissions.take(row[order], axis=0) for row in features).T
        )
        scores[:, steps[0]] += self.transitions[0][:, None]
        for prev_step, step in itertools.pairwise(steps):
            prev_scores = scores[
                :, None, prev_step.start : prev_step.start + step.stop - step.start
            ]
            scores[:, step] += (prev_scores + self.transitions[:, :, None]).max(axis=0)
        labels = np.empty(len(order), np.intp)
        next_labels = np.zeros(0, np.intp)
        for step in reversed(steps):
            scores[:, step.start : step.start + len(next_labels)] += self.transitions[
                :, next_labels
            ]
            labels[order[step]] = next_labels = scores[:, step].argmax(axis=0)
        return labels


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, steps: list[slice]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""

    def normalise_rows(rows: np.ndarray) -> np.ndarray:
        return rows / rows.sum(axis=1, keepdims=True)

    potentials = np.exp(transitions)
    beliefs = np.exp(scores - scores.max(axis=1, keepdims=True))
    beliefs[steps[0]] = normalise_rows(beliefs[steps[0]] * potentials[0])
    for prev_step, step in itertools.pairwise(steps):
        beliefs[step] = normalise_rows(
            beliefs[step] * (beliefs[prev_step][: step.stop - step.start] @ potentials)
        )
    expected_transitions = np.zeros_like(potentials)
    for step, prev_step in itertools.pairwise(reversed(steps)):
        prev_beliefs = beliefs[prev_step][: step.stop - step.start]
        posterior_ratio = beliefs[step] / (prev_beliefs @ potentials)
        expected_transitions += potentials * (prev_beliefs.T @ posterior_ratio)
        prev_beliefs *= posterior_ratio @ potentials.T
    expected_transitions[0] += beliefs[steps[0]].sum(axis=0)
    return beliefs, expected_transitions


def _pack_sequences(offsets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return token indices sorted by time step, then by descending sequence length, and the slice for each step."""
    lengths = np.diff(offsets)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=2))[:-1]
    step_offsets = sizes_to_offsets(batch_sizes)
    order = starts[
        concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
    ] + offsets_to_group_ids(step_offsets)
    return order, list(
        itertools.starmap(slice, itertools.pairwise(step_offsets.tolist()))
    )
