"""A linear-chain conditional random field with two states: 0 for boilerplate and 1 for content."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UNKNOWN = -1

_FIT_STEPS = 60
_FIRST_STEP, _FASTER, _SLOWER = 0.1, 1.2, 0.5


@dataclass(frozen=True)
class LinearChainCRF:
    """Scores a label sequence as ``features @ weights`` per line in state 1, plus ``transitions`` between adjacent lines."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray) -> list[int]:
        """Return the most likely labels for one sequence using the Viterbi algorithm. Ties resolve to state 1."""
        if not len(features):
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        first_emission, *emissions = (features @ self.weights).tolist()
        best_0 = 0.0
        best_1 = first_emission
        backpointers = []
        for emission in emissions:
            scores_0 = (best_0 + trans_00, best_1 + trans_10)
            scores_1 = (best_0 + trans_01, best_1 + trans_11)
            backpointers.append(
                (scores_0[1] >= scores_0[0], scores_1[1] >= scores_1[0])
            )
            best_0 = max(scores_0)
            best_1 = max(scores_1) + emission
        states = [int(best_1 >= best_0)]
        for prev_states in reversed(backpointers):
            states.append(int(prev_states[states[-1]]))
        return states[::-1]

    def refit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        prior_precision: float,
    ) -> LinearChainCRF:
        """Maximize the likelihood of the known labels under a Gaussian prior with ``prior_precision``, centered on this model.

        Sequences are padded to the same length, and ``UNKNOWN`` labels are marginalized out. Updates use only the
        sign of the gradient (Rprop), so the step size does not depend on the number of sequences.
        """
        state_mask = np.stack([labels != 1, labels != 0], axis=-1)
        prior_mean = np.concatenate([self.weights, self.transitions.ravel()])
        params = prior_mean
        step_sizes = np.full(len(prior_mean), _FIRST_STEP)
        signs = np.zeros(len(prior_mean))
        model = self
        for _ in range(_FIT_STEPS):
            observed = model.expected_counts(features, state_mask, lengths)
            gradient = observed - model.expected_counts(
                features, np.ones_like(state_mask), lengths
            )
            signs, prev_signs = (
                np.sign(gradient - prior_precision * (params - prior_mean)),
                signs,
            )
            step_sizes = step_sizes * np.select(
                [signs * prev_signs > 0, signs * prev_signs < 0], [_FASTER, _SLOWER], 1
            )
            params = params + signs * step_sizes
            model = LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))
        return model

    def expected_counts(
        self, features: np.ndarray, state_mask: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute expected feature and transition counts by forward-backward over the states allowed by ``state_mask``."""
        exp_scores = np.exp(features @ self.weights)
        exp_transitions = np.exp(self.transitions)
        emissions = (
            np.stack([np.ones_like(exp_scores), exp_scores], axis=-1) * state_mask
        )
        length_mask = np.arange(exp_scores.shape[1]) < lengths[:, None]
        forward = _normalize(emissions)
        backward = np.ones_like(emissions)
        for line in range(1, exp_scores.shape[1]):
            forward[:, line] = _normalize(
                forward[:, line - 1] @ exp_transitions * emissions[:, line]
            )
        for line in range(exp_scores.shape[1] - 1, 0, -1):
            backward_message = _normalize(
                (backward[:, line] * emissions[:, line]) @ exp_transitions.T
            )
            backward[:, line - 1] = np.where(
                length_mask[:, line, None], backward_message, 1
            )
        content_probs = _normalize(forward * backward)[..., 1]
        from_scores = forward[:, :-1][length_mask[:, 1:]]
        to_scores = (emissions * backward)[:, 1:][length_mask[:, 1:]]
        transition_counts = (
            (
                from_scores
                / (from_scores @ exp_transitions * to_scores).sum(axis=1, keepdims=True)
            ).T
            @ to_scores
            * exp_transitions
        )
        return np.concatenate(
            [
                content_probs[length_mask] @ features[length_mask],
                transition_counts.ravel(),
            ]
        )


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / (values[..., :1] + values[..., 1:])
