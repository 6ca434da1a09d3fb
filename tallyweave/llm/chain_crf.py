"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Each position has named features, whose weights apply when its label is true, and a transition type,
whose weight applies when its label matches the previous one. With binary labels, every message
along the chain is a scalar: the log-odds of true.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallyweave.llm.optimise import minimise


@dataclass(frozen=True)
class ChainCrf:
    """Feature weights and transition weights (``joints``). Unknown keys have zero weight."""

    features: dict[str, float]
    joints: dict[str, float]

    def decode(
        self, features: Sequence[Sequence[str]], transitions: Sequence[str]
    ) -> list[bool]:
        """Return the most likely labels for one sequence using the Viterbi algorithm."""
        get_weight = self.features.get
        pairwise_scores = [
            self.joints.get(transition, 0.0) for transition in transitions
        ]
        margins, margin = [], 0.0
        for names, pairwise in zip(features, pairwise_scores):
            unary = sum([get_weight(name, 0.0) for name in names])
            margin = unary + max(0.0, margin + pairwise) - max(pairwise, margin)
            margins.append(margin)
        labels, next_label_bias = [], 0.0
        for margin, pairwise in zip(reversed(margins), reversed(pairwise_scores)):
            labels.append(margin + next_label_bias > 0)
            next_label_bias = pairwise if labels[-1] else -pairwise
        return labels[::-1]


def _message(log_odds: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, log_odds + pairwise) - np.logaddexp(pairwise, log_odds)


def fit_chain_crf(sequences: Sequence[tuple], ridge: float = 0.3) -> ChainCrf:
    """Fit a CRF to (features, transitions, labels) sequences by maximum likelihood.

    Uses the forward-backward algorithm. Features seen in fewer than two sequences are ignored.
    """
    feature_counts = Counter(
        name for features, _, _ in sequences for name in set().union(*features)
    )
    feature_names = sorted(name for name, count in feature_counts.items() if count > 1)
    transition_types = sorted(
        {t for _, transitions, _ in sequences for t in transitions}
    )
    if not transition_types:
        return ChainCrf({}, {})
    feature_to_id = {name: i for i, name in enumerate(feature_names)}
    encoded = [
        [feature_to_id[n] for n in names if n in feature_to_id]
        for seq in sequences
        for names in seq[0]
    ]
    row_ids = np.repeat(np.arange(len(encoded)), [len(ids) for ids in encoded])
    feature_ids = np.array([feature_id for ids in encoded for feature_id in ids], int)
    transition_ids = np.array(
        [
            transition_types.index(t)
            for _, transitions, _ in sequences
            for t in transitions
        ]
    )
    targets = np.array([label for _, _, labels in sequences for label in labels], float)
    positions = np.concatenate([np.arange(len(labels)) for _, _, labels in sequences])
    same_label = targets == np.roll(targets, 1)
    # Group rows by time step so that each pass is vectorised across all sequences.
    steps = np.split(
        np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))[:-1]
    )[1:]

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        unary = np.bincount(row_ids, weights[feature_ids], len(targets)).astype(float)
        pairwise = weights[len(feature_names) :][transition_ids] * (positions > 0)
        forward, backward = unary.copy(), unary.copy()
        for step in steps:
            forward[step] += _message(forward[step - 1], pairwise[step])
        for step in reversed(steps):
            backward[step - 1] += _message(backward[step], pairwise[step])
        prev_forward = np.roll(forward, 1)
        loss = (
            np.logaddexp(pairwise, prev_forward)
            - unary * targets
            - pairwise * same_label
        ).sum()
        prob_true = _sigmoid(forward + backward - unary)
        same_log_odds = np.logaddexp(0, prev_forward + backward) - np.logaddexp(
            prev_forward, backward
        )
        prob_same = _sigmoid(pairwise + same_log_odds)
        feature_grad = np.bincount(
            feature_ids, (prob_true - targets)[row_ids], len(feature_names)
        )
        transition_grad = np.bincount(
            transition_ids,
            (prob_same - same_label) * (positions > 0),
            len(transition_types),
        )
        return loss, np.concatenate([feature_grad, transition_grad])

    weights = minimise(
        loss_and_gradient, len(feature_names) + len(transition_types), ridge
    ).tolist()
    return ChainCrf(
        dict(zip(feature_names, weights)),
        dict(zip(transition_types, weights[len(feature_names) :])),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
