"""A linear-chain conditional random field (Lafferty, McCallum and Pereira 2001) over context-window word features.

Label 0 is the background label. Each text is labelled as if padded on both sides by a word with that label.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from halfstar.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    ranges,
    find_run_offsets,
)

# Positions in the context window, relative to the word being labelled.
WINDOW_OFFSETS = (0, -1, -2, 1)

_ADAM_DECAYS = (0.8, 0.9)


@dataclass(frozen=True)
class LinearChainCRF:
    """A trained CRF with ``weights[window position, feature, label]`` and ``transitions[from, to]``.

    Feature 0 means "no feature". ``outside`` holds the features of the padding before and after a text.
    """

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray
    outside: Sequence[str]

    def word_scores(self, features: Sequence[str]) -> np.ndarray:
        """Return a word's contribution to each label's score at each window position, ignoring unknown features."""
        return self.weights[:, [self.features.get(name, 0) for name in features]].sum(
            axis=1
        )

    def decode(
        self, scores: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the most likely labels for a batch of texts. ``scores[word_ids[i]]`` is word ``i``'s ``word_scores``.

        A word is assigned label 0 directly if that label leads by more than any transitions could make up. This splits
        the sequence without changing its best path, so Viterbi decoding only runs on the segments in between.
        """
        scores = np.concatenate([scores, [self.word_scores(self.outside)]])
        context_ids = _get_context_words(word_ids, offsets, len(scores) - 1)
        transitions = self.transitions
        gains = scores - scores[:, :, :1]
        gains[:, 0] += (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        max_gain = sum(
            gain[ids]
            for gain, ids in zip(
                gains[:, :, 1:].max(axis=2, initial=-np.inf).T, context_ids
            )
        )
        ambiguous = np.flatnonzero(max_gain > 0)
        emissions = sum(
            scores[ids[ambiguous], position] for position, ids in enumerate(context_ids)
        )
        segment_offsets = find_run_offsets(
            ambiguous
            - np.arange(len(ambiguous))
            + np.searchsorted(offsets, ambiguous, "right")
        )
        labels = np.zeros(len(word_ids), np.uint8)
        labels[ambiguous] = viterbi(emissions, segment_offsets, transitions)
        return labels


def viterbi(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring label path of each sequence, vectorised across the batch."""
    timesteps = _indices_by_timestep(offsets)
    path_scores = emissions.copy()
    path_scores[timesteps[0]] += transitions[0]
    for rows in timesteps[1:]:
        path_scores[rows] += (
            path_scores[rows - 1].T[:, :, None] + transitions[:, None]
        ).max(axis=0)
    labels = np.zeros(len(path_scores), np.uint8)
    next_labels = np.zeros(len(timesteps[0]), np.uint8)
    for rows in reversed(timesteps):
        labels[rows] = next_labels[: len(rows)] = (
            path_scores[rows] + transitions.T[next_labels[: len(rows)]]
        ).argmax(axis=1)
    return labels


def train_crf(
    word_features: Sequence[Sequence[str]],
    padding_features: Sequence[str],
    labels: np.ndarray,
    offsets: np.ndarray,
    l2_penalty: float = 0.01,
    n_steps: int = 120,
) -> LinearChainCRF:
    """Train a CRF on labelled texts by maximising the L2-regularised log-likelihood with Adam."""
    word_features = [*word_features, padding_features]
    feature_ids = {
        name: index
        for index, name in enumerate(
            sorted({name for word in word_features for name in word}), 1
        )
    }
    encoded = np.zeros((len(word_features), max(map(len, word_features))), np.int64)
    for row, word in zip(encoded, word_features):
        row[: len(word)] = [feature_ids[name] for name in word]
    word_types, type_ids = np.unique(encoded, axis=0, return_inverse=True)
    context_ids = _get_context_words(type_ids[:-1], offsets, type_ids[-1])
    has_feature = np.zeros((len(word_types), len(feature_ids) + 1))
    np.put_along_axis(has_feature, word_types, word_types > 0, axis=1)
    n_labels = labels.max() + 1
    one_hot_labels = np.eye(n_labels)[labels]
    observed_counts = np.zeros((n_labels, n_labels))
    padded_labels = np.insert(labels, np.unique(offsets), 0)
    np.add.at(observed_counts, (padded_labels[:-1], padded_labels[1:]), 1)

    params = np.zeros(
        (n_labels + len(WINDOW_OFFSETS) * (len(feature_ids) + 1), n_labels)
    )
    transitions = params[:n_labels]
    weights = params[n_labels:].reshape(len(WINDOW_OFFSETS), -1, n_labels)
    moments = np.zeros((2, *params.shape))
    for step in range(1, n_steps + 1):
        emissions = sum(
            scores[ids] for scores, ids in zip(has_feature @ weights, context_ids)
        )
        marginals, expected_counts = forward_backward(emissions, offsets, transitions)
        errors_by_type = [
            [
                np.bincount(ids, errors, len(word_types))
                for errors in (one_hot_labels - marginals).T
            ]
            for ids in context_ids
        ]
        gradient = (
            np.vstack(
                [
                    observed_counts - expected_counts,
                    *has_feature.T @ np.swapaxes(errors_by_type, 1, 2),
                ]
            )
            - l2_penalty * params
        )
        for i, decay in enumerate(_ADAM_DECAYS):
            moments[i] += (
                (gradient ** (i + 1) - moments[i]) * (1 - decay) / (1 - decay**step)
            )
        params += 0.3 * (1 - step / n_steps) * moments[0] / (np.sqrt(moments[1]) + 1e-3)
    return LinearChainCRF(
        feature_ids,
        weights.astype(np.float32),
        transitions.astype(np.float32),
        padding_features,
    )


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's marginal label probabilities and the expected transition counts over all sequences."""
    timesteps = _indices_by_timestep(offsets)
    exp_transitions = np.exp(transitions)
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    forward = exp_emissions * exp_transitions[0]
    backward = np.tile(exp_transitions[:, 0], (len(exp_emissions), 1))
    for rows in timesteps[1:]:
        forward[rows] = _normalise_rows(
            forward[rows - 1] @ exp_transitions * exp_emissions[rows]
        )
    expected_counts = np.zeros_like(exp_transitions)
    for rows in reversed(timesteps[1:]):
        message = _normalise_rows(exp_emissions[rows] * backward[rows])
        backward[rows - 1] = message @ exp_transitions.T
        normaliser = (forward[rows - 1] * backward[rows - 1]).sum(axis=1, keepdims=True)
        expected_counts += exp_transitions * (
            (forward[rows - 1] / normaliser).T @ message
        )
    marginals = _normalise_rows(forward * backward)
    expected_counts[0] += marginals[timesteps[0]].sum(axis=0)
    expected_counts[:, 0] += marginals[np.unique(offsets)[1:] - 1].sum(axis=0)
    return marginals, expected_counts


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def _indices_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Return, for each timestep, the word indices of the sequences that reach it, longest sequence first."""
    order = np.argsort(-np.diff(offsets), kind="stable")
    batch_sizes = np.bincount(ranges(0, np.diff(offsets)))
    rows = offsets[order][ranges(0, batch_sizes)] + offsets_to_parent_indices(
        sizes_to_offsets(batch_sizes)
    )
    return np.split(rows, np.cumsum(batch_sizes)[:-1])


def _get_context_words(
    word_ids: np.ndarray, offsets: np.ndarray, padding_id: int
) -> list[np.ndarray]:
    """Return the word ids at each window position, using ``padding_id`` beyond the text boundaries."""
    context_ids = []
    for shift in WINDOW_OFFSETS:
        ids = np.roll(word_ids, -shift)
        padding_indices = (
            offsets[:, None] + np.arange(min(-shift, 0), max(-shift, 0))
        ).ravel()
        ids[
            padding_indices[(padding_indices >= 0) & (padding_indices < len(word_ids))]
        ] = padding_id
        context_ids.append(ids)
    return context_ids
