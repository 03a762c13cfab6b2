"""A log-bilinear language model (Mnih and Hinton 2007), trained by noise-contrastive estimation (Mnih and Teh 2012).

The predicted vector is the sum of the context token embeddings, each multiplied by a position-specific matrix. The
next token is a *leaf* of a class tree (Mnih and Hinton 2008), predicted by a hierarchical softmax over inner products
with that vector. Every score is added to the branch's unigram log-probability, which also defines the noise
distribution, so an untrained model is equivalent to the unigram model.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from halfstar.llm.arrays import sizes_to_offsets, find_run_offsets

# Initial value of AdaGrad's squared-gradient accumulator.
INITIAL_ACCUMULATOR = 0.1

_SCORE_LIMIT = 30.0
_MIN_MASS = 1e-12

NoiseSampler = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NetworkConfig:
    """Model architecture and training hyperparameters.

    ``branching`` is the branching factor at each level of the tree, which bounds the model size.
    ``lane_tokens`` is the approximate number of tokens a model replica trains on before the replicas are merged.
    """

    branching: tuple[int, int, int] = (32, 32, 64)
    context: int = 2
    dimensions: int = 16
    noise_samples: int = 8
    learning_rate: float = 0.1
    batch_tokens: int = 2**15
    lane_tokens: int = 2**20
    epochs: int = 1
    seed: int = 1

    @property
    def n_leaves(self) -> int:
        """The number of leaves in the tree."""
        return math.prod(self.branching)

    @property
    def leaf_type(self) -> np.dtype:
        """The smallest little-endian dtype that can hold a leaf index."""
        return np.min_scalar_type(self.n_leaves - 1).newbyteorder("<")


class _LevelRouting(NamedTuple):
    """Routing of sorted tokens at one tree level: the ``rows`` at each of the ``nodes``, and each row's target branch."""

    nodes: np.ndarray
    n_rows: np.ndarray
    rows: list[slice]
    taken: tuple[np.ndarray, np.ndarray]
    outputs: np.ndarray
    priors: np.ndarray


class LogBilinear:
    """A log-bilinear model over tree leaves with the given unigram probability ``mass``.

    All parameters are stored as rows of ``weights``: an embedding per leaf, an embedding per lowest-level class
    (shared by its leaves), the context matrices, and an output vector per branch at each level.
    """

    def __init__(
        self,
        mass: np.ndarray,
        network: NetworkConfig,
        weights: np.ndarray | None = None,
    ) -> None:
        self.network, dim = network, network.dimensions
        n_branches = np.cumprod(network.branching)
        self.starts = sizes_to_offsets(
            [network.n_leaves, n_branches[-2], network.context * dim, *n_branches]
        )
        self.weights = (
            np.zeros((self.starts[-1], dim), np.float32)
            if weights is None
            else weights.copy()
        )
        self.vectors, self.class_vectors, self.matrices, *outputs = np.split(
            self.weights, self.starts[1:-1]
        )
        if weights is None:
            self.vectors[:] = np.random.default_rng(network.seed).normal(
                0, 0.1, self.vectors.shape
            )
            self.matrices[:] = np.tile(np.eye(dim), (network.context, 1))
        self.outputs = [
            level_outputs.reshape(-1, n, dim)
            for level_outputs, n in zip(outputs, network.branching)
        ]
        self.priors = []
        for level_outputs in self.outputs:
            branch_mass = (
                mass.clip(_MIN_MASS).reshape(*level_outputs.shape[:2], -1).sum(axis=2)
            )
            self.priors.append(branch_mass / branch_mass.sum(axis=1, keepdims=True))

    def log_lifts(self, contexts: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return ``ln P(leaf | context) - ln P(leaf)`` for each leaf, using normalised probabilities."""
        log_ratios = np.zeros(len(leaves))
        for start in range(0, len(leaves), self.network.batch_tokens):
            batch = start + np.argsort(
                leaves[start : start + self.network.batch_tokens], kind="stable"
            )
            predicted = self.embed(contexts[batch]) @ self.matrices
            totals = np.zeros(len(batch))
            for routing in self.choices(leaves[batch]):
                odds, priors = self.odds(predicted, routing), routing.priors.astype(
                    np.float32
                )
                normalisers = np.concatenate(
                    [odds[rows].dot(prior) for rows, prior in zip(routing.rows, priors)]
                )
                totals += np.log(odds[routing.taken] / normalisers)
            log_ratios[batch] = totals
        return log_ratios

    def embed(self, contexts: np.ndarray) -> np.ndarray:
        """Return the concatenated token embeddings of each context."""
        embeddings = self.vectors.take(contexts, axis=0)
        embeddings += self.class_vectors.take(
            contexts // self.network.branching[-1], axis=0
        )
        return embeddings.reshape(len(contexts), -1)

    def choices(self, leaves: np.ndarray) -> Iterator[_LevelRouting]:
        """Yield the routing at each tree level. ``leaves`` must be sorted."""
        for outputs, priors in zip(self.outputs, self.priors):
            node_ids, targets = np.divmod(
                leaves.astype(np.int32) // (self.network.n_leaves // priors.size),
                priors.shape[1],
            )
            offsets = find_run_offsets(node_ids)
            nodes = node_ids[offsets[:-1]]
            rows = [slice(*bounds) for bounds in pairwise(offsets.tolist())]
            yield _LevelRouting(
                nodes,
                np.diff(offsets),
                rows,
                (np.arange(len(targets)), targets),
                outputs[nodes],
                priors[nodes],
            )

    def odds(self, predicted: np.ndarray, routing: _LevelRouting) -> np.ndarray:
        """Return the ratio of each branch's unnormalised model probability to its prior."""
        scores = np.empty((len(predicted), routing.priors.shape[1]), predicted.dtype)
        for rows, outputs in zip(routing.rows, routing.outputs.transpose(0, 2, 1)):
            predicted[rows].dot(outputs, scores[rows])
        return np.exp(scores.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=scores), out=scores)

    def gradient(
        self, contexts: np.ndarray, leaves: np.ndarray, sample_noise: NoiseSampler
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices into ``weights`` with their NCE log-likelihood gradients. ``leaves`` must be sorted.

        ``sample_noise`` takes the priors and row counts of the nodes and returns each branch's mean draws per row.
        """
        embeddings = self.embed(contexts)
        predicted = embeddings @ self.matrices
        grad_predicted = np.zeros_like(predicted)
        grad_level = np.empty_like(predicted)
        for start, routing in zip(self.starts[3:], self.choices(leaves)):
            errors = self.odds(predicted, routing)
            errors /= errors + self.network.noise_samples
            target_errors = 1 - errors[routing.taken]
            errors *= np.repeat(
                -sample_noise(routing.priors, routing.n_rows).astype(errors.dtype),
                routing.n_rows,
                axis=0,
            )
            errors[routing.taken] += target_errors
            grad_outputs = np.empty_like(routing.outputs)
            for rows, outputs, grad_node in zip(
                routing.rows, routing.outputs, grad_outputs
            ):
                node_errors = errors[rows]
                node_errors.T.dot(predicted[rows], grad_node)
                node_errors.dot(outputs, grad_level[rows])
            grad_predicted += grad_level
            branches = routing.nodes[:, None] * errors.shape[1] + np.arange(
                errors.shape[1]
            )
            yield start + branches.ravel(), grad_outputs.reshape(branches.size, -1)
        grad_embeddings = np.hstack(
            np.split(self.matrices @ grad_predicted.T, self.network.context)
        )
        yield np.arange(*self.starts[2:4]), embeddings.T @ grad_predicted
        leaf_ids, grad_vectors = _sum_columns_by_id(contexts.T.ravel(), grad_embeddings)
        yield leaf_ids, grad_vectors.T
        class_ids, grad_classes = _sum_columns_by_id(
            leaf_ids // self.network.branching[-1], grad_vectors
        )
        yield self.starts[1] + class_ids, grad_classes.T


class NoiseContrastiveTrainer:
    """An AdaGrad trainer. ``squares`` holds each row's accumulated squared gradients after ``n_tokens`` tokens.

    Tokens in a batch that pass through the same node share their noise samples (Zoph, Vaswani, May and Knight 2016).
    """

    def __init__(
        self,
        model: LogBilinear,
        squares: np.ndarray | None = None,
        n_tokens: int = 0,
        seed: int = 0,
    ) -> None:
        self.model, self.n_tokens = model, n_tokens
        self.squares = (
            np.full(len(model.weights), INITIAL_ACCUMULATOR)
            if squares is None
            else squares.copy()
        )
        self._random = np.random.default_rng([model.network.seed, seed])

    def learn(self, contexts: np.ndarray, leaves: np.ndarray) -> None:
        """Train for one pass over the tokens. The batch size ramps up so that a small corpus still gets enough steps."""
        network, start = self.model.network, 0
        while start < len(leaves):
            batch_size = min(network.batch_tokens, 256 + self.n_tokens // 32)
            batch = start + np.argsort(
                leaves[start : start + batch_size], kind="stable"
            )
            for rows, gradient in list(
                self.model.gradient(contexts[batch], leaves[batch], self._draw_noise)
            ):
                self.squares[rows] += (
                    np.einsum("ij,ij->i", gradient, gradient) / network.dimensions
                )
                rates = (network.learning_rate / np.sqrt(self.squares[rows])).astype(
                    np.float32
                )
                self.model.weights[rows] = (
                    self.model.weights.take(rows, axis=0) + rates[:, None] * gradient
                )
            start, self.n_tokens = start + len(batch), self.n_tokens + len(batch)

    def _draw_noise(self, priors: np.ndarray, n_rows: np.ndarray) -> np.ndarray:
        return (
            self._random.multinomial(self.model.network.noise_samples * n_rows, priors)
            / n_rows[:, None]
        )


def _sum_columns_by_id(
    ids: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids and the sum of the columns belonging to each."""
    ids = ids.astype(np.int64)
    unique_ids = np.flatnonzero(np.bincount(ids))
    return unique_ids, np.stack(
        [np.bincount(ids, values)[unique_ids] for values in columns],
        dtype=columns.dtype,
    )
