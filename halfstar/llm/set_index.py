"""Exact Jaccard similarity search within one tile, using set relations (Wang, Qin, Lin, Zhang and Chang 2017).

*Index-level skipping.* Each inverted list is split into blocks of equal-sized sets, ordered by the token's position
in the set. Once a position leaves too few tokens for the required overlap, the rest of its block is skipped.

*Answer-level skipping.* Highly similar sets are clustered, and only the first, the leader, probes the index. The
overlaps of the others are derived from the leader's overlaps and the few tokens in which they differ from it.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from halfstar.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    ranges,
    find_run_offsets,
    segment_sums,
)

# Maximum Jaccard distance between a set and its cluster leader, as a fraction of the join threshold.
CLUSTER_RADIUS = 0.3

_ROUNDING_MARGIN = 1e-9


class SetIndex:
    """An inverted index over token sets. Tokens are numbered from 0 and sorted by ascending frequency."""

    def __init__(self, sets: Sequence[np.ndarray], n_tokens: int) -> None:
        self.sizes = np.array([len(tokens) for tokens in sets])
        self._tokens, self._bounds = np.concatenate(sets), sizes_to_offsets(self.sizes)
        self._stride = int(self.sizes.max()) + 1
        set_ids = offsets_to_parent_indices(self._bounds)
        positions = ranges(0, self.sizes)
        block_keys = self._tokens * self._stride + self.sizes[set_ids]
        order = np.lexsort((positions, block_keys))
        self._owners = set_ids[order]
        self._list_bounds = sizes_to_offsets(
            np.bincount(self._tokens, minlength=n_tokens)
        )
        self._block_bounds = find_run_offsets(block_keys[order])
        self._block_keys = block_keys[order[self._block_bounds[:-1]]]
        self._entry_keys = (
            offsets_to_parent_indices(self._block_bounds) * self._stride
            + positions[order]
        )
        self._in_probe = np.zeros(n_tokens, bool)

    def candidates(self, probe: np.ndarray, similarity: float) -> np.ndarray:
        """Return the ids of the sets that pass the length, prefix and position filters for ``similarity``."""
        n, stride = len(probe), self._stride
        min_size = math.ceil(similarity * n)
        max_size = min(math.floor(n / similarity), stride - 1)
        prefix = probe[: n - min_size + 1]
        first_blocks = np.searchsorted(self._block_keys, prefix * stride + min_size)
        n_blocks = (
            np.searchsorted(self._block_keys, prefix * stride + max_size, "right")
            - first_blocks
        ).clip(0)
        blocks = ranges(first_blocks, n_blocks)
        tokens_left = n - np.repeat(np.arange(len(prefix)), n_blocks)
        sizes = self._block_keys[blocks] % stride
        min_overlap = np.ceil(similarity / (1 + similarity) * (n + sizes)).astype(
            np.int64
        )
        starts = self._block_bounds[blocks]
        stops = np.searchsorted(
            self._entry_keys, blocks * stride + sizes - min_overlap, "right"
        )
        entries = ranges(
            starts, (stops - starts).clip(0) * (tokens_left >= min_overlap)
        )
        return np.flatnonzero(np.bincount(self._owners[entries]))

    def overlaps(self, probe: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Count the tokens each given set shares with the probe, by scanning the sets."""
        self._in_probe[probe] = True
        is_shared = self._in_probe[
            self._tokens[ranges(self._bounds[set_ids], self.sizes[set_ids])]
        ]
        self._in_probe[probe] = False
        return segment_sums(is_shared, sizes_to_offsets(self.sizes[set_ids]))

    def holdings(self, tokens: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Count how many of a small number of ``tokens`` each given set contains, by scanning their inverted lists."""
        starts = self._list_bounds[tokens]
        postings = self._owners[ranges(starts, self._list_bounds[tokens + 1] - starts)]
        return np.bincount(postings, minlength=len(self.sizes))[set_ids]


def find_similar_sets(
    sets: Sequence[np.ndarray],
    n_indexed: int,
    probes: Sequence[int],
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with the other sets among the first ``n_indexed`` that meet the Jaccard threshold.

    All sets must be non-empty.
    """
    sets, n_tokens = _encode_by_frequency(sets)
    index = SetIndex(sets[:n_indexed], n_tokens)
    for (leader, *followers), radius in _cluster_probes(
        sets, probes, CLUSTER_RADIUS * threshold
    ):
        # Jaccard distance obeys the triangle inequality, so the relaxed threshold finds the whole cluster's matches.
        candidates = index.candidates(
            sets[leader], threshold - radius - _ROUNDING_MARGIN
        )
        leader_overlaps = index.overlaps(sets[leader], candidates)
        for probe in (leader, *followers):
            overlaps = leader_overlaps
            if probe != leader:
                added = np.setdiff1d(sets[probe], sets[leader], assume_unique=True)
                removed = np.setdiff1d(sets[leader], sets[probe], assume_unique=True)
                overlaps = (
                    leader_overlaps
                    + index.holdings(added, candidates)
                    - index.holdings(removed, candidates)
                )
            unions = len(sets[probe]) + index.sizes[candidates] - overlaps
            yield probe, candidates[
                (threshold.denominator * overlaps >= threshold.numerator * unions)
                & (candidates != probe)
            ]


def _encode_by_frequency(sets: Sequence[np.ndarray]) -> tuple[list[np.ndarray], int]:
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    ranks = np.empty(len(counts), np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    ends = np.cumsum([len(tokens) for tokens in sets])
    return [np.sort(tokens) for tokens in np.split(ranks[codes], ends[:-1])], len(
        counts
    )


def _cluster_probes(
    sets: Sequence[np.ndarray], probes: Sequence[int], max_radius: float
) -> Iterator[tuple[list[int], float]]:
    """Yield clusters of probes within ``max_radius`` of their first member, with each cluster's actual radius.

    Similar sets tend to share their most frequent tokens, so sorting by those tokens makes them adjacent.
    """
    cluster, radius = [], 0.0
    for probe in sorted(probes, key=lambda probe: sets[probe][:-5:-1].tolist()):
        distance = _jaccard_distance(sets[cluster[0]], sets[probe]) if cluster else 0.0
        if distance > max_radius:
            yield cluster, radius
            cluster, radius, distance = [], 0.0, 0.0
        cluster.append(probe)
        radius = max(radius, distance)
    if cluster:
        yield cluster, radius


def _jaccard_distance(left: np.ndarray, right: np.ndarray) -> float:
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    return 1 - overlap / (len(left) + len(right) - overlap)
