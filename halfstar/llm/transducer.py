"""A memory-mappable minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel 2001).

Ids are emitted on the earliest arc where all words below it agree on them. States with identical arcs are then merged,
so words share suffixes as well as prefixes. The file holds an arc count and four arrays of 32-bit integers, which are
searched in place: all workers on a machine share one copy, and no deserialisation is needed.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import sizes_to_offsets, ranges, to_raw_bytes

# An arc's label is a byte or the end-of-word marker. The marker leads to the only accepting state.
_END_LABEL = 256
_N_LABELS = 257
_ACCEPT_STATE = 0
_UINT32 = np.dtype("<u4")

_Arc = tuple[int, tuple[int, ...], int]


def compile_transducer(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialise the minimal transducer that accepts exactly the words in ``lexicon`` and emits their ids."""
    words = sorted((*word, _END_LABEL) for word in lexicon)
    outputs = [tuple(lexicon[bytes(word[:-1])]) for word in words]
    common_prefix_lengths = [len(commonprefix(pair)) for pair in pairwise(outputs)]
    states: dict[tuple[_Arc, ...], int] = {(): _ACCEPT_STATE}

    def build_state(word_indices: Sequence[int], n_read: int, n_emitted: int) -> int:
        arcs = []
        for label, group in groupby(word_indices, lambda i: words[i][n_read]):
            child_indices = list(group)
            n_common = min(
                common_prefix_lengths[child_indices[0] : child_indices[-1]],
                default=len(outputs[child_indices[0]]),
            )
            target = (
                _ACCEPT_STATE
                if label == _END_LABEL
                else build_state(child_indices, n_read + 1, n_common)
            )
            arcs.append((label, outputs[child_indices[0]][n_emitted:n_common], target))
        return states.setdefault(tuple(arcs), len(states))

    start_state = build_state(range(len(words)), 0, 0)
    keys = [
        state * _N_LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    arc_outputs, targets = (
        [arc[field] for arcs in states for arc in arcs] for field in (1, 2)
    )
    sections = [
        [start_state, len(keys)],
        keys,
        targets,
        sizes_to_offsets(list(map(len, arc_outputs))).tolist(),
        *arc_outputs,
    ]
    return np.fromiter(chain.from_iterable(sections), _UINT32).tobytes()


class Transducer:
    """A compiled transducer, memory-mapped from a file."""

    def __init__(self, path: str) -> None:
        buffer = np.asarray(np.memmap(path, _UINT32, "r"))
        self._start, n_arcs = buffer[:2].tolist()
        self._keys, self._targets, self._output_bounds, self._outputs = np.split(
            buffer[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
        )

    @property
    def n_states(self) -> int:
        """The number of states. States are numbered in post-order, so the start state has the highest id."""
        return self._start + 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of the accepted words and their token ids. All words advance together, one byte per step."""
        data, offsets = to_raw_bytes(words)
        labels = np.insert(data.astype(_UINT32), offsets[1:], _END_LABEL)
        offsets = offsets + np.arange(len(offsets))
        visited_arcs = np.full(len(labels), -1, np.int32)
        positions = offsets[:-1]
        states = np.full(len(words), self._start, _UINT32)
        while len(positions) and len(self._keys):
            lookup_keys = states * _N_LABELS + labels[positions]
            arcs = np.searchsorted(self._keys, lookup_keys)
            has_arc = self._keys.take(arcs, mode="clip") == lookup_keys
            positions = positions[has_arc]
            arcs = arcs[has_arc]
            visited_arcs[positions], states = arcs, self._targets[arcs]
            positions = positions[states != _ACCEPT_STATE] + 1
            states = states[states != _ACCEPT_STATE]
        is_accepted = visited_arcs[offsets[1:] - 1] >= 0
        path = visited_arcs[np.repeat(is_accepted, np.diff(offsets))]
        starts = self._output_bounds[path].astype(np.int64)
        sizes = self._output_bounds[path + 1] - starts
        word_offsets = sizes_to_offsets(sizes)[
            sizes_to_offsets(np.diff(offsets)[is_accepted])
        ]
        token_ids = self._outputs[ranges(starts[sizes > 0], sizes[sizes > 0])]
        return is_accepted, pa.ListArray.from_arrays(
            word_offsets, token_ids.astype(np.int32)
        )
