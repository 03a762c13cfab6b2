"""Content-defined text segmentation, where identical windows always fall in segments with the same anchor.

A window's anchor is the minimum hash of its ``num_kgrams`` substrings of ``window - num_kgrams + 1`` bytes (winnowing;
Schleimer, Wilkerson and Aiken 2003). It depends only on the window's bytes and stays constant for about
``num_kgrams / 2`` consecutive windows. Each such run of windows is a segment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import HASH_MULTIPLIER, sizes_to_offsets, to_raw_bytes

# One in ANCHORS_PER_CHUNK anchors is a candidate chunk boundary. Chunks are capped at about CHUNK_WINDOWS windows.
ANCHORS_PER_CHUNK = 16
CHUNK_WINDOWS = 1024

_BLOCK_WINDOWS = 2**15
_POSITION_MASK = np.uint64(2**20 - 1)


class Segments(NamedTuple):
    """Segment ``i`` covers ``counts[i]`` windows, starting at byte offset ``starts[i]`` of text ``owners[i]``."""

    owners: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray


def split_into_segments(texts: pa.Array, window: int, num_kgrams: int) -> Segments:
    """Split texts into segments of at most ``num_kgrams`` windows, covering every window exactly once."""
    data, offsets = to_raw_bytes(texts)
    boundaries = np.sort(np.concatenate([offsets, offsets - window + 1]))
    blocks = [np.zeros((3, 0), np.int64)]
    for block_start in range(0, len(data) - window + 1, _BLOCK_WINDOWS):
        hashes = _rolling_hashes(
            data[block_start : block_start + _BLOCK_WINDOWS + window - 1],
            window - num_kgrams + 1,
        )
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for shift in _doubling_shifts(num_kgrams):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        is_start = np.append(True, minimizers[1:] != minimizers[:-1])
        is_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [block_start, block_start + len(minimizers)]
                    )
                )
            ]
            - block_start
        ] = True
        starts = np.flatnonzero(is_start)
        anchors = hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)
        blocks.append(
            np.stack(
                [starts + block_start, np.diff(starts, append=len(minimizers)), anchors]
            )
        )
    starts, counts, anchors = np.hstack(blocks)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + window <= offsets[text_indices + 1]
    return Segments(
        text_indices[in_bounds],
        (starts - offsets[text_indices])[in_bounds],
        counts[in_bounds],
        anchors[in_bounds],
    )


def split_into_chunks(texts: pa.Array, window: int, num_kgrams: int) -> Segments:
    """Merge segments into chunks of a few hundred windows, each keyed by its minimum anchor.

    Boundaries are content-defined, so duplicate passages mostly produce the same chunks regardless of their offset.
    """
    text_indices, starts, counts, anchors = split_into_segments(
        texts, window, num_kgrams
    )
    window_offsets = sizes_to_offsets(counts)
    candidates = np.flatnonzero((anchors >> 32) % ANCHORS_PER_CHUNK == 0)
    is_boundary = starts == 0
    is_boundary[
        candidates[np.diff(window_offsets[candidates], prepend=0) >= window]
    ] = True
    subchunk_ids = (
        window_offsets[:-1] - np.maximum.accumulate(window_offsets[:-1] * is_boundary)
    ) // CHUNK_WINDOWS
    boundaries = np.flatnonzero(is_boundary | (np.diff(subchunk_ids, prepend=0) != 0))
    sizes = np.diff(window_offsets[boundaries], append=window_offsets[-1])
    return Segments(
        text_indices[boundaries],
        starts[boundaries],
        sizes,
        np.minimum.reduceat(anchors, boundaries),
    )


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    hashes = data * np.uint64(HASH_MULTIPLIER)
    for level, shift in enumerate(_doubling_shifts(width)):
        hashes = (
            hashes[:-shift] * np.uint64(pow(HASH_MULTIPLIER, 2**level, 2**64))
            + hashes[shift:]
        )
    return hashes


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a span from one element to ``width`` elements by repeatedly combining two spans."""
    span = 1
    while span < width:
        shift = min(span, width - span)
        yield shift
        span += shift
