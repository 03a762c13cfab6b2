"""NumPy and Arrow helpers for processing texts, words and ragged arrays within a task, one slice at a time."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2**21
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class TokenisedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in order. Hashes are stable across tasks."""
        return hash_strings(self.vocabulary)[self.ids]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    hashes = map(
        xxhash.xxh3_64_intdigest,
        strings.cast(pa.binary()).to_numpy(zero_copy_only=False),
    )
    return np.fromiter(hashes, np.uint64, len(strings))


def split_words(texts: pa.Array) -> TokenisedTexts:
    """Split texts into words on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    return TokenisedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values at each position. Windows that run past the end are zero-padded."""
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    window_hashes = np.zeros(len(hashes), np.uint64)
    for shift in range(width):
        window_hashes += padded[shift : shift + len(hashes)]
        window_hashes *= np.uint64(HASH_MULTIPLIER)
        window_hashes ^= window_hashes >> np.uint64(32)
    return window_hashes


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``. For bytes, this is the inverse of ``to_raw_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of a numeric list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a text column into contiguous slices that exceed ``max_bytes`` by at most one text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def slice_by_size(sizes: np.ndarray, max_size: int) -> list[slice]:
    """Split items into contiguous slices whose total size exceeds ``max_size`` by at most one item."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            find_run_offsets(sizes_to_offsets(sizes)[:-1] // max_size).tolist()
        )
    ]


def find_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets (an exclusive prefix sum), followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment using a 64-bit accumulator. Empty segments sum to zero."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by ``key`` so that no group spans two batches. Group sizes must be bounded."""
    remainder = None
    for batch in filter(len, batches):
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_group_start = find_run_offsets(rows[key].to_numpy())[-2]
        if last_group_start:
            yield rows.slice(0, last_group_start)
        remainder = rows.slice(last_group_start)
    if remainder is not None:
        yield remainder
