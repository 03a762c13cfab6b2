"""Word shingling and the similarity settings for near-duplicate detection."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import (
    sizes_to_offsets,
    find_run_offsets,
    split_words,
    hash_windows,
)

# The top bits of a shingle's 64-bit code decrease with its length, so long shingles, which are rare, sort first.
_LENGTH_BITS = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words is a single shingle.
    ``cell_shingles`` and ``cell_sets`` limit memory use and work per task, and do not affect the result.
    """

    width: int = 5
    threshold: Fraction = Fraction(4, 5)
    cell_shingles: int = 2**18
    cell_sets: int = 2**8


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle codes of each text."""
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    offsets = sizes_to_offsets(
        np.append(
            pc.binary_length(words.vocabulary).to_numpy()[words.ids], [0] * (width - 1)
        )
    )
    length_prefix = (
        (2**_LENGTH_BITS - 1 - (offsets[width:] - offsets[:-width]))
        .clip(0)
        .astype(np.uint64)
    )
    codes = length_prefix << np.uint64(64 - _LENGTH_BITS) | hash_windows(
        hashes, width
    ) >> np.uint64(_LENGTH_BITS)
    shingle_sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start >= width:
            sorted_codes = np.sort(codes[start : stop - width + 1])
            shingle_sets.append(sorted_codes[find_run_offsets(sorted_codes)[:-1]])
        else:
            shingle_sets.append(hash_windows(hashes[start:stop], width)[:1])
    return shingle_sets
