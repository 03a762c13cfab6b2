"""A run-length compressed Burrows-Wheeler transform (BWT) index with sampled run ends (Gagie, Navarro and Prezza 2018).

Matching statistics are computed in two passes, following Bannai, Gagie and I 2020. The first finds a match pointer
for every position by LF mapping. The second finds the match lengths, comparing text only at pointer discontinuities.
"""

import numpy as np

from halfstar.llm.arrays import (
    sizes_to_offsets,
    from_raw_bytes,
    ranges,
    find_run_offsets,
)

# A sort key packs two ranks and a position into 64 bits.
_RANK_BITS = 21
MAX_SYMBOLS = 2**_RANK_BITS - 512

_TERMINATOR = 0
# From this depth on, ties are mostly repeats that are already in order, which a merge sort handles in one pass.
_NEARLY_SORTED_DEPTH = 8
_SYMBOLS_PER_STEP = 2**14


class RunLengthIndex:
    """An index over a collection of byte strings that stores the text and four integers per BWT run.

    Positions refer to the concatenated strings, each followed by a terminator. Matches never cross a terminator.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self._text = np.insert(data.astype(np.uint16) + 1, offsets[1:], _TERMINATOR)
        if len(self._text) > MAX_SYMBOLS:
            raise ValueError(f"An index holds at most {MAX_SYMBOLS} symbols")
        self.starts = offsets[:-1] + np.arange(len(offsets) - 1)
        self._ends = self.starts + np.diff(offsets)
        suffix_array = _build_suffix_array(self._text, self.starts)
        self._sorted_ends = suffix_array[: len(self._ends)].copy()
        bwt = self._text[suffix_array - 1]
        run_offsets = find_run_offsets(bwt)
        self._run_starts = run_offsets[:-1]
        by_symbol = np.argsort(bwt[self._run_starts], kind="stable")
        # LF mapping shifts all rows of a run by the same amount, to just after the previous run in symbol order.
        self._shifts = np.empty(self.n_runs, np.int64)
        self._shifts[by_symbol] = (
            sizes_to_offsets(np.diff(run_offsets)[by_symbol])[:-1]
            - self._run_starts[by_symbol]
        )
        self._run_before = np.empty(self.n_runs, np.int64)
        self._run_before[by_symbol] = np.roll(by_symbol, 1)
        self._end_samples = suffix_array[run_offsets[1:] - 1]
        # Terminators are not ordered by the text that follows them, so their runs point to the last terminator row.
        self._end_samples[bwt[self._run_starts] == _TERMINATOR] = (
            self._sorted_ends[-1:] + 1
        )

    @property
    def n_runs(self) -> int:
        """The number of BWT runs. More repetitive input produces fewer runs."""
        return len(self._run_starts)

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each position's longest match among the suffixes that sort before it."""
        pointers = self._stream_pointers()
        is_jump = np.append(pointers[:-1] + 1 != pointers[1:], True) | (
            self._text != self._text[pointers]
        )
        is_jump[self._ends] = True
        jumps = np.flatnonzero(is_jump)
        match_ends = jumps + self._common_lengths(jumps, pointers[jumps])
        return pointers, np.repeat(match_ends, np.diff(jumps, prepend=-1)) - np.arange(
            len(pointers)
        )

    def seen_before(self, length: int) -> np.ndarray:
        """Return a mask of the positions whose next ``length`` bytes also occur at an earlier position."""
        pointers, lengths = self.matching_statistics()
        positions = np.arange(len(pointers))
        # Matches of at least this length chain all occurrences of a substring. Find each root by pointer jumping.
        roots = np.where(lengths >= length, pointers, positions)
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        earliest = positions.copy()
        is_before_root = positions < roots
        np.minimum.at(earliest, roots[is_before_root], positions[is_before_root])
        return earliest[roots] < positions

    def _stream_pointers(self) -> np.ndarray:
        """Return, for each position, the start of the preceding suffix in sort order.

        All strings are traversed backwards together, each from its terminator's row. Within a run, the match with the
        preceding row extends by one byte. At the start of a run that match ends, and the best match resumes from the
        sampled end of the previous run of the same symbol.
        """
        pointers = np.empty(len(self._text), np.int64)
        row_to_run = np.repeat(
            np.arange(self.n_runs, dtype=np.int32),
            np.diff(self._run_starts, append=len(pointers)),
        )
        restarts = self._end_samples[self._run_before]
        ends = self._sorted_ends
        lengths = ends - self.starts[np.searchsorted(self._ends, ends)]
        pointers[ends] = np.roll(ends, 1)
        # Sort by descending length so the strings still being traversed always form a prefix of the array.
        rows = np.argsort(-lengths)
        positions = ends[rows]
        predecessors = pointers[ends[rows]]
        for n_active in (len(rows) - np.cumsum(np.bincount(lengths))[:-1]).tolist():
            rows = rows[:n_active]
            positions = positions[:n_active] - 1
            runs = row_to_run[rows].astype(np.int64)
            predecessors = (
                np.where(
                    rows == self._run_starts[runs],
                    restarts[runs],
                    predecessors[:n_active],
                )
                - 1
            )
            pointers[positions] = predecessors
            rows += self._shifts[runs]
        return pointers

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length for each pair of positions.

        Each step compares more symbols per pair as the number of pairs that still match shrinks.
        """
        lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        depth = 0
        while len(active) > _SYMBOLS_PER_STEP // 8:
            symbols = self._text[left]
            matched = np.flatnonzero(
                (symbols == self._text[right]) & (symbols != _TERMINATOR)
            )
            active, left, right, depth = (
                active[matched],
                left[matched] + 1,
                right[matched] + 1,
                depth + 1,
            )
            lengths[active] = depth
        while len(active):
            width = _SYMBOLS_PER_STEP // len(active)
            left_chunk, right_chunk = (
                self._text.take(pos[:, None] + np.arange(width), mode="clip")
                for pos in (left, right)
            )
            is_stop = (left_chunk != right_chunk) | (left_chunk == _TERMINATOR)
            matched = ~is_stop.any(axis=1)
            lengths[active] += np.where(matched, width, is_stop.argmax(axis=1))
            active, left, right = (
                active[matched],
                left[matched] + width,
                right[matched] + width,
            )
        return lengths


def _build_suffix_array(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Build the suffix array of all strings. A string's terminator sorts right after those of its earlier duplicates.

    Duplicate strings would stay tied until their last byte, so each distinct string is sorted once and its duplicates
    fill the following rows.
    """
    offsets = np.append(starts, len(text))
    codes = from_raw_bytes(text, offsets).dictionary_encode().indices.to_numpy()
    by_code = np.argsort(codes, kind="stable")
    n_copies = np.bincount(codes)
    first_copies = sizes_to_offsets(n_copies)[:-1]
    sizes = np.diff(offsets)[by_code[first_copies]]
    copy_starts = starts[by_code]
    distinct_offsets = sizes_to_offsets(sizes)
    suffixes = _sort_suffixes(
        text[ranges(copy_starts[first_copies], sizes)], distinct_offsets[1:] - 1
    )
    string_ids = np.repeat(np.arange(len(sizes)), sizes)[suffixes]
    counts = n_copies[string_ids]
    return copy_starts[ranges(first_copies[string_ids], counts)] + np.repeat(
        suffixes - distinct_offsets[string_ids], counts
    )


def _sort_suffixes(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied groups. Terminators are ordered by position."""
    ranks = text.astype(np.int32) + len(ends)
    ranks[ends] = np.arange(len(ends))
    suffix_array = np.empty(len(text), np.int64)
    rows = tied = np.arange(len(text))
    tied_ranks, depth = ranks.astype(np.int64), 1
    while len(tied):
        keys = tied_ranks << _RANK_BITS
        keys |= ranks[min(depth, len(text) - 1) :].take(tied, mode="clip")
        keys <<= _RANK_BITS
        keys |= tied
        keys.sort(kind="stable" if depth >= _NEARLY_SORTED_DEPTH else None)
        tied = keys & (2**_RANK_BITS - 1)
        keys >>= _RANK_BITS
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        tied_ranks = np.maximum.accumulate(rows * is_boundary[:-1])
        ranks[tied] = tied_ranks.astype(np.int32)
        remaining = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows = rows[remaining]
        tied = tied[remaining]
        tied_ranks = tied_ranks[remaining]
        depth *= 2
    suffix_array[ranks] = np.arange(len(text))
    return suffix_array
