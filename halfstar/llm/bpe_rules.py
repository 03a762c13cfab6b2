"""Vectorised BPE rules for vocabularies with an end-of-word suffix (Sennrich, Haddow and Birch 2016)."""

import heapq
import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from halfstar.llm.arrays import from_raw_bytes, to_raw_bytes

# Supported vocabularies must use these normalisers and this pre-tokenisation pattern.
NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Longer words are merged one at a time, since the matrix algorithm is quadratic in word length.
MATRIX_BYTES = 48

# Fast path: under these rules, Latin-1 letters and printable ASCII other than the apostrophe can be split bytewise.
_SIMPLE_CHUNK_PATTERN = "^[!-&(-~À-ÖØ-öø-ÿ]*$"
_OTHER, _LETTER, _DIGIT = range(3)
_ASCII_CHAR_CLASSES = [
    _LETTER if char.isalpha() else _DIGIT if char.isdigit() else _OTHER
    for char in map(chr, range(128))
]
_BYTE_CHAR_CLASSES = np.array(_ASCII_CHAR_CLASSES + [_LETTER] * 128, np.uint8)


def byte_alphabet() -> list[str]:
    """Return the byte-to-character table. Visible bytes map to themselves, the rest to code points from U+0100 up."""
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


@dataclass(frozen=True)
class BpeRules:
    """Array representation of a tokenizer file.

    ``byte_ids`` holds each byte's token id within a word and at the end of a word. ``pairs`` holds the sorted keys of
    the mergeable pairs, ``ranks`` their merge ranks, and ``products`` the merged token id for each rank.
    """

    tokens: pa.Array
    surfaces: pa.Array
    specials: dict[bytes, int]
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    products: np.ndarray
    normaliser: tokenizers.normalizers.Normalizer
    splitter: tokenizers.pre_tokenizers.PreTokenizer

    @classmethod
    def parse(cls, content: bytes) -> "BpeRules":
        """Parse a Tokenizers JSON file. Raises ``ValueError`` if the vocabulary type is unsupported."""
        spec = json.loads(content)
        model, alphabet = spec["model"], byte_alphabet()
        if not _is_supported(spec):
            raise ValueError(
                "Expected a lower-casing, byte-level BPE vocabulary with word ends"
            )
        specials = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ids = model["vocab"] | specials
        suffix = model["end_of_word_suffix"]
        tokens = sorted(ids, key=ids.get)
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        pairs = np.array(
            [ids[left] * len(tokens) + ids[right] for left, right in merges]
        )
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        surface_forms = (
            (
                f"{token} "
                if token in specials
                else re.sub(f"{re.escape(suffix)}$", " ", token)
            )
            for token in tokens
        )
        tokenizer = tokenizers.Tokenizer.from_str(
            json.dumps(spec | {"model": model | {"vocab": {}, "merges": []}})
        )
        return cls(
            tokens=pa.array(tokens),
            surfaces=pa.array(
                [
                    token.translate(char_to_byte).encode("latin-1")
                    for token in surface_forms
                ]
            ),
            specials={token.encode(): token_id for token, token_id in specials.items()},
            byte_ids=np.array(
                [[ids[char + end] for char in alphabet] for end in ("", suffix)],
                np.int32,
            ),
            pairs=np.sort(pairs),
            ranks=np.argsort(pairs).astype(np.int32),
            products=np.array([ids[left + right] for left, right in merges], np.int32),
            normaliser=tokenizer.normalizer,
            splitter=tokenizer.pre_tokenizer[0],
        )

    def words_of(self, chunks: pa.Array) -> pa.Array:
        """Pre-tokenise each ASCII-whitespace-delimited chunk into normalised UTF-8 words. A special token is one word."""
        is_simple = pc.match_substring_regex(chunks, _SIMPLE_CHUNK_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for special in self.specials:
            is_simple &= ~pc.match_substring(chunks, special.decode()).to_numpy(
                zero_copy_only=False
            )
        fallback_words = [
            self._cut_any(chunk)
            for chunk in chunks.filter(~is_simple).cast(pa.binary()).to_pylist()
        ]
        simple_words = _split_simple_chunks(chunks.filter(is_simple))
        return merge_by_mask(
            is_simple, simple_words, pa.array(fallback_words, simple_words.type)
        )

    def merge(self, words: pa.Array) -> pa.Array:
        """Encode each word's bytes as token ids, merging the leftmost lowest-rank pair until no merge applies."""
        data, offsets = to_raw_bytes(words)
        symbols = self.byte_ids[0, data]
        lengths = np.diff(offsets)
        symbols[offsets[1:] - 1] = self.byte_ids[1, data[offsets[1:] - 1]]
        is_special = pc.is_in(words, pa.array(self.specials, words.type)).to_numpy(
            zero_copy_only=False
        )
        is_short = (lengths <= MATRIX_BYTES) & ~is_special
        fallback_ids = [
            (
                [self.specials[words[row].as_py()]]
                if is_special[row]
                else self._merge_long(symbols[offsets[row] : offsets[row + 1]])
            )
            for row in np.flatnonzero(~is_short)
        ]
        short_ids = self._merge_short(
            symbols, offsets[:-1][is_short], lengths[is_short]
        )
        return merge_by_mask(
            is_short, short_ids, pa.array(fallback_ids, short_ids.type)
        )

    def _cut_any(self, chunk: bytes) -> list[bytes]:
        """Pre-tokenise a chunk with the Tokenizers library, since its Unicode version differs from Python's."""
        special_pattern = b"|".join(
            map(re.escape, sorted(self.specials, key=len, reverse=True))
        )
        words = []
        for part in (
            re.split(b"(%b)" % special_pattern, chunk) if special_pattern else [chunk]
        ):
            if part in self.specials:
                words.append(part)
            else:
                pre_tokens = self.splitter.pre_tokenize_str(
                    self.normaliser.normalize_str(part.decode())
                )
                words += [word.encode() for word, _ in pre_tokens]
        return words

    def _rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each pair, or ``len(self.pairs)`` if the pair has no merge rule."""
        pair_keys = left * np.int64(len(self.tokens)) + right
        indices = np.minimum(
            np.searchsorted(self.pairs, pair_keys), len(self.pairs) - 1
        )
        return np.where(
            self.pairs[indices] == pair_keys, self.ranks[indices], len(self.pairs)
        )

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        """Merge words of equal length as a matrix. After each merge, a word joins the batch one symbol shorter."""
        max_length = lengths.max(initial=1)
        word_indices, matrix, ranks = np.zeros(0, np.int64), *np.zeros(
            (2, 0, max_length), np.int32
        )
        done_indices, done_ids = [], []
        for width in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_symbols = symbols[starts[new_indices, None] + np.arange(width)]
            new_ranks = np.full(new_symbols.shape, len(self.pairs), np.int32)
            new_ranks[:, :-1] = self._rank(new_symbols[:, :-1], new_symbols[:, 1:])
            word_indices, matrix, ranks = map(
                np.concatenate,
                [
                    (word_indices, new_indices),
                    (matrix, new_symbols),
                    (ranks, new_ranks),
                ],
            )
            merge_pos = ranks.argmin(axis=1)
            is_done = ranks[np.arange(len(word_indices)), merge_pos] == len(self.pairs)
            done_indices.append(word_indices[is_done])
            done_ids.append(
                pa.ListArray.from_arrays(
                    width * np.arange(is_done.sum() + 1), matrix[is_done].ravel()
                )
            )
            keep_mask = (np.arange(width) != merge_pos[:, None] + 1) & ~is_done[:, None]
            word_indices, merge_pos = word_indices[~is_done], merge_pos[~is_done]
            matrix, ranks = (
                values[keep_mask].reshape(len(word_indices), width - 1)
                for values in (matrix, ranks)
            )
            rows = np.arange(len(word_indices))
            matrix[rows, merge_pos], ranks[rows, merge_pos] = self.products[
                ranks[rows, merge_pos]
            ], len(self.pairs)
            for left in (merge_pos - 1, merge_pos):
                in_bounds = (left >= 0) & (left < width - 2)
                valid_rows = rows[in_bounds]
                left = left[in_bounds]
                ranks[valid_rows, left] = self._rank(
                    matrix[valid_rows, left], matrix[valid_rows, left + 1]
                )
        return pa.concat_arrays(done_ids).take(np.argsort(np.concatenate(done_indices)))

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        """Merge one word using a linked list and a min-heap of pairs, skipping stale entries whose rank has changed."""
        ranks = [*self._rank(symbols[:-1], symbols[1:]).tolist(), len(self.pairs)]
        ids, end = symbols.tolist(), len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted(zip(ranks, range(end)))
        while heap[0][0] < len(self.pairs):
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            ids[pos], ids[right], ranks[pos], ranks[right] = (
                int(self.products[rank]),
                None,
                None,
                None,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    ranks[left] = int(self._rank(ids[left], ids[next_pos[left]]))
                    heapq.heappush(heap, (ranks[left], left))
        return [token_id for token_id in ids if token_id is not None]


def merge_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Recombine two arrays that were split by ``mask``, restoring the original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def _split_simple_chunks(chunks: pa.Array) -> pa.Array:
    """Lowercase chunks and split them into runs of letters, single digits and runs of other characters."""
    data, offsets = to_raw_bytes(pc.utf8_lower(chunks))
    char_classes = _BYTE_CHAR_CLASSES[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (char_classes[1:] != char_classes[:-1]) | (
        char_classes[1:] == _DIGIT
    )
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, offsets), from_raw_bytes(data, word_offsets)
    )


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    split_step = {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    byte_level_step = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": False,
    }
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        (spec["normalizer"] or {}).get("normalizers") == NORMALISERS
        and len(steps) == 2
        and all(
            step.items() >= expected.items()
            for step, expected in zip(steps, (split_step, byte_level_step))
        )
        and bool(model.get("end_of_word_suffix"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )
