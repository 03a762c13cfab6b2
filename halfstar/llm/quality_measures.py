"""Text metrics used by the quality rules: repetition, and tokeniser fertility under public vocabularies."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from halfstar.llm.arrays import (
    TokenisedTexts,
    sizes_to_offsets,
    offsets_to_parent_indices,
    ranges,
    to_raw_bytes,
    find_run_offsets,
    split_words,
    segment_sums,
    hash_windows,
)
from halfstar.llm.steps import Columns
from halfstar.llm.vocabularies import Encoder

SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 5
ENTROPY_WINDOW_TOKENS = 32
# Unicode scripts to detect. A text with no letters from any of these is assigned the script "Other".
SCRIPTS = "Latin Cyrillic Greek Arabic Hebrew Devanagari Thai Hangul Hiragana Katakana Han".split()

COUNT_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string"
FERTILITY_METRICS = ("chars_per_token", "fallback_share", "entropy", "entropy_gap")

_SCRIPT_LETTER_PATTERN = "|".join(rf"(\p{{Script={script}}})" for script in SCRIPTS)


class MetricCalculator:
    """Compute quality metrics, loading each vocabulary's encoder once per task.

    For each vocabulary ``v``, every word is encoded separately, as if preceded by a space:

    ``v_chars_per_token``  Code points per token.
    ``v_fallback_share``   The fraction of tokens that are raw non-ASCII bytes.
    ``v_entropy``          The entropy of the text's tokens, in bits.
    ``v_entropy_gap``      Maximum possible entropy minus actual entropy, averaged over windows of
                           ``ENTROPY_WINDOW_TOKENS`` tokens. Unlike entropy, this does not grow with text length.

    All four are zero for a text without words.
    """

    def __init__(self, encoder_factories: Mapping[str, Callable[[], Encoder]]) -> None:
        self._encoders = {
            name: factory() for name, factory in encoder_factories.items()
        }

    def measure(self, texts: pa.Array) -> Columns:
        """Compute the ``COUNT_SCHEMA`` columns and the fertility metrics for a batch of texts."""
        words = split_words(texts)
        data, offsets = to_raw_bytes(words.vocabulary)
        word_chars = segment_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.bounds
        )
        columns = {
            "n_words": np.diff(words.bounds),
            "word_chars": word_chars,
            "n_symbols": segment_sums(
                segment_sums(np.isin(data, list(SYMBOLS)), offsets)[words.ids],
                words.bounds,
            ),
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": _count_repeated_words(words),
            "script": _detect_dominant_scripts(words),
        }
        for name, encoder in self._encoders.items():
            values = _compute_fertility(words, word_chars, encoder)
            columns |= {
                f"{name}_{metric}": value
                for metric, value in zip(FERTILITY_METRICS, values)
            }
        return columns


def _compute_fertility(
    words: TokenisedTexts, word_chars: np.ndarray, encoder: Encoder
) -> tuple[np.ndarray, ...]:
    tokens, word_offsets = encoder.encode_words(words.vocabulary, words.ids)
    offsets = word_offsets[words.bounds]
    n_tokens = np.diff(offsets).clip(1)
    entropy_gaps = _compute_entropy_gaps(tokens, offsets)
    tokens = tokens.copy()
    for text_tokens in np.split(tokens, offsets[1:-1]):
        text_tokens.sort()
    is_run_start = np.ones(len(tokens) + 1, bool)
    is_run_start[1:-1] = tokens[1:] != tokens[:-1]
    is_run_start[offsets] = True
    run_offsets = np.flatnonzero(is_run_start)
    counts = np.diff(run_offsets)
    text_run_offsets = np.searchsorted(run_offsets, offsets)
    n_fallback = segment_sums(
        counts * np.isin(tokens[run_offsets[:-1]], encoder.fallback_ids),
        text_run_offsets,
    )
    entropy = (
        np.log2(n_tokens)
        - segment_sums(counts * np.log2(counts), text_run_offsets) / n_tokens
    )
    return word_chars / n_tokens, n_fallback / n_tokens, entropy, entropy_gaps


def _compute_entropy_gaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's mean entropy gap over tumbling windows of tokens.

    The last window is aligned to the end of the text, so it may overlap the previous one. A text shorter than the
    window size is treated as a single shorter window.
    """
    n_windows = -(-np.diff(offsets) // ENTROPY_WINDOW_TOKENS)
    text_indices = offsets_to_parent_indices(sizes_to_offsets(n_windows))
    widths = np.minimum(np.diff(offsets), ENTROPY_WINDOW_TOKENS)
    starts = np.minimum(
        offsets[text_indices] + ENTROPY_WINDOW_TOKENS * ranges(0, n_windows),
        (offsets[1:] - widths)[text_indices],
    )
    padded = np.append(tokens, np.zeros(ENTROPY_WINDOW_TOKENS, tokens.dtype))
    windows = np.lib.stride_tricks.sliding_window_view(padded, ENTROPY_WINDOW_TOKENS)[
        starts
    ]
    short_indices = np.flatnonzero(widths[text_indices] < ENTROPY_WINDOW_TOKENS)
    positions = np.arange(ENTROPY_WINDOW_TOKENS, dtype=tokens.dtype)
    windows[short_indices] = np.where(
        positions < widths[text_indices[short_indices], None],
        windows[short_indices],
        ~positions,
    )
    windows.sort(axis=1)
    is_repeat = np.zeros(windows.shape, bool)
    is_repeat[:, 1:] = windows[:, 1:] == windows[:, :-1]
    repeat_indices = np.flatnonzero(is_repeat)
    run_offsets = find_run_offsets(repeat_indices - np.arange(len(repeat_indices)))
    counts = np.diff(run_offsets) + 1
    total_gap_bits = np.bincount(
        text_indices[repeat_indices[run_offsets[:-1]] // ENTROPY_WINDOW_TOKENS],
        counts * np.log2(counts),
        len(widths),
    )
    return total_gap_bits / (n_windows * widths).clip(1)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    keys = np.sort(
        (
            offsets_to_parent_indices(line_lists.offsets.to_numpy()) << 32
            | lines.dictionary_encode().indices.to_numpy()
        )[has_word]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: TokenisedTexts) -> np.ndarray:
    """Count the words in each text covered by an n-gram of ``REPEAT_NGRAM_SIZE`` words that repeats in that text."""
    hashes = hash_windows(words.ids.astype(np.uint64), REPEAT_NGRAM_SIZE)
    counts = np.zeros(len(words.bounds) - 1, np.int64)
    for text_index, text_hashes in enumerate(np.split(hashes, words.bounds[1:-1])):
        ngrams = text_hashes[: 1 - REPEAT_NGRAM_SIZE]
        sorted_ngrams = np.sort(ngrams)
        if len(repeated := sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]):
            starts = np.flatnonzero(
                repeated.take(np.searchsorted(repeated, ngrams), mode="clip") == ngrams
            )
            counts[text_index] = (
                REPEAT_NGRAM_SIZE + np.minimum(np.diff(starts), REPEAT_NGRAM_SIZE).sum()
            )
    return counts


def _detect_dominant_scripts(words: TokenisedTexts) -> np.ndarray:
    """Return each text's most common script, classifying words by first letter. Ties are broken by ``SCRIPTS`` order."""
    script_ids = np.ones(len(words.vocabulary), np.int64)
    is_latin = pc.match_substring_regex(words.vocabulary, r"^\p{Latin}").to_numpy(
        zero_copy_only=False
    )
    matches = map(
        regex.compile(_SCRIPT_LETTER_PATTERN).search,
        words.vocabulary.filter(~is_latin).to_pylist(),
    )
    script_ids[~is_latin] = [match.lastindex if match else 0 for match in matches]
    script_names = np.array(["Other", *SCRIPTS])
    flat_indices = (
        offsets_to_parent_indices(words.bounds) * len(script_names)
        + script_ids[words.ids]
    )
    counts = np.bincount(
        flat_indices, minlength=(len(words.bounds) - 1) * len(script_names)
    ).reshape(-1, len(script_names))
    counts[:, 0] = 0
    return script_names[counts.argmax(axis=1)]
