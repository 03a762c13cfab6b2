"""Detect and redact personal data (PII) using a conditional random field (CRF) over word shapes.

Every word of every text is labelled. The CRF detects PII that regular expressions cannot reliably match, such as local
phone numbers, obfuscated email addresses, names after a title, ID numbers and credentials. Matches from
``personal_data_rules`` are always reported too, and take precedence where the two overlap.
"""

import re
import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, xxhash64

from halfstar.frames import select_columns
from halfstar.llm.arrays import sizes_to_offsets, to_raw_bytes, split_words
from halfstar.llm.crf import LinearChainCRF, train_crf
from halfstar.llm.personal_data_rules import (
    Span,
    extract_digits,
    has_valid_octets,
    is_card_number,
    find_rule_spans,
)
from halfstar.llm.steps import (
    WORD_PATTERN,
    Columns,
    add_columns,
    annotate,
    unpack_doc_struct,
)
from halfstar.sources import files

# Keywords that indicate nearby PII, grouped by category.
CONTEXT_KEYWORDS = {
    "title": "dear dr frau herr mme mr mrs ms prof sra",
    "name": "name",
    "phone": "call fax mobile phone tel",
    "email": "contact email [at] (at) [dot] (dot)",
    "number": "card iban passport ssn",
    "secret": "api_key bearer passwd password pwd secret token",
}
# AWS access key ID prefixes.
KEY_PREFIXES = ("AKIA", "ASIA")
# Inclusive upper bounds of the word length buckets.
LENGTH_BUCKETS = (1, 3, 7, 12, 19, 20, 31)
MAX_CACHED_SHAPES = 100_000

_EDGE_PUNCTUATION = "\"'.,;:!?<>"
_KEYWORD_TO_CATEGORY = {
    keyword: category
    for category, keywords in CONTEXT_KEYWORDS.items()
    for keyword in keywords.split()
}
_KEYWORD_PATTERN = (
    f"^[{_EDGE_PUNCTUATION}]*(?:(?i:({'|'.join(map(re.escape, _KEYWORD_TO_CATEGORY))}))(?:[{_EDGE_PUNCTUATION}]*$|=)"
    f"|(?:{'|'.join(KEY_PREFIXES)})[A-Z0-9]{{16}}[{_EDGE_PUNCTUATION}]*$)"
)
_NON_ASCII_UPPERCASE = r"[^\P{Lu}A-Z]"
_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"9" * 10 + b"a" * (26 + 128),
)
# Word shapes cannot show whether a value is valid, so CRF predictions must also pass these checks.
_PLAUSIBILITY_CHECKS = {
    "card": is_card_number,
    "email": re.compile(r"@|[\[(]at[\])]", re.IGNORECASE).search,
    "secret": lambda text: len(text) >= 6,
    "ip": lambda text: text.count(":") >= 2
    or text.count(".") == 3
    and has_valid_octets(text),
    "phone": lambda text: 7 <= len(extract_digits(text)) <= 15,
}
_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, by_rule: boolean>>"
)


@dataclass(frozen=True)
class Tagger:
    """A trained CRF tagger. Label ID ``i`` maps to ``labels[i]``: a PII kind and whether the word continues a span."""

    model: LinearChainCRF
    labels: list[tuple[str, bool]]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tagger":
        """Load a tagger written by ``save``. Its predictions are identical to the original's."""
        payload = files.read_json(spark, path)
        weights, transitions = (
            np.array(payload[name], np.float32) for name in ("weights", "transitions")
        )
        model = LinearChainCRF(
            payload["features"], weights, transitions, payload["outside"]
        )
        return cls(
            model,
            [(kind, is_continuation) for kind, is_continuation in payload["labels"]],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the tagger to a new JSON file."""
        arrays = {
            "weights": self.model.weights.tolist(),
            "transitions": self.model.transitions.tolist(),
        }
        files.write_json(
            spark, path, {"labels": self.labels, **vars(self.model), **arrays}
        )


def train_tagger(
    examples: DataFrame, max_examples: int = 5000, max_chars: int = 2000
) -> Tagger:
    """Train a tagger on rows of ``text`` and ``spans`` (``kind, start, end``), e.g. from ``generate_labelled_examples``.

    Training runs on the driver, on up to ``max_examples`` rows sampled by hash. Texts longer than ``max_chars``
    characters are skipped.
    """
    eligible_df = examples.filter(
        (length("text") <= max_chars) & col("text").rlike(WORD_PATTERN)
    )
    rows = (
        eligible_df.select("text", "spans").orderBy(xxhash64("text")).take(max_examples)
    )
    if not rows:
        raise ValueError("There is no labelled text to train on")
    texts = [list(re.finditer(WORD_PATTERN, row.text)) for row in rows]
    tags = [
        _label_word(word, row.spans or [])
        for row, words in zip(rows, texts)
        for word in words
    ]
    labels = sorted({("", False), *tags})
    shapes = _compute_word_shapes(
        pa.array([word[0] for words in texts for word in words])
    ).to_pylist()
    label_ids = np.array([labels.index(tag) for tag in tags])
    offsets = sizes_to_offsets([len(words) for words in texts])
    return Tagger(
        train_crf(
            [_extract_features(shape) for shape in shapes],
            _extract_features(" "),
            label_ids,
            offsets,
        ),
        labels,
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column with ``kind, start, end, by_rule`` for each PII match in the text, sorted by start.

    Offsets are in code points. Rule matches with the same start are ordered email, ip, card, phone. Null or empty
    texts have no spans. Long texts are not truncated and use tens of bytes of memory per word. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. Other columns pass through
    unchanged, including nulls, but an existing ``spans`` column is replaced.
    """
    return add_columns(docs, lambda: _SpanDetector(tagger).scan, _SPANS_SCHEMA, "text")


def redact(tagged_docs: DataFrame) -> DataFrame:
    """Replace each of the ``spans`` in ``text`` with a placeholder such as ``[EMAIL]``. Null texts become empty."""
    nested_df = select_columns(tagged_docs, doc="struct(*)")
    redacted_df = annotate(
        nested_df,
        lambda: _redact_texts,
        "text string",
        "coalesce(doc.text, '')",
        "doc.spans",
    )
    return unpack_doc_struct(redacted_df, text="text").drop("spans")


def _redact_texts(texts: pa.Array, span_lists: pa.Array) -> Columns:
    results = []
    for text, spans in zip(texts.to_pylist(), span_lists.to_pylist()):
        parts, position = [], 0
        for span in spans or ():
            if span["start"] >= position:
                parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
            position = max(position, span["end"])
        results.append("".join([*parts, text[position:]]))
    return {"text": results}


def _label_word(word: re.Match, spans: list) -> tuple[str, bool]:
    overlapping = (
        span for span in spans if span.start < word.end() and word.start() < span.end
    )
    return next(
        ((span.kind, word.start() > span.start) for span in overlapping), ("", False)
    )


def _compute_word_shapes(words: pa.Array) -> pa.Array:
    """Return each word's shape (``A``, ``a`` or ``9`` per letter or digit), a space, and its keyword category if any."""
    data, offsets = to_raw_bytes(
        pc.replace_substring_regex(words, _NON_ASCII_UPPERCASE, "A")
    )
    # Drop UTF-8 continuation bytes so that each non-ASCII character counts once.
    shape_buffer = pa.py_buffer(
        data.tobytes().translate(_SHAPE_TABLE, delete=bytes(range(0x80, 0xC0)))
    )
    offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
    shapes = pa.LargeStringArray.from_buffers(
        len(words), pa.py_buffer(offsets), shape_buffer
    ).cast(pa.string())
    is_keyword = pc.match_substring_regex(words, _KEYWORD_PATTERN)
    matches = (
        re.match(_KEYWORD_PATTERN, word)
        for word in words.filter(is_keyword).to_pylist()
    )
    categories = pa.array(
        [
            _KEYWORD_TO_CATEGORY.get(match[1].lower(), "") if match[1] else "key"
            for match in matches
        ],
        pa.string(),
    )
    return pc.binary_join_element_wise(
        shapes,
        pc.replace_with_mask(pa.repeat("", len(words)), is_keyword, categories),
        " ",
    )


def _extract_features(shape_and_category: str) -> list[str]:
    shape, category = shape_and_category.split(" ")
    if category == "title":
        # Omit shape features: "Dr." looks like any short sentence-final word, so words after those would be tagged as names.
        return ["word", "cue=title"]
    stripped = shape.strip(_EDGE_PUNCTUATION)
    short_shape = re.sub(r"(.)\1+", r"\1", stripped)
    digit_shape = re.sub(r"([^9])\1+", r"\1", stripped)
    alphabet = "".join(sorted(set(stripped)))
    length_bucket = bisect_left(LENGTH_BUCKETS, len(stripped))
    return [
        "word",
        f"outline={short_shape}" if len(short_shape) <= 12 else "long outline",
        (
            f"digits={digit_shape}"
            if len(short_shape) <= 12 and len(digit_shape) <= 24
            else "many digits"
        ),
        f"marks={re.sub('[Aa9]+', 'x', short_shape)}",
        f"alphabet={alphabet}",
        f"alphabet={alphabet} length={length_bucket}",
        f"ending={shape[len(shape.rstrip(_EDGE_PUNCTUATION)) :][-1:]}",
        *([f"cue={category}"] if category else []),
    ]


class _SpanDetector:
    """Per-task PII detector that caches the scores of each distinct word shape."""

    def __init__(self, tagger: Tagger) -> None:
        self._tagger = tagger
        self._scores: dict[str, np.ndarray] = {}

    def scan(self, texts: pa.Array) -> Columns:
        labels_by_row = self._label(texts)
        may_match = pc.match_substring_regex(texts, "[0-9@]").to_numpy(
            zero_copy_only=False
        )
        results = [[] for _ in range(len(texts))]
        for row in labels_by_row.keys() | set(np.flatnonzero(may_match).tolist()):
            text = texts[row].as_py()
            results[row] = _merge_spans(
                find_rule_spans(text), self._spans(text, labels_by_row[row])
            )
        return {"spans": results}

    def _label(self, texts: pa.Array) -> dict[int, dict[int, int]]:
        """Return the non-zero predicted label IDs, keyed by row index and then by word index."""
        words = split_words(texts)
        model = self._tagger.model
        shapes = _compute_word_shapes(words.vocabulary).dictionary_encode()
        if len(self._scores) > MAX_CACHED_SHAPES:
            self._scores.clear()
        distinct_shapes = shapes.dictionary.to_pylist()
        self._scores.update(
            {
                shape: model.word_scores(_extract_features(shape))
                for shape in distinct_shapes - self._scores.keys()
            }
        )
        scores = np.array([self._scores[shape] for shape in distinct_shapes])
        labels = model.decode(
            scores, shapes.indices.to_numpy()[words.ids], words.bounds
        )
        pii_indices = np.flatnonzero(labels)
        labels_by_row = defaultdict(dict)
        for word_index, row in zip(
            pii_indices.tolist(),
            (np.searchsorted(words.bounds, pii_indices, "right") - 1).tolist(),
        ):
            labels_by_row[row][word_index - words.bounds[row]] = labels[word_index]
        return labels_by_row

    def _spans(self, text: str, labels: dict[int, int]) -> Iterator[Span]:
        """Merge labelled words into spans, strip surrounding punctuation and yield the plausible ones."""
        words = list(re.finditer(WORD_PATTERN, text)) if labels else []
        spans = []
        for index, label in labels.items():
            kind, is_continuation = self._tagger.labels[label]
            extends_previous = (
                is_continuation and index - 1 in labels and spans[-1].kind == kind
            )
            spans.append(
                Span(
                    kind,
                    spans.pop().start if extends_previous else words[index].start(),
                    words[index].end(),
                )
            )
        for kind, start, end in spans:
            stripped = text[start:end].strip(_EDGE_PUNCTUATION)
            if _PLAUSIBILITY_CHECKS.get(kind, bool)(stripped):
                start = text.index(stripped, start)
                yield Span(kind, start, start + len(stripped))


def _merge_spans(rule_spans: list[Span], crf_spans: Iterator[Span]) -> list[tuple]:
    starts = [span.start for span in rule_spans]
    max_ends = [0, *accumulate((span.end for span in rule_spans), max)]
    non_overlapping = [
        (*span, False)
        for span in crf_spans
        if max_ends[bisect_left(starts, span.end)] <= span.start
    ]
    return sorted(
        [(*span, True) for span in rule_spans] + non_overlapping,
        key=lambda span: span[1],
    )
