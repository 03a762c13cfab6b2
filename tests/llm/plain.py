"""Naive reference implementations of the corpus operators, used as test oracles."""

import hashlib
import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import cycle
from statistics import mean, median

import numpy as np

from tests.llm.corpus import lower, words_of


def sha256(*parts: str | bytes) -> str:
    """Return the SHA-256 hex digest of the concatenated parts."""
    return hashlib.sha256(
        b"".join(part if isinstance(part, bytes) else part.encode() for part in parts)
    ).hexdigest()


def hash_leaf(row: tuple) -> str:
    """Return the Merkle leaf hash of a ``doc_id, text, lang, source, n_chars`` row."""
    doc_id, text, lang, source, n_chars = row
    values = (doc_id, source, lang, n_chars, text)
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Return the Merkle root and each node's inclusion proof: its left and right siblings at every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fanout] for start in range(0, len(nodes), fanout)]
    root, parent_proofs = build_merkle_tree(
        [sha256(*group) for group in groups], fanout
    )
    return root, [
        [(group[:i], group[i + 1 :]), *proof]
        for group, proof in zip(groups, parent_proofs)
        for i in range(len(group))
    ]


def build_audit_report(
    rows: list[tuple], presented_rows: list[tuple], fanout: int = 8
) -> Iterator[tuple]:
    """Yield the audit report from verifying ``presented_rows`` against the Merkle tree of the original ``rows``."""
    if not rows:
        return
    leaves_by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, hash_leaf(row))
    ):
        leaves_by_lang[row[2]].append(hash_leaf(row))
    langs = sorted(
        leaves_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    trees = {lang: build_merkle_tree(leaves_by_lang[lang], fanout) for lang in langs}
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in trees.values()], fanout
    )
    for row, presented_row in zip(rows, presented_rows):
        subroot, proofs = trees[row[2]]
        proof, node = proofs[
            leaves_by_lang[row[2]].index(hash_leaf(row))
        ] + subroot_proofs[langs.index(row[2])], hash_leaf(presented_row)
        for left, right in proof:
            node = sha256(*left, node, *right)
        siblings_hash = sha256(
            *(sibling for left, right in proof for sibling in left + right)
        )
        yield row[0], hash_leaf(row), subroot, root, siblings_hash, node, node == root


def is_one_edit_apart(left: str, right: str) -> bool:
    """Return whether two words differ by exactly one code point insertion, deletion or substitution."""
    if left == right or abs(len(left) - len(right)) > 1:
        return False
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return (
        left[prefix_length + (len(left) >= len(right)) :]
        == right[prefix_length + (len(right) >= len(left)) :]
    )


def variants(
    occurrences: Iterable[str], min_length: int, min_count: int, dominance: int
) -> Iterator[tuple]:
    """Find spelling variants by all-pairs comparison, yielding ``word, form, root, n, n_near, form_n``."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= dominance * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        yield word, forms.get(word), root, n, len(neighbors[word]), counts.get(
            forms.get(word)
        )


def extract_article_text(page: str) -> str:
    """Return the text of a sample page's ``article`` element."""
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(
        html.unescape(re.sub("<[^>]*>", " ", re.sub("</?b>", "", article))).split()
    )


def unigram_scores(
    train_texts: Iterable[str | None], texts: Iterable[str | None]
) -> Iterator[tuple]:
    """Yield ``n_tokens, n_known, train_tokens, base_score`` for each text under an add-one smoothed unigram model."""
    counts = Counter(
        token for text in train_texts for token in [*words_of(lower(text)), ""]
    )
    n_tokens = counts.total()
    for text in texts:
        tokens = [*words_of(lower(text)), ""]
        score = sum(
            math.log10((counts[token] + 1) / (n_tokens + len(counts) + 1))
            for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), n_tokens, score


def leaf_probabilities(model, mass: np.ndarray, context: list[int]) -> np.ndarray:
    """Compute a log-bilinear model's leaf probabilities with dense softmaxes. ``context`` is most recent leaf first."""
    branching = model.network.branching
    probabilities = np.ones(1)
    embeddings = [
        model.vectors[leaf] + model.class_vectors[leaf // branching[-1]]
        for leaf in context
    ]
    predicted = np.concatenate(embeddings).astype(float) @ model.matrices
    for outputs in model.outputs:
        weights = np.exp(outputs @ predicted) * (
            mass.reshape(*outputs.shape[:2], -1).sum(axis=2) + 1e-30
        )
        probabilities = (
            probabilities[:, None] * weights / weights.sum(axis=1, keepdims=True)
        ).ravel()
    return probabilities


def compute_base_metrics(text: str | None) -> tuple:
    """Return ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed`` for a text."""
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 5 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def compute_fertility_metrics(
    text: str | None,
    encode: Callable[[str], list[int]],
    is_fallback: Callable[[int], bool],
) -> tuple:
    """Return characters per token, fallback rate, token entropy, and the mean entropy gap over 32-token windows."""

    def entropy(tokens: list[int]) -> float:
        return sum(
            n / len(tokens) * math.log2(len(tokens) / n)
            for n in Counter(tokens).values()
        )

    words = words_of(text)
    if not (tokens := [token for word in words for token in encode(word)]):
        return 0, 0, 0, 0
    windows = [
        *(tokens[start : start + 32] for start in range(0, len(tokens) - 32, 32)),
        tokens[-32:],
    ]
    n_fallback = sum(n for token, n in Counter(tokens).items() if is_fallback(token))
    entropy_gap = mean(math.log2(len(window)) - entropy(window) for window in windows)
    return (
        sum(map(len, words)) / len(tokens),
        n_fallback / len(tokens),
        entropy(tokens),
        entropy_gap,
    )


def flag_outliers(
    rows: list, column: str, direction: int, margin: Callable[[float], float]
) -> list[bool]:
    """Flag rows whose ``column`` value is beyond the median/MAD outlier threshold for their script and language."""

    def noise_scale(row) -> float:
        return round(math.sqrt(1 + 5000 / max(row.word_chars, 1)), 1)

    def shrink_mad(deviations: list[float], prior: float) -> float:
        return (len(deviations) * median(deviations) + 20 * prior) / (
            len(deviations) + 20
        )

    samples_by_script, group_stats = defaultdict(lambda: defaultdict(dict)), {}
    for row in rows:
        if not row.base_failed:
            samples_by_script[row.script][row.lang][row.digest] = math.floor(
                1000 * row[column] + 0.5
            ) / 1000, noise_scale(row)
    for script, groups in samples_by_script.items():
        script_median = median(
            value for samples in groups.values() for value, _ in samples.values()
        )
        centres = {
            lang: median([script_median, *(value for value, _ in samples.values())])
            for lang, samples in groups.items()
        }
        deviations = {
            lang: [
                round(abs(value - centres[lang]) / scale, 4)
                for value, scale in samples.values()
            ]
            for lang, samples in groups.items()
        }
        prior = shrink_mad(sum(deviations.values(), []), margin(script_median) / 7)
        group_stats |= {
            (script, lang): (centres[lang], shrink_mad(deviations[lang], prior))
            for lang in groups
        }
    row_stats = (group_stats.get((row.script, row.lang), (0, math.inf)) for row in rows)
    return [
        direction * (row[column] - centre)
        > max(7 * spread * noise_scale(row), margin(centre))
        for row, (centre, spread) in zip(rows, row_stats)
    ]


def remove_duplicate_substrings(
    texts: Iterable[str | None], window: int
) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    """Remove previously seen byte windows from each text in order, yielding the remaining bytes and removed spans."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield remaining, [match.span() for match in re.finditer(b"x+", duplicate_mask)]


def find_pii_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``kind, start, end`` for each PII regex match that passes validation."""

    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(digits):
        return (
            sum(
                sum(map(int, str(digit * (1 + i % 2))))
                for i, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_mix_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Allocate 150% of all words by weights 3, 1, 2, capping sources at twice their size and redistributing the excess."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped = {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in sizes.keys() - capped
        )
        targets = {
            source: words_per_weight * weight for source, weight in weights.items()
        } | capped
        if not (
            newly_capped := {
                source: 2 * size
                for source, size in sizes.items()
                if targets[source] > 2 * size
            }
        ):
            return targets
        capped |= newly_capped


def systematic_sample(
    n_documents: int, expected_copies: float, offset: float
) -> list[int]:
    """Return each document's copy count: the number of integers crossed by its interval of the cumulative sum."""
    return (
        np.diff(np.floor(offset + expected_copies * np.arange(n_documents + 1)))
        .astype(int)
        .tolist()
    )
