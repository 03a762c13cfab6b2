"""Group spelling variants using pairs of trie nodes as blocking keys (Brodal and Gasieniec 1996).

Every prefix of a word is a node in the vocabulary trie, and every suffix is a node in the reversed trie. A pair of
node ids forms a *blocking key*. A word has a gap of one (``skips``) if one letter lies between prefix and suffix, and
a gap of zero if none does. Two words are at edit distance 1 exactly when they share a key: two gaps of one indicate a
substitution, and gaps of one and zero indicate an insertion or deletion. Candidates need no verification, a block
holds at most one word per letter of the alphabet, and its members are counted and compared without generating pairs.
"""

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.frames import with_columns, select_columns, stack, aggregate_by
from halfstar.llm.joins import look_up
from halfstar.llm.steps import (
    DOCUMENT_KEY,
    Columns,
    Table,
    annotate,
    beside,
    select_keyed_texts,
    materialise,
    unpack_doc_struct,
)
from halfstar.llm.trie_nodes import with_shared_prefix_path
from halfstar.operators.ranking import with_global_row_number

LATIN_WORD_PATTERN = "[A-Za-zÀ-ÿ]+"

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_UPPER = str.maketrans(ascii_lowercase, ascii_uppercase)


@dataclass(frozen=True)
class VariantRules:
    """Thresholds for detecting spelling variants.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are eligible. A word is a
    variant of its most frequent neighbour if that neighbour occurs at least ``dominance`` times as often.
    """

    min_length: int = 7
    min_count: int = 2
    dominance: int = 10

    def __post_init__(self) -> None:
        if self.dominance <= 1 or self.min_length < 1:
            raise ValueError(
                "A form must be commoner than its variants, and a word needs a letter"
            )


def extract_words(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one ``doc_id, word`` row per run of Latin letters in each full text, with A-Z lowercased.

    Null and empty texts produce no rows. Duplicate rows are processed separately, and ids do not affect extraction.
    Other columns are dropped unless listed in ``extra_cols``.
    """
    words = select_columns(
        docs,
        "doc_id",
        *extra_cols,
        word=f"explode(regexp_extract_all(text, '{LATIN_WORD_PATTERN}', 0))",
    )
    # For ASCII words, lower() is equivalent to translate() and much faster.
    lowercased = f"translate(word, '{ascii_uppercase}', '{ascii_lowercase}')"
    return with_columns(
        words, word=f"IF(octet_length(word) = length(word), lower(word), {lowercased})"
    )


def group_variants(
    occurrences: DataFrame, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for each distinct eligible ``word``.

    ``n`` is the word's row count, and ``n_near`` is the number of words at edit distance 1, measured in code points.
    ``form`` is the most frequent of those, with ties broken by code-point order, or null if it is not frequent enough.
    ``root`` is the canonical spelling at the end of the chain of forms. Null words and other columns are ignored, and
    empty input returns no rows. Processing time is linear in word length, even for very long words.
    """
    counts = aggregate_by(
        occurrences.filter(f"length(word) >= {rules.min_length}"), "word", n="count(*)"
    )
    counts = with_columns(
        materialise(counts.filter(f"n >= {rules.min_count}")).rows, rarity="-n"
    )
    words = materialise(
        with_global_row_number(counts, ["rarity", "word"], "word_no").select(
            "word_no", "word", "n"
        )
    )
    neighbours = materialise(
        _find_neighbours(words).join(words.rows, "word_no", "right")
    ).rows
    candidates = look_up(
        neighbours.filter("best < word_no"),
        words.renamed("best", "form", "form_n"),
        "best",
        how="inner",
    )
    variants = _with_roots(
        candidates.filter(f"form_n >= {rules.dominance} * n").select(
            "word", "form", "form_n"
        )
    )
    grouped = with_columns(
        neighbours.join(variants.lookup, "word", "left"), root="coalesce(root, word)"
    )
    return select_columns(
        grouped,
        "word",
        "form",
        "root",
        "n",
        n_near="coalesce(n_near, 0)",
        form_n="form_n",
    )


def normalise_spelling(docs: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace every variant in ``text`` with its ``root`` from ``group_variants``, and add ``n_respelled``.

    Uppercase and capitalised words keep their casing, though only A-Z change case. The rest of the text is unchanged.
    Null text becomes an empty string, and each text is held in memory in full, however long. Duplicate rows are
    preserved, null is a valid id, and empty input returns no rows. Other columns pass through, but an existing
    ``n_respelled`` column is overwritten.
    """
    roots = materialise(variants.filter("root != word").select("word", "root"))
    matches = look_up(
        extract_words(select_keyed_texts(docs), "digest"), roots, "word", how="inner"
    )
    pairs = materialise(
        aggregate_by(
            matches,
            *DOCUMENT_KEY,
            pairs="concat_ws(' ', collect_set(concat(word, ':', root)))",
        )
    )
    schema = "text string, n_respelled long"
    input_exprs = ("coalesce(doc.text, '')", "coalesce(pairs, '')")
    normalised = annotate(
        beside(docs, pairs.lookup), lambda: _normalise_texts, schema, *input_exprs
    )
    return unpack_doc_struct(normalised, text="text", n_respelled="n_respelled")


def _normalise_texts(texts: pa.Array, pair_lists: pa.Array) -> Columns:
    results, counts = [], []
    for text, pairs in zip(texts.to_pylist(), pair_lists.to_pylist()):
        roots = dict(pair.split(":") for pair in pairs.split())
        parts = re.split(f"({LATIN_WORD_PATTERN})", text) if roots else [text]
        variant_indices = [
            i for i in range(1, len(parts), 2) if parts[i].translate(_LOWER) in roots
        ]
        for i in variant_indices:
            parts[i] = _match_case(parts[i], roots[parts[i].translate(_LOWER)])
        results.append("".join(parts))
        counts.append(len(variant_indices))
    return {"text": results, "n_respelled": counts}


def _match_case(original: str, replacement: str) -> str:
    n_upper = len(replacement) if original.isupper() else int(original[0].isupper())
    return replacement[:n_upper].translate(_UPPER) + replacement[n_upper:]


def _find_neighbours(words: Table) -> DataFrame:
    """Return the neighbour count and ``best`` for each ``word_no`` that has neighbours at edit distance 1.

    ``best`` is the lowest ``word_no`` (the most frequent word) among the word and its neighbours.
    """
    window = "OVER (PARTITION BY prefix, suffix)"
    block_stats = select_columns(
        _build_blocking_keys(words),
        *("word_no", "skips", "starts_run"),
        n_members=f"count(*) {window}",
        n_skipping=f"count_if(skips) {window}",
        n_longer=f"count_if(starts_run) {window}",
        best=f"min(word_no) {window}",
    )
    n_neighbours = "IF(skips, n_skipping - 1 + IF(starts_run, n_members - n_skipping, 0), n_longer)"
    return aggregate_by(
        block_stats.filter("n_members > 1"),
        "word_no",
        n_near=f"sum({n_neighbours})",
        best="min(best)",
    )


def _build_blocking_keys(words: Table) -> DataFrame:
    """Return each word's blocking keys whose trie nodes are both shared, since other keys cannot match another word.

    Deleting any letter from a run of identical letters gives the same word, so only the gap flagged ``starts_run``
    counts as a deletion.
    """
    prefix_paths = materialise(
        with_shared_prefix_path(
            words._replace(rows=words.rows.drop("n")), "word", "prefixes"
        )
    )
    paths = with_columns(
        materialise(
            with_shared_prefix_path(prefix_paths, "reverse(word)", "suffixes")
        ).rows,
        length="length(word)",
    )
    key_dfs = []
    for gap in (0, 1):
        first = f"greatest(length - {gap} - size(suffixes) + 1, 0)"
        last = f"least(size(prefixes) - 1, length - {gap})"
        split_ranges = with_columns(
            with_columns(paths, letters="split(word, '')") if gap else paths,
            first=first,
            last=last,
        )
        key_dfs.append(
            select_columns(
                with_columns(
                    split_ranges.filter("first <= last"),
                    cut="explode(sequence(first, last))",
                ),
                "word_no",
                prefix="prefixes[cut]",
                suffix=f"suffixes[length - {gap} - cut]",
                skips=str(bool(gap)),
                starts_run=(
                    "NOT letters[cut] <=> get(letters, cut - 1)" if gap else "false"
                ),
            )
        )
    return stack(key_dfs)


def _with_roots(variants: DataFrame) -> Table:
    """Add ``root`` by pointer jumping. Counts grow geometrically along a chain of forms, so this converges quickly."""
    current = materialise(with_columns(variants, root="form"))
    while True:
        next_roots = current._replace(
            rows=select_columns(current.rows, root="word", further="root")
        )
        joined = look_up(current.rows, next_roots, "root")
        if joined.filter("further IS NOT NULL").isEmpty():
            return current
        current = materialise(
            with_columns(joined, root="coalesce(further, root)").drop("further")
        )
