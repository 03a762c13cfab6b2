"""Tests for spelling variants against an all-pairs reference, and for the mapping of prefixes to trie nodes."""

import random
from dataclasses import astuple

from halfstar.llm import trie_nodes
from halfstar.llm.spelling import (
    VariantRules,
    group_variants,
    extract_words,
    normalise_spelling,
)
from halfstar.llm.steps import materialise
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, has_own_columns, table


def assert_matches_reference(spark, words, rules):
    actual = group_variants(
        table(spark, [(word,) for word in [*words, None]], "word string"), rules
    ).collect()
    assert to_multiset(actual) == to_multiset(plain.variants(words, *astuple(rules)))
    return {row.word: row for row in actual}


def test_dense_vocabulary_with_repeated_characters_and_ties(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(trie_nodes, "RANGE_BYTES", 4000)
    rng = random.Random(1)
    words = ["".join(rng.choices("aaaabé𝔘", k=rng.randint(0, 7))) for _ in range(3000)]
    assert_matches_reference(
        spark, words, VariantRules(min_length=1, min_count=1, dominance=2)
    )


def test_variant_chains_thresholds_and_very_long_words(spark):
    # The misspellings are intentional.
    counts = {
        "receives": 2000,
        "recieves": 30,
        "receivs": 200,
        "receivz": 20,
        "receivzz": 2,
        "receivez": 201,
    }
    counts |= {
        "deceives": 2000,
        "receiv": 50,
        "receivex": 1,
        "x" * 20_000: 20,
        "x" * 20_001: 2,
        "y" * 9000: 2,
    }
    variants = assert_matches_reference(
        spark, [word for word, n in counts.items() for _ in range(n)], VariantRules()
    )
    assert (variants["receivzz"].form, variants["receivzz"].root) == (
        "receivez",
        "receivez",
    )
    assert (
        variants["receivs"].root,
        variants["recieves"].n_near,
        variants["x" * 20_001].n_near,
    ) == ("receives", 0, 1)


def test_empty_input_returns_no_variants(spark):
    assert group_variants(extract_words(table(spark, []))).isEmpty()


def test_extract_words_lowercases_only_ascii_letters(spark):
    rows = [
        (1, "ÉLAN×2 naïve_Ωmega it's"),
        (1, "ÿĀb"),
        *EDGE_CASE_TEXTS[:4],
        (None, "X"),
    ]
    words = [(1, word) for word in ("Élan×", "naïve", "mega", "it", "s", "ÿ", "b")]
    assert to_multiset(extract_words(table(spark, rows))) == to_multiset(
        [*words, (903, "one"), (None, "x")]
    )


def test_trie_nodes_map_one_to_one_to_prefixes_across_range_partitions(spark):
    rng = random.Random(2)
    words = {
        "common" + "".join(rng.choices("abé", k=rng.randint(0, 6))) for _ in range(400)
    } | {"lonely"}
    paths = trie_nodes.with_shared_prefix_path(
        materialise(table(spark, zip(words), "word string").select("word")),
        "word",
        "path",
    )
    rows = paths.collect()
    pairs = {
        (row.word[:depth], node) for row in rows for depth, node in enumerate(row.path)
    }
    assert len(pairs) == len(dict(pairs)) == len({node for _, node in pairs})
    for word, path in rows:
        assert (
            len(path) > len(word)
            or sum(other.startswith(word[: len(path)]) for other in words) == 1
        )


def test_normalise_spelling_replaces_only_variants_and_preserves_case(
    spark, no_broadcasts
):
    # The misspellings are intentional.
    corrections = {
        "Seperate, SEPERATE\nseperate_2 seperately 🙂": (
            "Separate, SEPARATE\nseparate_2 seperately 🙂",
            3,
        ),
        "sepErates: rèsumés": ("separate: résumés", 2),
    }
    rows = [
        *((doc_id, text) for text in corrections for doc_id in (1, 1, None)),
        (2, "Separate résumés"),
        *EDGE_CASE_TEXTS,
    ]
    corpus_df = table(
        spark,
        [
            (
                0,
                "separate " * 100
                + "seperate " * 10
                + "seperates "
                + "résumés " * 10
                + "rèsumés",
            )
        ],
    )
    variants = group_variants(extract_words(corpus_df), VariantRules(min_count=1))
    actual = normalise_spelling(
        table(spark, rows).selectExpr("*", "'own' AS n_respelled"), variants
    ).collect()
    expected = [
        (doc_id, *corrections.get(text, (text or "", 0))) for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, row.text, row.n_respelled) for row in actual
    ) == to_multiset(expected)
    assert (
        all(map(has_own_columns, actual))
        and normalise_spelling(table(spark, []), variants).isEmpty()
    )
