"""Tests for quality metrics and outlier thresholds against references, and for filtering synthetic prose and junk."""

import os
import random
from dataclasses import replace
from functools import cache
from statistics import mean

import pytest
import sentencepiece
import tokenizers

from halfstar.llm.quality import (
    SCRIPT_BOUNDS,
    MetricBounds,
    filter_quality,
    fit_outlier_thresholds,
    evaluate_quality,
)
from halfstar.llm.quality_fences import Fences
from halfstar.llm.quality_measures import FERTILITY_METRICS
from halfstar.llm.queries import quality_rules, read_input
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    has_own_columns,
    generate_text,
    table,
)

SCHEMA = "doc_id long, text string, lang string"
BASE_METRIC_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
FERTILITY_COLUMNS = [
    f"{name}_{metric}" for name in ("piece", "byte") for metric in FERTILITY_METRICS
]


@pytest.fixture(scope="module")
def rules():
    return quality_rules()


@pytest.fixture(scope="module")
def sample(spark):
    return read_input(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture(scope="module")
def judged_sample(sample, rules):
    return evaluate_quality(sample, rules).collect()


def test_metrics_match_reference(spark, rules):
    five_gram = "a b c d e"
    texts = [f"{five_gram} {generate_text(n, 1)} {five_gram}" for n in (39, 40)]
    texts += ["x x x x x x", "<a> #1\n\n \n<a> #1\n \n<a> #1 ", five_gram]
    rows = [
        (doc_id, text, None) for doc_id, text in [*enumerate(texts), *EDGE_CASE_TEXTS]
    ]
    sp_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=rules.vocabularies["piece"].content
    )
    byte_tokenizer = tokenizers.Tokenizer.from_buffer(
        rules.vocabularies["byte"].content
    )
    vocabularies = [
        (
            cache(sp_tokenizer.encode),
            lambda token: sp_tokenizer.is_byte(token)
            and sp_tokenizer.id_to_piece(token) >= "<0x80>",
        ),
        (
            cache(lambda word: byte_tokenizer.encode(f" {word}").ids),
            lambda token: len(byte_tokenizer.id_to_token(token)) == 1
            and byte_tokenizer.decode([token]) == "�",
        ),
    ]

    def expected_metrics(doc_id, text, _):
        fertility = [
            value
            for vocabulary in vocabularies
            for value in plain.compute_fertility_metrics(text, *vocabulary)
        ]
        return (
            doc_id,
            *plain.compute_base_metrics(text),
            *(round(value, 8) for value in fertility),
        )

    actual = evaluate_quality(table(spark, rows, SCHEMA), rules).collect()
    assert to_multiset(
        (
            row.doc_id,
            *(row[name] for name in BASE_METRIC_COLUMNS),
            *(round(row[name], 8) for name in FERTILITY_COLUMNS),
        )
        for row in actual
    ) == to_multiset(expected_metrics(*row) for row in rows)
    assert not any(row.kept and row.base_failed for row in actual)


def test_rejects_junk_and_keeps_prose_in_any_script(spark, rules):
    rng = random.Random(1)
    junk_by_reason = {
        "base": "too short",
        "chars_per_token": " ".join(
            "".join(rng.choices("qxzjkvw0123456789", k=9)) for _ in range(200)
        ),
        "entropy": " ".join(
            rng.choices("cheap watch offer today price store".split(), k=220)
        ),
    }
    prose_by_script = {
        "Cyrillic": "Вчера вечером мы долго гуляли по старому городу и говорили о новых книгах и музыке",
        "Greek": "Χθες το βράδυ περπατήσαμε για ώρες στην παλιά πόλη και μιλήσαμε για βιβλία και μουσική",
        "Hangul": "어제 저녁에 우리는 오래된 도시를 오랫동안 걸으며 새로운 책과 음악에 대해 이야기를 나누었다",
    }
    clean_rows = [(seed, generate_text(200, seed), "en") for seed in range(60)] + [
        (70, text, None) for text in prose_by_script.values()
    ]
    junk_rows = [
        (-1 - i, text, "en") for i, text in enumerate(junk_by_reason.values())
    ] * 40
    docs = table(spark, clean_rows + junk_rows + clean_rows[:1], SCHEMA)
    evaluated = evaluate_quality(docs, rules).collect()
    assert {row.doc_id: row.reason for row in evaluated if not row.kept} == dict(
        zip((-1, -2, -3), junk_by_reason)
    )
    assert {
        row.script for row in evaluated if row.doc_id == 70
    } == prose_by_script.keys()
    filtered = filter_quality(docs, rules).collect()
    assert to_multiset(row[:3] for row in filtered) == to_multiset(
        clean_rows + clean_rows[:1]
    )
    assert all(map(has_own_columns, filtered))


@pytest.mark.parametrize(
    "sizes",
    [{"few": 5}, {"few": 5, "many": 500}],
    ids=["alone", "beside a large group"],
)
def test_small_and_large_groups_reject_the_same_outlier(spark, rules, sizes):
    junk_within_bounds = " | ".join(generate_text(300, 0).split())
    rows = [
        (seed, generate_text(60 + seed * 37 % 300, seed), lang)
        for lang, size in sizes.items()
        for seed in range(1, size)
    ]
    docs = table(
        spark, rows + [(-1, junk_within_bounds, lang) for lang in sizes], SCHEMA
    )
    assert to_multiset(
        evaluate_quality(docs, rules).filter("NOT kept"), "doc_id", "lang"
    ) == to_multiset((-1, lang) for lang in sizes)


def test_filter_decisions_are_consistent_with_metrics(judged_sample):
    outlier_rules = {
        "chars_per_token": (-1, lambda centre: 0.07 * centre),
        "fallback_share": (1, lambda _: 0.1),
        "entropy_gap": (1, lambda _: 0.15),
    }
    flags_by_metric = [
        map(
            min,
            *(
                plain.flag_outliers(judged_sample, f"{name}_{metric}", *rule)
                for name in ("piece", "byte")
            ),
        )
        for metric, rule in outlier_rules.items()
    ]
    for row, *outlier_flags in zip(judged_sample, *flags_by_metric):
        bounds = SCRIPT_BOUNDS.get(row.script, SCRIPT_BOUNDS["Other"])._asdict()
        in_bounds = [
            low <= mean([row[f"piece_{name}"], row[f"byte_{name}"]]) <= high
            for name, (low, high) in bounds.items()
        ]
        assert row.kept == (
            not row.base_failed and all(in_bounds) and not any(outlier_flags)
        ), row
    assert (
        0.02
        < mean(not row.kept and not row.base_failed for row in judged_sample)
        < 0.15
    )


def test_saved_thresholds_reproduce_full_run_decisions_on_subset(
    spark, rules, sample, judged_sample, tmp_path, no_broadcasts
):
    fit_outlier_thresholds(sample, rules).save(f"{tmp_path}/fences")
    thresholds = Fences.load(spark, f"{tmp_path}/fences")
    expected_reasons = {
        row.doc_id: row.reason
        for row in judged_sample
        if not row.kept or row.doc_id % 50 == 0
    }
    subset = sample.filter(sample.doc_id.isin(*expected_reasons))
    assert to_multiset(
        evaluate_quality(subset, rules, thresholds), "doc_id", "reason"
    ) == to_multiset(expected_reasons.items())


def test_unseen_language_falls_back_to_script_thresholds_and_bounds_are_inclusive(
    spark, rules
):
    thresholds = fit_outlier_thresholds(
        table(
            spark,
            [(seed, generate_text(200, seed), "en") for seed in range(30)],
            SCHEMA,
        ),
        rules,
    )
    docs = table(
        spark,
        [
            (1, generate_text(200, 77), "xx"),
            (2, " | ".join(generate_text(300, 0).split()), "xx"),
        ],
        SCHEMA,
    )
    clean, junk = sorted(
        evaluate_quality(docs, rules, thresholds).collect(), key=lambda row: row.doc_id
    )
    assert clean.kept and not junk.kept
    exact_bounds = MetricBounds(
        *(
            [(clean[f"piece_{name}"] + clean[f"byte_{name}"]) / 2] * 2
            for name in MetricBounds._fields
        )
    )
    assert to_multiset(
        filter_quality(docs, replace(rules, bands={"Other": exact_bounds}), thresholds),
        "doc_id",
    ) == to_multiset([(1,)])
