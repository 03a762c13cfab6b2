"""Tests for substring deduplication against a brute-force reference, and for the index against sorted suffixes."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.frames import stack
from halfstar.llm import run_length_index
from halfstar.llm.anchors import CHUNK_WINDOWS, split_into_chunks, split_into_segments
from halfstar.llm.arrays import ranges, to_raw_bytes
from halfstar.llm.run_length_index import RunLengthIndex
from halfstar.llm.substring_dedup import (
    SubstringDedupConfig,
    find_repeats,
    remove_repeated_passages,
)
from halfstar.sources.workspace import materialize
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    has_own_columns,
    generate_text,
    table,
)
from tests.task_loads import watched_tasks

DUPLICATED_PASSAGE = generate_text(40, 1)
TEXTS = [
    *(
        f"{generate_text(5, seed)} {DUPLICATED_PASSAGE} {generate_text(5, -seed - 50)}"
        for seed in range(40)
    ),
    *(make_near_duplicate(generate_text(150, 2), seed % 5, seed) for seed in range(20)),
    *(DUPLICATED_PASSAGE[:length] for length in (99, 100, 101)),
    DUPLICATED_PASSAGE[:60],
    DUPLICATED_PASSAGE[60:120],
    "é" * 120,
    "ab" * 50 + "a",
    generate_text(30, 7) * 3,
]
ROWS = [*enumerate(reversed(TEXTS)), *EDGE_CASE_TEXTS]
BYTE_STRINGS_STRATEGY = st.lists(
    st.lists(st.sampled_from(b"\x00a\xff"), max_size=40).map(bytes),
    min_size=1,
    max_size=6,
)


def assert_matches_reference(spark, rows, passages):
    docs = table(spark, rows).selectExpr(
        "*", "xxhash64(text) AS text_hash", "0 AS kept"
    )
    actual = remove_repeated_passages(docs, passages).collect()
    assert len(actual) == len(rows) and all(map(has_own_columns, actual))
    actual.sort(key=lambda row: (row.doc_id is None, row.doc_id or 0, row.text_hash))
    distinct_docs = list(dict.fromkeys(row[:2] for row in actual))
    expected = dict(
        zip(
            distinct_docs,
            plain.remove_duplicate_substrings(
                (text for _, text in distinct_docs), passages.window
            ),
        )
    )
    for row in actual:
        assert (row.kept, row.removed) == expected[row[:2]], row.doc_id


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
def test_removes_exactly_the_duplicate_windows(spark, rows):
    assert_matches_reference(spark, rows, SubstringDedupConfig())


def test_finds_duplicates_across_shards_and_resplits_hot_anchors(spark, no_broadcasts):
    assert_matches_reference(
        spark, ROWS, SubstringDedupConfig(window=70, max_variants=3, shard_bytes=500)
    )


def test_empty_input_with_broadcast_disabled(spark, no_broadcasts):
    assert_matches_reference(spark, [], SubstringDedupConfig())


def test_texts_are_shuffled_once_with_broadcast_disabled(spark, no_broadcasts):
    docs = materialize(
        table(
            spark,
            [
                (seed, f"{generate_text(1500, seed)} {DUPLICATED_PASSAGE}")
                for seed in range(100, 300)
            ],
        )
    )
    with watched_tasks(spark) as baseline_metrics:
        docs.repartition("doc_id").write.format("noop").mode("append").save()
    with watched_tasks(spark) as find_metrics:
        stack(find_repeats(docs)).count()
    with watched_tasks(spark) as remove_metrics:
        assert remove_repeated_passages(docs).filter("size(removed) > 0").count() == 199
    assert (
        remove_metrics.shuffled_bytes - find_metrics.shuffled_bytes
        < 0.1 * baseline_metrics.shuffled_bytes
    )


def test_index_matches_most_windows_in_heavily_duplicated_corpus(spark):
    rows = [
        (doc_id, make_near_duplicate(generate_text(300, 5), doc_id % 2, doc_id))
        for doc_id in range(600)
    ]
    matched_df, collapsed_df = find_repeats(
        table(spark, rows), SubstringDedupConfig(max_variants=5, shard_bytes=20_000)
    )
    n_matched, n_collapsed = (
        df.selectExpr("sum(stop - start)").first()[0]
        for df in (matched_df, collapsed_df)
    )
    assert n_matched > 0.9 * sum(len(text) - 99 for _, text in rows) and n_collapsed > 0


@pytest.mark.parametrize(
    "text",
    [generate_text(3000, 1), "ab" * 9000, "short"],
    ids=["prose", "periodic", "short"],
)
def test_chunks_are_bounded_and_cover_each_window_once(text):
    _, starts, counts, _ = split_into_chunks(pa.array([text]), 100, 64)
    assert ranges(starts, counts).tolist() == list(range(len(text) - 99))
    assert (
        counts.max(initial=0) <= CHUNK_WINDOWS + 64 and len(counts) <= len(text) / 200
    )


@settings(deadline=None, max_examples=200, database=None)
@given(BYTE_STRINGS_STRATEGY)
def test_matching_statistics_agree_with_sorted_suffixes(strings):
    index = RunLengthIndex(*to_raw_bytes(pa.array(strings)))
    pointers, lengths = index.matching_statistics()
    suffix_at = {
        start + offset: string[offset:]
        for string, start in zip(strings, index.starts)
        for offset in range(len(string) + 1)
    }
    suffixes = sorted((suffix, position) for position, suffix in suffix_at.items())
    for (previous, _), (suffix, position) in zip(suffixes, suffixes[1:]):
        assert lengths[position] == len(commonprefix([previous, suffix]))
    assert all(
        suffix_at[pointers[p]][: lengths[p]] == suffix_at[p][: lengths[p]]
        for p in np.flatnonzero(lengths)
    )
    assert index.seen_before(3).tolist() == [
        len(suffix_at[p]) >= 3
        and any(suffix_at[q][:3] == suffix_at[p][:3] for q in range(p))
        for p in range(len(suffix_at))
    ]


def test_duplicates_do_not_increase_run_count():
    single_runs, duplicated_runs = (
        RunLengthIndex(*to_raw_bytes(pa.array([DUPLICATED_PASSAGE] * n))).n_runs
        for n in (1, 100)
    )
    assert single_runs == duplicated_runs


def test_duplicates_are_indexed_but_only_distinct_strings_are_sorted(monkeypatch):
    original_sort = run_length_index._sort_suffixes
    input_sizes = []

    def spy_sort(text, ends):
        input_sizes.append(len(text))
        return original_sort(text, ends)

    monkeypatch.setattr(run_length_index, "_sort_suffixes", spy_sort)
    index = RunLengthIndex(
        *to_raw_bytes(
            pa.array([DUPLICATED_PASSAGE[:120], DUPLICATED_PASSAGE[10:150]] * 50)
        )
    )
    assert input_sizes == [121 + 141]
    assert np.add.reduceat(index.seen_before(100), index.starts).tolist() == [
        0,
        11,
        *[21, 41] * 49,
    ]


@settings(deadline=None, max_examples=100, database=None)
@given(BYTE_STRINGS_STRATEGY, st.integers(1, 6))
def test_equal_windows_have_equal_anchors(strings, max_windows):
    anchors, positions = {}, []
    for string_idx, start, count, anchor in zip(
        *split_into_segments(pa.array(strings), 6, max_windows)
    ):
        assert count <= max_windows
        for offset in range(start, start + count):
            assert (
                anchors.setdefault(strings[string_idx][offset : offset + 6], anchor)
                == anchor
            )
            positions.append((string_idx, offset))
    assert positions == [
        (string_idx, offset)
        for string_idx, string in enumerate(strings)
        for offset in range(len(string) - 5)
    ]
