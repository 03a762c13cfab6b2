"""Test that the Jaccard similarity join finds exactly the same pairs as a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.frames import select_columns
from halfstar.llm.components import label_connected_components
from halfstar.llm.jaccard_join import drop_near_copies, group_near_duplicates
from halfstar.llm.set_index import SetIndex, find_similar_sets
from halfstar.llm.shingles import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_near_duplicate,
    has_own_columns,
    lower,
    generate_text,
    table,
    words_of,
)
from tests.task_loads import watched_tasks


def build_corpus():
    chain = [generate_text(100, 1)]
    for step in range(12):
        chain.append(make_near_duplicate(chain[-1], 1, step))
    boundary_texts = [
        " ".join(f"w{number}" for number in range(n_words)) for n_words in (19, 20, 22)
    ]
    texts = [
        *chain,
        *boundary_texts,
        *(
            make_near_duplicate(generate_text(120, 2), seed % 4, seed)
            for seed in range(80)
        ),
        *(
            f"{generate_text(70, 3)} {generate_text(seed, seed)}"
            for seed in range(1, 60, 2)
        ),
        *(generate_text(50, seed) for seed in range(100, 130)),
        generate_text(50, 100).upper(),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_TEXTS]


def brute_force_clusters(rows, width, threshold):
    shingle_sets = []
    for _, text in rows:
        words = words_of(lower(text))
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    neighbors = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and (n := len(a & b)) >= threshold * (len(a) + len(b) - n)
        }
        for i, a in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        component = {i}
        while (
            expanded := component.union(*(neighbors[j] for j in component))
        ) != component:
            component = expanded
        ids = [rows[j][0] for j in component if rows[j][0] is not None]
        yield doc_id, len(shingle_sets[i]), min(ids, default=None), len(component), len(
            neighbors[i]
        )


def assert_matches_reference(spark, rows, similarity, count_links):
    actual = group_near_duplicates(table(spark, rows), similarity, count_links).drop(
        "digest", "is_first"
    )
    expected = brute_force_clusters(rows, similarity.width, similarity.threshold)
    assert to_multiset(actual) == to_multiset(
        row if count_links else row[:-1] for row in expected
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_components_and_link_counts_match_reference(spark, count_links):
    assert_matches_reference(
        spark, build_corpus(), SimilarityConfig(3, Fraction(9, 10)), count_links
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_groups_exceeding_cell_capacity_match_reference(
    spark, no_broadcasts, count_links
):
    assert_matches_reference(
        spark,
        build_corpus(),
        SimilarityConfig(5, Fraction(4, 5), cell_shingles=900),
        count_links,
    )


def make_templated_documents(spark, n_rows, fill_expr="string(id)"):
    return select_columns(
        spark.range(n_rows),
        doc_id="id",
        text=f"concat('{generate_text(60, 1)} ', {fill_expr}, ' {generate_text(60, 2)}')",
    )


def test_shuffle_size_scales_linearly_with_near_duplicates(spark):
    shuffle_sizes = []
    for n_copies in (3000, 6000):
        with watched_tasks(spark, n_tasks=2) as task_metrics:
            groups = group_near_duplicates(
                make_templated_documents(spark, n_copies),
                SimilarityConfig(cell_sets=100),
            )
            assert to_multiset(groups, "component_id", "component_size") == {
                (0, n_copies): n_copies
            }
        shuffle_sizes.append((task_metrics.shuffled_bytes, task_metrics.shuffled_rows))
    assert all(after < 2.2 * before for before, after in zip(*shuffle_sizes))


def test_many_exact_and_near_duplicates_do_not_skew_tasks(spark, no_broadcasts):
    docs = make_templated_documents(spark, 9000, "IF(id % 3 = 0, 'same', string(id))")
    docs = select_columns(
        docs, "doc_id", text="IF(doc_id % 3 = 1, concat('own words ', doc_id), text)"
    )
    with watched_tasks(spark) as task_metrics:
        sizes = to_multiset(
            group_near_duplicates(docs, SimilarityConfig(cell_sets=64)),
            "component_size",
        )
    assert (
        sizes == {(1,): 3000, (6000,): 6000}
        and task_metrics.worst_skew(min_rows=2500) < 3
    )


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated = drop_near_copies(table(spark, EDGE_CASE_TEXTS)).collect()
    duplicates = [
        (904, "oNE"),
        (908, generate_text(60, 908)),
        (None, generate_text(60, 908)),
        (2**63 - 1, generate_text(30, 910)),
    ]
    assert to_multiset(row[:2] for row in deduplicated) == to_multiset(
        EDGE_CASE_TEXTS
    ) - to_multiset(duplicates)
    assert all(map(has_own_columns, deduplicated))


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(st.sets(st.integers(0, 24), max_size=8), min_size=2, max_size=14),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]),
)
def test_candidate_pruning_has_no_false_negatives(changes, threshold):
    sets = [set(range(12)) ^ change for change in changes]
    n_indexed = len(sets) - 1
    results = find_similar_sets(
        [np.array(sorted(tokens)) for tokens in sets],
        n_indexed,
        range(len(sets)),
        threshold,
    )
    assert {probe: matches.tolist() for probe, matches in results} == {
        i: [
            j
            for j, b in enumerate(sets[:n_indexed])
            if i != j and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in enumerate(sets)
    }


def test_positional_filter_prunes_candidates():
    index = SetIndex([np.arange(10, 20), np.arange(2, 12), np.arange(10, 40)], 40)
    assert index.candidates(np.arange(10, 20), 0.8).tolist() == [0]


def test_similar_probes_share_one_index_lookup(monkeypatch):
    calls = []
    original_candidates = SetIndex.candidates
    monkeypatch.setattr(
        SetIndex,
        "candidates",
        lambda *args: calls.append(1) or original_candidates(*args),
    )
    sets = [np.append(np.arange(50), 100 + i) for i in range(20)]
    assert [
        len(matches)
        for _, matches in find_similar_sets(sets, 20, range(20), Fraction(9, 10))
    ] == [19] * 20
    assert len(calls) == 1


@pytest.mark.parametrize("n_nodes", [0, 60])
def test_connected_components_assigns_one_label_per_chain(spark, n_nodes):
    labels = dict(
        label_connected_components(
            select_columns(spark.range(n_nodes), a="id", b="id + 2")
        ).rows.collect()
    )
    assert (
        len({(node % 2, label) for node, label in labels.items()})
        == len(set(labels.values()))
        == 2 * bool(n_nodes)
    )
