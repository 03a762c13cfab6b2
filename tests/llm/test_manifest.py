"""Tests for the manifest's Merkle trees and the rank index against references built from sorted lists."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from halfstar.frames import create_small_df
from halfstar.llm.manifest import Layout, Manifest
from halfstar.llm.queries import audit_report
from halfstar.llm.rank_bitmaps import RankIndex
from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    to_multiset,
    generate_text,
    table,
)

GROUP_SIZES = {"en": 513, "de": 64, "é": 9, "Z": 8, "": 2, None: 1}


def make_documents():
    ids = iter(random.Random(1).sample(range(-3000, 9000), sum(GROUP_SIZES.values())))
    langs = [lang for lang, size in GROUP_SIZES.items() for _ in range(size)]
    return [
        (next(ids), generate_text(5, seed).title(), lang, "web", seed)
        for seed, lang in enumerate(langs)
    ]


def test_trees_and_proofs_match_reference_across_group_sizes(spark, many_tasks):
    rows = make_documents()
    audited_rows = [
        (doc_id, text.lower() if doc_id % 3 == 0 else text, *rest)
        for doc_id, text, *rest in rows
    ]
    actual = audit_report(
        Manifest.build(table(spark, rows, DOCUMENT_SCHEMA)),
        table(spark, audited_rows, DOCUMENT_SCHEMA),
    ).collect()
    assert to_multiset(actual) == to_multiset(
        plain.build_audit_report(rows, audited_rows)
    )
    assert all(row.verified == (row.doc_id % 3 != 0) for row in actual)


def test_save_and_load_round_trip_with_edge_case_rows_and_small_tiles(
    spark, no_broadcasts, tmp_path
):
    rows = [
        (doc_id, text, lang, None, None)
        for doc_id, text in EDGE_CASE_TEXTS
        for lang in ("en", None)
    ]
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    Manifest.build(docs, Layout(fanout=2, tile_slots=4)).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    assert to_multiset(audit_report(manifest, docs)) == to_multiset(
        plain.build_audit_report(rows, rows, fanout=2)
    )

    unmatched_rows = [
        (899, None, "en", None, None),
        (900, None, "fr", None, None),
        (900, "", "en", None, None),
    ]
    actual = manifest.verify(
        table(spark, [rows[0], *unmatched_rows], DOCUMENT_SCHEMA)
    ).collect()
    expected = [
        (900, True, True),
        (899, False, False),
        (900, False, False),
        (900, True, False),
    ]
    assert to_multiset(
        (row.doc_id, row.proof is not None, row.verified) for row in actual
    ) == to_multiset(expected)


@pytest.mark.parametrize("n_rows", [0, 1])
def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark, n_rows):
    rows = make_documents()[:n_rows]
    manifest = Manifest.build(table(spark, rows, DOCUMENT_SCHEMA))
    assert manifest.root == (plain.hash_leaf(rows[0]) if rows else None)
    assert to_multiset(
        audit_report(manifest, table(spark, rows, DOCUMENT_SCHEMA))
    ) == to_multiset(plain.build_audit_report(rows, rows))


def test_rank_and_select_with_dense_sparse_and_duplicate_ids(spark):
    rng = random.Random(2)
    ids = [
        *range(-70, 4200),
        *(rng.getrandbits(64) - 2**63 for _ in range(200)),
        63,
        63,
        64,
        -(2**63),
        2**63 - 1,
    ]
    groups = {"a": sorted(ids), "b": sorted(ids[::7])}
    members = [
        (group, member_id)
        for group, member_ids in groups.items()
        for member_id in member_ids
    ]
    index = RankIndex.of(
        create_small_df(spark, members, "group string, id long").repartition(3)
    )
    ranked_df = index.rank(
        create_small_df(
            spark,
            [*members, ("b", -69), ("a", 5000), ("c", 1)],
            "group string, id long",
        )
    )
    assert ranked_df.count() == len(members) + 3
    assert to_multiset(ranked_df.filter("rank IS NOT NULL")) == to_multiset(
        (group, member_id, len(groups[group]), groups[group].index(member_id))
        for group, member_id in members
    )

    runs = [(group, run) for group in "abc" for run in range(70) if run % 5 != 4]
    assert to_multiset(
        index.select(create_small_df(spark, runs, "group string, run long"), 75)
    ) == to_multiset(
        (group, member_id, rank)
        for group in groups
        for rank, member_id in enumerate(groups[group])
        if (group, rank // 75) in runs
    )


def compute_expected_changes(old_rows, new_rows):
    def count_unmatched(rows, other_rows):
        unmatched = (to_multiset(rows) - to_multiset(other_rows)).elements()
        return Counter(
            (lang, 2**63 - 1 if doc_id is None else doc_id)
            for doc_id, _, lang, *_ in unmatched
        )

    removed = count_unmatched(old_rows, new_rows)
    added = count_unmatched(new_rows, old_rows)
    change_types = {
        (True, True): "altered",
        (True, False): "removed",
        (False, True): "added",
    }
    return to_multiset(
        (*key, change_types[key in removed, key in added], removed[key], added[key])
        for key in removed | added
    )


def test_changes_reports_removed_added_moved_and_edited_rows(spark, no_broadcasts):
    edge_cases = [(doc_id, text, "de", None, None) for doc_id, text in EDGE_CASE_TEXTS]
    rows = make_documents()
    duplicates = [(77_777, "copy", "en", None, None)]
    edited = [
        (doc_id, text + "!" * (doc_id % 50 == 0), *rest)
        for doc_id, text, *rest in rows[3:-1]
    ]
    old_rows = [*rows, *edge_cases, *duplicates * 150]
    new_rows = [
        *edited,
        (*rows[0][:2], "fr", *rows[0][3:]),
        *edge_cases[2:9],
        *edge_cases[-2:],
        *duplicates * 70,
        (-9000, "", "", "web", 0),
    ]
    before, after = (
        Manifest.build(table(spark, snapshot, DOCUMENT_SCHEMA), Layout(tile_slots=64))
        for snapshot in (old_rows, new_rows)
    )
    actual = to_multiset(before.changes(after))
    assert actual == compute_expected_changes(old_rows, new_rows) and {
        row[2] for row in actual
    } == {"added", "removed", "altered"}
    assert before.changes(before).isEmpty()

    with pytest.raises(ValueError):
        before.changes(replace(after, layout=Layout()))


def test_layout_requires_group_column_in_leaf_fields():
    with pytest.raises(ValueError):
        Layout(fields=["text"])
