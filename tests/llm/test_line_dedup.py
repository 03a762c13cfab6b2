"""Test line deduplication against a Python reference, including incremental index inserts and deletes."""

from collections import defaultdict

import numpy as np
import pytest

from halfstar.frames import select_columns
from halfstar.llm import line_dedup
from halfstar.llm.cuckoo import CuckooFilter
from halfstar.llm.line_dedup import LineIndex, LineDedupConfig, deduplicate_lines
from halfstar.operators.lookup import BROADCAST_LIMIT_CONF_KEY
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    has_own_columns,
    lower,
    generate_text,
    table,
)
from tests.task_loads import watched_tasks

BANNER = "Subscribe to our newsletter"
ROWS = [
    (1, f"{BANNER}\nown\n \t{BANNER.upper()}\r\n\n{'é' * 19}"),
    (
        2,
        f"{BANNER}\n{'é' * 19}\n{'é' * 20}\nheld by only two documents\nheld by only two documents",
    ),
    (3, f"{'é' * 19}\n{'é' * 20}\nheld by only two documents\n"),
    (4, f"{BANNER}\n{'é' * 20}\n{'É' * 20}\n{BANNER}"),
    (None, BANNER),
    *(
        (
            doc_id,
            "\n".join(
                generate_text(9, seed)
                for seed in range(doc_id, doc_id + 3 + doc_id % 2)
            ),
        )
        for doc_id in range(10, 90)
    ),
    *EDGE_CASE_TEXTS,
]
COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")
SMALL_SHARD_RULES = LineDedupConfig(buckets_per_shard=4, n_parts=8)


def brute_force_line_dedup(rows):
    def normalise(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)
    max_id_by_line = {
        key: max(ids - {None})
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_id_by_line.get(normalise(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
def test_keeps_duplicate_lines_only_in_max_doc_id(spark, rows):
    actual = deduplicate_lines(
        table(spark, rows).selectExpr("*", "'stale' AS n_lines")
    ).collect()
    assert to_multiset(
        [row[name] for name in COLUMNS] for row in actual
    ) == to_multiset(brute_force_line_dedup(rows))
    assert all(map(has_own_columns, actual))


def test_deduplicates_when_filters_are_too_large_to_broadcast(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(line_dedup, "LINES_PER_LANE", 7)
    assert to_multiset(
        deduplicate_lines(table(spark, ROWS), SMALL_SHARD_RULES), *COLUMNS
    ) == to_multiset(brute_force_line_dedup(ROWS))


def test_delete_reverts_insert(spark, tmp_path):
    added_rows = [row for row in ROWS if row[0] is None or row[0] % 4 == 0]
    initial_rows = [row for row in ROWS if row not in added_rows]
    initial_index = LineIndex.empty(spark, SMALL_SHARD_RULES).insert(
        table(spark, initial_rows)
    )
    initial_index.insert(table(spark, added_rows + initial_rows[:5])).save(
        str(tmp_path)
    )
    full_index = LineIndex.load(spark, str(tmp_path))
    assert to_multiset(
        full_index.deduplicate(table(spark, ROWS)), *COLUMNS
    ) == to_multiset(brute_force_line_dedup(ROWS))

    reverted_index = full_index.delete(
        table(spark, [*added_rows, (12345, "never inserted")])
    )
    assert (
        to_multiset(reverted_index.repeated.rows)
        == to_multiset(initial_index.repeated.rows)
        != to_multiset(full_index.repeated.rows)
    )
    assert to_multiset(
        reverted_index.deduplicate(table(spark, initial_rows)), *COLUMNS
    ) == to_multiset(brute_force_line_dedup(initial_rows))
    filters = {
        shard: CuckooFilter(4, content)
        for shard, content in reverted_index.filters.collect()
    }
    keys = full_index.repeated.rows.collect()
    n_filter_hits = sum(
        filters[key.high % reverted_index.n_shards].contains(np.array([key.low]))[0]
        for key in keys
    )
    assert n_filter_hits == reverted_index.repeated.n_rows


def test_update_reads_only_affected_partitions(spark, tmp_path):
    LineIndex.empty(spark, SMALL_SHARD_RULES).insert(table(spark, ROWS)).save(
        str(tmp_path)
    )
    index = LineIndex.load(spark, str(tmp_path))
    new_rows = [(5, "held by only two documents")]
    new_rows_index = LineIndex.empty(spark, SMALL_SHARD_RULES).insert(
        table(spark, new_rows)
    )
    (line_partition,), (holdings_partition,) = (
        store.parts_of(store.read())
        for store in (new_rows_index.references, new_rows_index.holdings)
    )
    affected_partitions = {
        "references": line_partition,
        "holdings": holdings_partition,
        "counts": line_partition,
        "shards": line_partition % index.n_shards,
    }
    unaffected_files = (
        path
        for name, partition in affected_partitions.items()
        for path in tmp_path.glob(f"{name}/part=[!{partition}]/*.parquet")
    )
    backups = {path: path.read_bytes() for path in unaffected_files}
    # Deliberately corrupt the files in all other partitions, so the update fails if it reads any of them.
    for path, content in backups.items():
        path.write_bytes(bytes(len(content)))
    after_insert = index.insert(table(spark, new_rows))
    after_delete = after_insert.delete(table(spark, new_rows))
    for path, content in backups.items():
        path.write_bytes(content)
    assert len(backups) > 20 and to_multiset(after_delete.repeated.rows) == to_multiset(
        index.repeated.rows
    )
    assert to_multiset(
        after_insert.deduplicate(table(spark, ROWS + new_rows)), *COLUMNS
    ) == to_multiset(brute_force_line_dedup(ROWS + new_rows))


@pytest.mark.parametrize("limit", [0, 2**17], ids=["lanes", "broadcast filters"])
def test_line_in_every_document_does_not_skew_tasks(spark, no_broadcasts, limit):
    spark.conf.set(BROADCAST_LIMIT_CONF_KEY, limit)
    text_expr = f"concat_ws('\\n', '{BANNER}', concat('a line for three documents ', id div 3), sha1(string(id)))"
    docs = select_columns(spark.range(12_000), doc_id="id", text=text_expr)
    with watched_tasks(spark) as task_metrics:
        index = LineIndex.empty(spark, LineDedupConfig(n_parts=4)).insert(
            docs.filter("doc_id < 9000")
        )
        dropped_counts = to_multiset(
            index.insert(docs.filter("doc_id >= 9000")).deduplicate(docs), "n_dropped"
        )
    assert (
        dropped_counts == {(0,): 1, (1,): 3999, (2,): 8000}
        and task_metrics.worst_skew(min_rows=5000) < 3
    )


@pytest.mark.parametrize("n_members", [200, 300], ids=["roomy", "overfull"])
def test_cuckoo_filter_membership_after_add_and_remove(n_members):
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    cuckoo_filter = CuckooFilter(64)
    for member in hashes[:n_members].tolist():
        cuckoo_filter.add(member)
    cuckoo_filter = CuckooFilter(64, cuckoo_filter.to_bytes())
    assert cuckoo_filter.contains(hashes[:n_members]).all()
    for member in hashes[100:n_members].tolist():
        cuckoo_filter.remove(member)
    assert cuckoo_filter.contains(hashes[:100]).all()
    assert cuckoo_filter.contains(hashes[100:]).sum() < 10
